"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_`` function returns its running query. By default the query processes all available
data and stops; with ``every`` it keeps running at that trigger interval. Checkpoints are stored in
the warehouse, so a restarted query resumes where it stopped. Replaying a micro-batch is idempotent.
"""
