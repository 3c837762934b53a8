"""Storage and analysis of the pipeline execution log and watermarks."""
