"""Load pipelines that move data from the sources through the raw, curated and gold layers."""
