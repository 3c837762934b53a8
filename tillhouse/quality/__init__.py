"""Data quality checks on source and loaded data. Issues are returned as rows, not raised."""
