"""Header, line and value validation for delivered CSV files."""
