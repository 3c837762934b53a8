"""Reading and writing: source tables, CSV exports, landing folders and the warehouse's zones."""
