"""Reading the input tables, ingesting raw feeds and writing result tables."""
