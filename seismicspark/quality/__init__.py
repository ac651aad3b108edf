"""Data quality checks for the feed, the raw tables and the marts."""
