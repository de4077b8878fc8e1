"""Data quality checks for missing, duplicate or corrupt data in the feed, topic and tables."""
