"""Input table readers and output table storage."""
