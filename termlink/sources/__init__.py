"""Input table readers and result table storage."""
