"""Source feed readers and table storage."""
