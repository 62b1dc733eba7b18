"""Table readers and writers for Parquet exports, CSV deliveries, databases and versioned table storage."""
