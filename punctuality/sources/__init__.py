"""Data sources: topics, the airport CSV file, flight file directories and the Parquet archive."""
