"""Output sinks: the serving database, Parquet tables and the console."""
