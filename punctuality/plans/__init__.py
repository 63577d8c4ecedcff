"""Ready-made queries. Each takes a session and the folder of an archive, and returns a DataFrame.

Where SQL can state a query's result, a constant ``<QUERY>_SQL`` beside it does so for DuckDB, over views named after
the archive's tables. It is written for plainness rather than speed, and the tests hold the query to it.
"""
