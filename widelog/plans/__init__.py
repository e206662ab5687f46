"""End-to-end batch jobs over a folder of tables (``<dir>/<table>.parquet``)."""
