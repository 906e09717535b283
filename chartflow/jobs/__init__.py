"""Named queries: one function per query taking ``(spark, data_dir)``.

Each reads the stored tables of ``data_dir`` (``<name>.parquet``) with their
declared schemas and runs the library's operators with default parameters.
Parameters a query needs (a period, a date) are derived from the tables
themselves, so every query runs over the whole input.
"""
