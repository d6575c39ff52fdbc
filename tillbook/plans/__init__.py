"""Ready-to-run jobs over a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output_dir``, which defaults to a new temporary directory. The ``*_sql`` modules define the expected
output of the corresponding jobs as DuckDB reference queries, and the tests compare the two.
"""
