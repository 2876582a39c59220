"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write data use a new
workspace under the cluster's shared directory. Queries expressible in plain SQL have a matching
``*_SQL`` constant with a DuckDB reference implementation, and the tests compare the two.
"""
