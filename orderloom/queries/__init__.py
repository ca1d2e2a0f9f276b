"""Job entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet tables as described by :class:`orderloom.sources.dataset.Dataset`.
It is treated as read-only. Jobs write any tables, files or streaming state to a scratch directory under
``spark.checkpoint.dir``, which exists for the lifetime of the Spark application.

Each ``*_sql`` module provides DuckDB reference queries for the corresponding job module.
The tests compare their results with the Spark output.
"""
