"""Predefined queries over a directory of archived datasets.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming job
replays start from empty state, so they always create a new subdirectory.

Where the result can be expressed in SQL, a ``*_SQL`` constant in DuckDB's dialect follows the query. It is
a reference implementation, not optimized for scale, that the tests compare the query against.
"""
