"""Batch jobs. Functions of ``(spark, data_dir)`` run a job on a folder of Parquet tables.
A job that stores its result replaces the folder ``output``, or without one takes a new folder under
``spark.checkpoint.dir``.

A ``.sql`` file beside a job states the same result for DuckDB, as plainly as possible and with no
regard for cost. The tests compare the two.
"""
