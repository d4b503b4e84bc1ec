"""Batch jobs. Each is called as ``job(spark, folder, **options)`` and returns a DataFrame.

``folder`` contains the raw tables. Reports also accept the folder of a stored warehouse, in which case they
skip the cleaning step. Jobs that write data take an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``.sql`` file next to a job contains the equivalent DuckDB query.
"""
