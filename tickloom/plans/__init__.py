"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns its result.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. Where a result can be expressed in SQL, a DuckDB reference query is defined next to
the job. It shares no code with the job, and the tests compare the two.
"""
