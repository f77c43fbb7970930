"""Predefined queries over a data directory. Each is a function taking `(spark, data_dir)`.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries. That SQL is
written for clarity rather than scale; the tests compare the two implementations.

Queries named `stream_...` run a streaming job until it has processed the whole table, using new
directories under `spark.checkpoint.dir`, and return the job's stored output.
"""
