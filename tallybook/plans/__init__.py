"""Spark jobs. Each takes a session and an input directory, runs its operators and returns a DataFrame.

Jobs that write tables also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a companion `<module>_sql.py` with equivalent DuckDB queries, which the tests use as the reference
for job results.
"""
