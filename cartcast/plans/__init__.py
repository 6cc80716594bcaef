"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also produce models, exports or reports write them to `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with DuckDB
reference queries for the results that can be expressed in SQL, and the tests compare the two.
"""
