"""Ready-to-run jobs over a directory of Parquet tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each `*_sql` module holds brute-force DuckDB reference queries for the corresponding jobs.
The tests compare the Spark results against them.
"""
