"""Ready-made jobs over a folder of feed tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet``), runs the operators and
returns the result. Jobs that a data team runs as writers (ingest, sinks,
streams) write their outputs under the session's shared scratch folder and
return the written rows read back.

Where a result can be stated in SQL, the module beside the job holds that
SQL as a constant named for what it computes; the test suite runs it in
DuckDB over the same tables and compares.
"""
