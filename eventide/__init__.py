"""eventide: keyed event-stream analytics on Apache Spark.

Operators take and return DataFrames. Each has a table form (a bounded
DataFrame, checkable in SQL) and, where the job is a live feed, a Structured
Streaming form that gives the same final rows whatever the micro-batch cuts.

Subpackages:

* ``sources``   - table readers, fixed schemas, text-line and stream replay sources
* ``functions`` - Column expressions: line parsing, tokenizing, window bounds
* ``plans``     - reusable distributed plans: ordered prefix scans, bucketed range joins
* ``operators`` - the analytics: transforms, windows, watermarks, lateness, timers, alerts
* ``streaming`` - micro-batch runners that carry state across batches and restarts
* ``jobs``      - ready-made jobs over a folder of tables, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
