"""Tables that a job writes to the shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read from the shared folder.

    This cuts the lineage with files that outlive a lost executor, and fixes
    the rows where later steps depend on how they were computed.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
