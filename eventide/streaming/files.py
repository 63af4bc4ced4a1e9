"""Small files and folders on whatever store a Spark path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    store, p = _open(spark, path)
    return store.exists(p)


def listed(spark: SparkSession, path: str) -> list:
    """The statuses of what a folder holds, by name; none if there is no such folder."""
    store, p = _open(spark, path)
    return sorted(store.listStatus(p), key=lambda s: s.getPath().getName()) if store.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, p = _open(spark, path)
    stream = store.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears under its name only when it is whole."""
    folder, name = path.rsplit("/", 1)
    store, hidden = _open(spark, f"{folder}/.{name}.tmp")
    stream = store.create(hidden, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not store.rename(hidden, _open(spark, path)[1]):
        raise FileExistsError(path)


def drop(spark: SparkSession, path: str) -> None:
    store, p = _open(spark, path)
    store.delete(p, True)
