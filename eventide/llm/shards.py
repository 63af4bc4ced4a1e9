"""Cut a corpus into shards of bounded size by extendible hashing.

Documents are spread by the bits of a hash. All of them begin in one bucket; a
bucket that exceeds the byte limit is split on its next bit, and only such a
bucket is. The directory maps a hash prefix to its bucket. It is made from byte
sums by prefix, so texts are read once and never moved to find their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written

HASH_BITS = 64


def prefix(bits: str) -> F.Column:
    """The first bits of ``hash``."""
    return F.expr(f"if({bits} = 0, 0L, shiftrightunsigned(hash, {HASH_BITS} - {bits}))")


def row_hash(id_col: str, text_col: str) -> F.Column:
    return F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit("")))


def directory(rows: DataFrame, known: int, depth: int, limit_bytes: int) -> DataFrame:
    """For each prefix of ``depth`` bits its bucket, unless that is too large even there.

    Buckets of ``known`` bits and fewer are known to exceed the limit.
    Columns: ``cell, level, bucket, shard_bytes``.
    """
    cells = rows.groupBy(prefix(str(depth)).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    at_levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("level"))
    at_levels = at_levels.withColumn(
        "bucket", F.expr(f"if(level = 0, 0L, shiftrightunsigned(cell, {depth} - level))"))
    buckets = at_levels.groupBy("level", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"))
    siblings = Window.partitionBy("level", F.expr("shiftrightunsigned(bucket, 1)"))
    fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("level") == HASH_BITS)
    first = (F.col("level") == 0) | (F.sum("shard_bytes").over(siblings) > limit_bytes)
    leaves = buckets.withColumn("leaf", fits & first).where("leaf").drop("leaf")
    return at_levels.drop("n_bytes").join(leaves, ["level", "bucket"])


def assign_shards(docs: DataFrame, limit_bytes: int = 64 << 20, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The shard of every document: ``doc_id, n_bytes, shard, depth, shard_bytes, hash``.

    ``shard`` is the bucket's hash prefix in binary; ``depth`` is its length. A
    shard exceeds ``limit_bytes`` only if it is one document that does. Rows
    that repeat in id and text have one hash; if they alone exceed the limit,
    they fill numbered shards of their own. A NULL text has 0 bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                               row_hash(id_col, text_col).alias("hash")), "sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = 4 + max(0, math.ceil(math.log2(max(1, total / limit_bytes))))
    known, placed = 0, []
    while True:
        depth = min(HASH_BITS, known + step)
        found = directory(rows, known, depth, limit_bytes)
        marked = rows.withColumn("cell", prefix(str(depth))).join(found, "cell", "left")
        placed.append(marked.where("level is not null"))
        rest = marked.where("level is null").select("doc_id", "n_bytes", "hash")
        # Few prefixes, if any, are still too large a few bits on.
        if depth == HASH_BITS or rest.isEmpty():
            break
        rows, known = written(rest, "sizes"), depth + 1
    every = placed[0]
    for more in placed[1:]:
        every = every.union(more)
    label = F.lpad(F.bin("bucket"), F.col("level"), F.lit("0"))
    one = every.select("doc_id", "n_bytes", label.alias("shard"), F.col("level").alias("depth"), "shard_bytes", "hash")
    if depth < HASH_BITS:
        return one
    alike = Window.partitionBy("hash")
    full = F.col("shard_bytes") > limit_bytes
    each = F.greatest(F.floor(F.lit(limit_bytes) / F.max("n_bytes").over(alike)), F.lit(1))
    number = F.floor((F.row_number().over(alike.orderBy("doc_id")) - 1) / each)
    paged = one.where(full).withColumn("page", number)
    same_page = Window.partitionBy("hash", "page")
    paged = paged.select("doc_id", "n_bytes", F.concat_ws("-", "shard", F.col("page").cast("string")).alias("shard"),
                         "depth", F.sum("n_bytes").over(same_page).alias("shard_bytes"), "hash")
    return one.where(~full).union(paged)


def write_shards(docs: DataFrame, shards: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every row of ``docs`` once, as Parquet with a folder ``shard=...`` for each shard.

    Rows that repeat an id go to the shard of their own text. A column ``shard``
    of ``docs`` gives way to the new one.
    """
    alike = Window.partitionBy("hash").orderBy("hash")
    places = shards.groupBy("hash").agg(F.count(F.lit(1)).alias("rows"), F.min("shard").alias("first"), F.max("shard").alias("last"))
    several = written(places.where("first <> last").select("hash"), "split-rows")
    rows = docs.drop("shard").select(F.struct("*").alias("doc"), row_hash(id_col, text_col).alias("row"))
    one = rows.join(places.where("first = last"), F.col("row") == F.col("hash")).select("doc.*", F.col("first").alias("shard"))
    if several.isEmpty():
        one.write.partitionBy("shard").parquet(folder)
        return
    # Equal rows that fill several shards are dealt out by number.
    numbered = shards.join(several, "hash").select("hash", "shard", F.row_number().over(alike).alias("nth"))
    dealt = rows.join(several, F.col("row") == F.col("hash"), "left_semi").withColumn(
        "at", F.row_number().over(Window.partitionBy("row").orderBy("row")))
    dealt = dealt.join(numbered, (F.col("row") == F.col("hash")) & (F.col("at") == F.col("nth"))).select("doc.*", "shard")
    one.unionByName(dealt).write.partitionBy("shard").parquet(folder)
