"""Exact duplicates: texts that are equal once white space is removed.

Rows are grouped by a 128-bit hash of the stripped text together with that
text, so Spark compares the bytes inside every hash group and two texts that
only share a hash stay apart. Copies are merged by partial aggregation before
the shuffle: a text that makes up a third of the corpus crosses it once per
task. Ids then join the small group table, a plain join whose hot keys
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.id_bitmap import may_be_among
from eventide.llm.storage import written

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stripped(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its group, and whether it is the copy that stays.

    Of equal texts the longest original (in code points) stays, then the
    smallest id; a NULL id comes last. Rows that repeat an id within a group
    are numbered, so exactly one row of each group has ``kept``. Texts that
    are NULL, empty or blank form one group. Other columns of ``docs`` are not
    read. Columns: ``doc_id, keep_id, group_size, kept, text_sha256, id_rows``
    (``id_rows``: rows of the group that carry this id).
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        stripped(F.col(text_col)).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = (
        rows.withColumn("hash128", F.unhex(F.substring("text_sha256", 1, 32)))
        .groupBy("hash128", "content", "text_sha256")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(rank).alias("best"))
        .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    repeats = Window.partitionBy("doc_id", "text_sha256")
    numbered = rows.select(
        "doc_id", "text_sha256",
        F.row_number().over(repeats.orderBy(F.desc("chars"))).alias("nth"),
        F.count(F.lit(1)).over(repeats).alias("id_rows"),
    )
    # The full digest tells the texts of one 128-bit group apart.
    return numbered.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "text_sha256", "id_rows",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns.

    Only rows whose id may be one of a dropped or repeated row are moved.
    """
    groups = written(duplicate_groups(docs, id_col, text_col), "duplicates")
    unsure = may_be_among(groups.where("NOT kept OR id_rows > 1").select("doc_id"))(F.col(id_col))
    stay = groups.where("kept").select("doc_id", "text_sha256", "id_rows")
    # Whole rows travel in one column, so that no name of theirs clashes.
    moved = docs.where(unsure).select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.length(text_col).alias("chars"),
                                      F.sha2(stripped(F.col(text_col)), 256).alias("digest"))
    kept = moved.join(stay, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256")))
    # An id seldom repeats with the same text; only such rows are ranked again.
    longest = Window.partitionBy("id", "digest").orderBy(F.desc("chars"))
    repeated = kept.where("id_rows > 1").withColumn("nth", F.row_number().over(longest)).where("nth = 1")
    return (docs.where(~unsure).unionByName(kept.where("id_rows = 1").select("doc.*"))
            .unionByName(repeated.select("doc.*")))
