"""How many tokens a corpus has, at every context limit.

One pass counts documents by encoded length. That histogram is exact and
small (a row per distinct length, however many documents there are), and its
running sums answer totals, quantiles and truncated totals without another
pass over the texts.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tokenizing import blocks, encoder
from eventide.session import ensure_shipped


def length_histogram(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Documents by encoded length, with sums over shorter and longer ones.

    For each length that occurs: ``n_tokens``, ``n_docs`` of that length,
    ``docs_longer``, ``tokens_up_to`` (tokens of documents no longer than
    that), ``truncated_tokens`` (tokens left when every document is cut to
    that length) and ``share_up_to`` (share of documents no longer than that).
    NULL and empty texts have length 0; a table without rows gives none.
    """
    ensure_shipped(docs.sparkSession)

    def count(batches):
        lengths: Counter = Counter()
        for batch in batches:
            for texts in blocks(batch.column(0).to_pylist()):
                lengths.update(len(ids) // 4 for ids in encoder(tokenizer_file).encode(texts))
        yield pa.RecordBatch.from_pydict({
            "n_tokens": pa.array(list(lengths), pa.int64()),
            "n_docs": pa.array(list(lengths.values()), pa.int64()),
        })

    counts = (docs.select(F.col(text_col)).mapInArrow(count, "n_tokens long, n_docs long")
              .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))
    # These windows run over distinct lengths, not over documents.
    shorter = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    docs_up_to = F.sum("n_docs").over(shorter)
    return (
        counts.withColumn("docs_up_to", docs_up_to)
        .withColumn("docs", F.sum("n_docs").over(everything))
        .withColumn("tokens_up_to", F.sum(F.col("n_docs") * F.col("n_tokens")).over(shorter))
        .select(
            "n_tokens", "n_docs",
            (F.col("docs") - F.col("docs_up_to")).alias("docs_longer"),
            "tokens_up_to",
            (F.col("tokens_up_to") + F.col("n_tokens") * (F.col("docs") - F.col("docs_up_to")))
            .alias("truncated_tokens"),
            (F.col("docs_up_to") / F.col("docs")).alias("share_up_to"),
        )
    )


def totals_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens left when documents are cut to each limit: ``context_limit, truncated_tokens``.

    Limits need not be lengths that occur.
    """
    totals = [F.sum(F.col("n_docs") * F.least("n_tokens", F.lit(int(x)))) for x in limits]
    pairs = F.array(*[F.struct(F.lit(int(x)).alias("context_limit"), t.alias("truncated_tokens"))
                      for x, t in zip(limits, totals)])
    return histogram.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that covers each share of documents: ``share, n_tokens``."""
    columns = [F.min(F.when(F.col("share_up_to") >= q, F.col("n_tokens"))) for q in shares]
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("share"), c.alias("n_tokens")) for q, c in zip(shares, columns)])
    return histogram.agg(pairs.alias("pairs")).select(F.inline("pairs"))
