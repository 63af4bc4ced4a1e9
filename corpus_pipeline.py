"""From raw documents to packed training sequences.

Every stage works on the documents that the stage before it kept. Stages are
written as Parquet to the shared folder, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontamination import drop_contaminated
from eventide.llm.exact_dedup import drop_exact_duplicates
from eventide.llm.jobs import WORD_TOKENIZER
from eventide.llm.ngram_join import one_of_each_group
from eventide.llm.packing import pack
from eventide.llm.quality import drop_low_quality
from eventide.llm.storage import written
from eventide.llm.tokenizing import tokenizer_path
from eventide.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their five-word shingles."""
    return one_of_each_group(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, with their places in sequences of 2048 tokens."""
    return pack(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark passages", unseen_by_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one does."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
