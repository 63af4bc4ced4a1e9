"""Ready-made jobs of the training-data operators, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.alignment import align_tokens
from eventide.llm.decontamination import benchmark_overlap, hit_words
from eventide.llm.embedding_dups import linked_vectors
from eventide.llm.exact_dedup import duplicate_groups
from eventide.llm.line_dedup import line_report, repeated_lines
from eventide.llm.ngram_join import similar_groups
from eventide.llm.packing import pack
from eventide.llm.phrases import collocations
from eventide.llm.quality import quality_scores
from eventide.llm.secrets import find_secrets, secret_digests
from eventide.llm.shards import assign_shards
from eventide.llm.token_counts import length_histogram
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.tokenizing import tokenizer_path
from eventide.session import scratch_dir
from eventide.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, and its group's size and digest."""
    return duplicate_groups(read_table(spark, data_dir, "documents")).drop("id_rows")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by token count, with the totals left at each context limit."""
    return length_histogram(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token pieces go in training sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), keep_ids=False).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files, and read every document back."""
    files = write_token_files(read_table(spark, data_dir, "documents"), scratch_dir(spark, "tokens"),
                              tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(files)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they are."""
    return secret_digests(find_secrets(read_table(spark, data_dir, "documents")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark items, and which."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                              columns=["doc_id"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, so that no shard exceeds 64 MiB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the lines that repeat an earlier line, exactly or but for one word."""
    docs = read_table(spark, data_dir, "documents")
    return line_report(docs, repeated_lines(docs))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens by a byte-level and by a piece tokenizer go together."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER),
                        tokenizer_path(PIECE_MODEL))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding its links to others of cosine 0.95 or more, and its group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words come together most beyond chance."""
    return collocations(read_table(spark, data_dir, "documents"))
