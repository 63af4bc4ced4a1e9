"""Score the quality of texts with a model learned from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.additive_model import AdditiveModel, fit
from eventide.llm.storage import written
from eventide.llm.words import WHITE_SPACE, byte_set, column_words, slices, text_bytes
from eventide.session import ensure_shipped

# Shares of a text's bytes that are of each kind.
BYTES = {
    "capitals": byte_set((0x41, 0x5A)),
    "digits": byte_set((0x30, 0x39)),
    "space": WHITE_SPACE,
    "line_ends": byte_set((0x0A, 0x0A)),
    "stops": byte_set((0x2C, 0x2C), (0x2E, 0x2E)),
    "calls": byte_set((0x21, 0x21), (0x3F, 0x3F)),
    "symbols": byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "beyond_ascii": byte_set((0x80, 0xFF)),
}
FEATURES = [*BYTES, "log_bytes", "word_bytes", "same_as_previous", "same_as_second_previous", "distinct_words",
            "commonest_word", "distinct_lines", "line_words"]
LINE_END = byte_set((0x0A, 0x0A))


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for every text; NULL counts as empty, whose features are 0."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    columns = []
    for kind in BYTES.values():
        count = np.concatenate([[0], np.cumsum(kind[data], dtype="int64")])
        columns.append(np.diff(count[offsets]) / size)
    words, bounds = column_words(texts, WHITE_SPACE)
    lines, line_bounds = column_words(texts, LINE_END)
    n_words, n_lines = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(line_bounds), 1)
    columns += [np.log1p(np.diff(offsets)), np.diff(offsets) / n_words]
    for gap in (1, 2):
        same = np.zeros(len(words) + 1, "int64")
        same[gap + 1:] = np.cumsum(words[gap:] == words[:-gap])
        columns.append(np.maximum(same[bounds[1:]] - same[np.minimum(bounds[:-1] + gap, bounds[1:])], 0) / n_words)
    distinct, commonest, own_lines = np.zeros((3, len(texts)))
    for k in range(len(texts)):
        counts = np.unique(words[bounds[k]:bounds[k + 1]], return_counts=True)[1]
        if len(counts):
            distinct[k], commonest[k] = len(counts), counts.max()
            own_lines[k] = len(np.unique(lines[line_bounds[k]:line_bounds[k + 1]]))
    columns += [distinct / n_words, commonest / n_words, own_lines / n_lines, np.diff(bounds) / n_lines]
    return np.column_stack(columns)


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the features of its whole text, one row per input row."""
    ensure_shipped(docs.sparkSession)

    def read(batches):
        for whole in batches:
            for batch in slices(whole, 1):
                rows = text_features(batch.column(1))
                bounds = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(rows.ravel()))],
                    names=["doc_id", "features"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        read, "doc_id long, features array<double>")


def held_out(doc_id: Column) -> Column:
    """The third of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn(features: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> AdditiveModel:
    """Fit to at most ``max_rows`` labelled rows, drawn by a hash of their ids.

    Rows that are held out or whose label is not 0 or 1 are left aside.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    rows = (features.join(known.where(~held_out(F.col("doc_id"))), "doc_id")
            .orderBy(F.xxhash64("doc_id")).limit(max_rows).select("features", "label").toArrow())
    x = np.array(rows["features"].to_pylist(), "float64").reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy().astype("float64"))


def quality_scores(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, from its text alone.

    ``score`` is the probability of label 1. An empty or NULL text is scored
    like any other; without any labels every score is one half.
    """
    features = written(document_features(docs, id_col, text_col), "features")
    model = learn(features, labels, label_col, max_rows)

    def score(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", threshold: float = 0.5,
                     max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``.

    Rows are scored where they are read, so none is moved.
    """
    features = written(document_features(docs, id_col, text_col), "features")
    model = learn(features, labels, label_col, max_rows)
    at = docs.columns.index(text_col)

    def keep(batches):
        for whole in batches:
            for batch in slices(whole, at):
                yield batch.filter(pa.array(model.score(text_features(batch.column(at))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
