"""Find passages of benchmark items in documents.

A window is ten consecutive words of an item. Every window has a fingerprint:
the least hash among its runs of five words. Texts that share a window share
its fingerprint, so documents are searched for fingerprints first (winnowing),
and only where one occurs is the whole window compared and the hit extended
over the words of all windows that match there.

The benchmark is the stated query set. Its windows go to the tasks in blocks of
bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written
from eventide.llm.words import NOT_ALPHANUMERIC, column_words, gram_hashes, slices
from eventide.session import ensure_shipped

WINDOW = 10
GRAM = 5
SPANS = "array<struct<first:int,last:int>>"


def fingerprints(words: np.ndarray) -> np.ndarray:
    """The least hash of GRAM words in every window of WINDOW words."""
    grams = gram_hashes(words, GRAM)
    n = max(0, len(words) - WINDOW + 1)
    least = grams[:n].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[k:k + n], out=least)
    return least


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``item_id, size, window, fingerprint``.

    An item with fewer words than a window, but at least one, is one window of
    that size, without a fingerprint.
    """
    ensure_shipped(items.sparkSession)

    def cut(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            words, bounds = column_words(batch.column(1), NOT_ALPHANUMERIC)
            for item, start, end in zip(ids, bounds[:-1], bounds[1:]):
                own = words[start:end]
                size = min(WINDOW, len(own))
                if not size:
                    continue
                windows = gram_hashes(own, size).view("int64")
                prints = fingerprints(own).view("int64") if size == WINDOW else np.zeros(1, "int64")
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([item] * len(windows), pa.int64()),
                    "size": pa.array([size] * len(windows), pa.int32()),
                    "window": pa.array(windows), "fingerprint": pa.array(prints)})

    return (items.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(cut, "item_id long, size int, window long, fingerprint long").distinct())


class WindowIndex:
    """Windows of one block, to be looked up by size and hash."""

    def __init__(self, table: pa.Table):
        size, window, prints = (table[c].to_numpy() for c in ("size", "window", "fingerprint"))
        self.items = table["item_id"].to_pylist()
        self.by_size = {}
        for s in np.unique(size).tolist():
            rows = np.flatnonzero(size == s)
            rows = rows[np.argsort(window[rows].view("uint64"), kind="stable")]
            self.by_size[s] = (window[rows].view("uint64"), rows)
        self.prints = np.unique(prints[size == WINDOW].view("uint64"))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.prints & np.uint64((1 << 20) - 1)] = True

    def candidates(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a window of this size may match, with the hashes there."""
        if size < WINDOW:
            grams = gram_hashes(words, size)
            return np.arange(len(grams)), grams
        least = fingerprints(words)
        at = np.flatnonzero(self.maybe[least & np.uint64((1 << 20) - 1)])
        at = at[np.isin(least[at], self.prints)]
        near = words[at[:, None] + np.arange(WINDOW)]
        return at, gram_hashes(near.T, WINDOW)[0] if len(at) else np.zeros(0, "uint64")

    def matches(self, words: np.ndarray, bounds: np.ndarray):
        """For each match: its text, first word and the word after its last, and the window's row."""
        for size, (windows, rows) in self.by_size.items():
            at, grams = self.candidates(words, size)
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + size <= bounds[text + 1]
            at, grams, text = at[whole], grams[whole], text[whole]
            low, high = np.searchsorted(windows, grams, "left"), np.searchsorted(windows, grams, "right")
            for k in np.flatnonzero(high > low).tolist():
                for row in rows[low[k]:high[k]].tolist():
                    yield int(text[k]), int(at[k]), int(at[k]) + size, row


def joined_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and adjoining spans as one."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [{"first": a, "last": b} for a, b in out]


def window_blocks(items: DataFrame, block_windows: int, item_id_col: str) -> tuple[int, Iterator[WindowIndex]]:
    """The number of blocks, and the items' windows in blocks of about ``block_windows``."""
    windows = written(item_windows(items, item_id_col), "item-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    return blocks, (WindowIndex(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).toArrow())
                    for block in range(blocks))


def benchmark_overlap(docs: DataFrame, items: DataFrame, columns: list[str] | None = None,
                      block_windows: int = 1_000_000, text_col: str = "text",
                      item_id_col: str = "item_id") -> DataFrame:
    """Words of documents that lie in windows of benchmark items.

    Returns one row per document: ``doc`` (a struct of ``columns``, by default
    all), ``n_words``, ``spans`` (first word and the one after the last, from
    0), ``items`` (ids of the items found; a NULL id is left out) and ``copied``
    (whether it holds a window of full length, or an item shorter than that
    covers more than half of its words). NULL and empty texts have no words. ``block_windows`` bounds the windows that a
    task holds at once.
    """
    ensure_shipped(docs.sparkSession)
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("doc"), F.col(text_col).alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                       F.array().cast("array<long>").alias("items"), F.lit(False).alias("copied"))
    blocks, indexes = window_blocks(items, block_windows, item_id_col)
    for block, index in enumerate(indexes, 1):
        rows = rows.mapInArrow(matcher(index), rows.schema)
        if block < blocks:  # or the steps of all blocks would run, and hold their windows, at once
            rows = written(rows, "block-matches")
    return rows.drop("text")


def found_in(texts: pa.Array, index: WindowIndex) -> tuple[np.ndarray, dict[int, tuple[list, set]], set[int]]:
    """Where each text's words begin, the spans and items of texts with matches, and which texts are copies."""
    words, bounds = column_words(texts, NOT_ALPHANUMERIC)
    found: dict[int, tuple[list, set]] = {}
    short: dict[tuple[int, int], list] = {}
    copies = set()
    for text, first, last, row in index.matches(words, bounds):
        spans, items = found.setdefault(text, ([], set()))
        span = (first - int(bounds[text]), last - int(bounds[text]))
        spans.append(span)
        items.update([index.items[row]] if index.items[row] is not None else [])
        if last - first == WINDOW:
            copies.add(text)
        else:
            short.setdefault((text, row), []).append(span)
    for (text, _), own in short.items():
        covered = sum(s["last"] - s["first"] for s in joined_spans(own))
        if 2 * covered > bounds[text + 1] - bounds[text]:
            copies.add(text)
    return bounds, found, copies


def matcher(index: WindowIndex):
    """The task function that adds one block's matches to every row."""
    def match(batches):
        for whole in batches:
            for batch in slices(whole, 1):
                bounds, found, copies = found_in(batch.column(1), index)
                spans, items, copied = batch.column(3), batch.column(4), batch.column(5)
                if found:
                    copied = pa.array([was or k in copies for k, was in enumerate(copied.to_pylist())], pa.bool_())
                    spans, items = spans.to_pylist(), items.to_pylist()
                    for text, (new, ids) in found.items():
                        spans[text] = joined_spans([(s["first"], s["last"]) for s in spans[text]] + new)
                        items[text] = sorted(ids.union(items[text]))
                    spans = pa.array(spans, batch.schema.field(3).type)
                    items = pa.array(items, batch.schema.field(4).type)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype("int64")), spans, items,
                     copied],
                    schema=batch.schema)

    return match


def hit_words(spans: str = "spans"):
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", block_windows: int = 1_000_000,
                      item_id_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` without a passage of ten words from a benchmark item.

    An item of fewer words, such as a short answer, occurs in many texts by
    chance; it counts only where it makes up most of the text. Rows go to the
    tasks as they are, each text once.
    """
    ensure_shipped(docs.sparkSession)
    at = docs.columns.index(text_col)
    blocks, indexes = window_blocks(items, block_windows, item_id_col)
    for block, index in enumerate(indexes, 1):
        docs = docs.mapInArrow(without_copies(index, at), docs.schema)
        if block < blocks:
            docs = written(docs, "block-rest")
    return docs


def without_copies(index: WindowIndex, at: int):
    """The task function that leaves out rows whose text, in column ``at``, copies from one block's items."""
    def keep(batches):
        for whole in batches:
            for batch in slices(whole, at):
                copies = found_in(batch.column(at), index)[2]
                yield batch.filter(pa.array([k not in copies for k in range(len(batch))], pa.bool_()))

    return keep
