"""Pack documents into training sequences of a fixed length, wasting little.

The rule is best-two-fit: fill a sequence greedily with the longest piece that
still fits, then see whether two unpacked pieces fill the place of its
smallest piece and the gap more tightly.

Only lengths matter to that rule, and there are at most ``sequence_length`` of
them. So the plan is made from the count of pieces by length, a table whose
size does not grow with the corpus, and each filling is repeated for as long
as its pieces last. Every piece then finds its place from its length and its
number among pieces of that length, inside the tasks that hold the pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written
from eventide.llm.tokenizing import blocks, encoder
from eventide.llm.words import slices
from eventide.session import ensure_shipped

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>,"
          " task int, nth long")
TEXT_BYTES = 1 << 19  # encoded at once; the arrays made from them are far larger, and workers keep that memory
RANK_BITS = 44  # a piece's number within its length, beside the length in one key


def cut_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int, end_id: int = 0,
               keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of at most ``sequence_length``, numbered by length within each task.

    A document is its token ids and the end id; a NULL or empty text is the
    end id alone. Only longer documents are cut. ``ids`` is NULL unless
    ``keep_ids``. The numbers depend on the task, so write the result once.
    """
    ensure_shipped(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()
    step = sequence_length * 4

    def cut(batches):
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        for whole in batches:
            for batch in slices(whole, 1, TEXT_BYTES):
                ids_of, texts_of = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for doc_ids, texts in zip(blocks(ids_of), blocks(texts_of)):
                    rows, parts = [], []
                    for doc_id, data in zip(doc_ids, encoder(tokenizer_file).encode(texts)):
                        data += end
                        for piece, at in enumerate(range(0, len(data), step)):
                            part = data[at:at + step]
                            length = len(part) // 4
                            rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), seen[length]))
                            seen[length] += 1
                            parts.append(part)
                    doc, piece, start, length, crc, nth = zip(*rows)
                    ids = pa.nulls(len(rows), pa.list_(pa.int32()))
                    if keep_ids:
                        bounds = np.concatenate([[0], np.cumsum(length)]).astype("int32")
                        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(parts), "<i4")))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()), pa.array(crc, pa.int64()), ids,
                        pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64()),
                    ], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)


def tightest_pair(lengths: np.ndarray, counts: np.ndarray, room: int) -> tuple[int, int]:
    """The two available lengths with the greatest sum that fits ``room``; (0, 0) if none."""
    first = lengths[lengths < room]
    at = np.searchsorted(lengths, np.minimum(room - first, first), side="right") - 1
    # A pair of equal lengths takes two pieces.
    alone = (at >= 0) & (lengths[at] == first) & (counts[at] < 2)
    at = at - alone
    ok = at >= 0
    if not ok.any():
        return 0, 0
    first, second = first[ok], lengths[at[ok]]
    best = int(np.argmax(first + second))
    return int(first[best]), int(second[best])


def best_two_fit(counts: dict[int, int], sequence_length: int) -> list[tuple[int, list[int]]]:
    """Fillings of sequences as (how many sequences, lengths of the pieces in them)."""
    left = np.zeros(sequence_length + 1, dtype="int64")
    for length, n in counts.items():
        left[length] = n
    plan = []
    while True:
        lengths = np.flatnonzero(left)
        if not len(lengths):
            return plan
        filling: list[int] = []
        free = left.copy()
        room = sequence_length
        while len(lengths) and lengths[0] <= room:
            take = int(lengths[np.searchsorted(lengths, room, side="right") - 1])
            fits = min(int(free[take]), room // take)
            filling += [take] * fits
            room -= take * fits
            free[take] -= fits
            if not free[take]:
                lengths = lengths[lengths != take]
        if room and len(filling) > 1:
            smallest = filling[-1]
            pair = tightest_pair(lengths, free[lengths], room + smallest)
            if sum(pair) > smallest:
                filling[-1:] = sorted(pair, reverse=True)
        used = Counter(filling)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        plan.append((times, filling))


def places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: first key, first sequence and offset, by key."""
    taken: Counter = Counter()
    keys, sequences, offsets = [], [], []
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in filling:
            keys.append((length << RANK_BITS) + taken[length])
            sequences.append(sequence)
            offsets.append(offset)
            taken[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, dtype="int64"))
    return {"keys": np.array(keys, dtype="int64")[order], "sequences": np.array(sequences, dtype="int64")[order],
            "offsets": np.array(offsets, dtype="int64")[order]}


def pack(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 0,
         keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their sequence and their offset in it.

    Columns: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id,
    offset``. Sequences have no gaps before their last piece. Rows that repeat
    are packed as often as they occur; extra columns are not read.
    """
    pieces = written(cut_pieces(docs, tokenizer_file, sequence_length, end_id, keep_ids, id_col, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    # At most one row for each length up to sequence_length.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    where = places(best_two_fit(counts, sequence_length))

    @F.pandas_udf("sequence_id long, offset long")
    def place(key: pd.Series) -> pd.DataFrame:
        key = key.to_numpy()
        at = np.searchsorted(where["keys"], key, side="right") - 1
        return pd.DataFrame({"sequence_id": where["sequences"][at] + key - where["keys"][at], "offset": where["offsets"][at]})

    key = F.shiftleft(F.col("length"), RANK_BITS) + F.col("first") + F.col("nth")
    return (pieces.join(firsts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", place(key).alias("place"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset"))
