"""Find phrases whose words come together more often than chance.

N-grams are counted by their hashes: words first, then pairs of frequent words, then
longer n-grams whose pairs are all frequent. Each hash partition holds the exact counts
of a bounded share of the text's n-grams, and only frequent ones leave it. The words of
a frequent phrase are read last, from one text that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.hashing import mixed, span_hashes
from eventide.llm.id_bitmap import may_be_among
from eventide.llm.storage import written
from eventide.llm.words import VALUES, byte_set, gram_hashes, slices, text_bytes
from eventide.session import ensure_shipped

BREAKS = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
SEPARATORS = BREAKS | byte_set((0x20, 0x20), (0x09, 0x09))
LOWER = bytes(range(256)).lower()

SEGMENT = 1 << 21  # bytes of text whose n-grams are counted at once
FILTER_BITS = 1 << 27  # of the survivors' bitmap, whatever their number
BLOCK_BITS = 1 << 15  # what one built-in bitmap holds
HELD = 1 << 21  # distinct n-grams that a task gathers before it sends them on
PART_BYTES = 1 << 23  # bytes of text for each hash partition


class Words:
    """The words of a stretch of texts: hashes, places, and the piece, text and language of each."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, languages: np.ndarray, first_text: int):
        """``edges`` are the places in ``data`` where a text begins, ``languages`` a number for each text."""
        self.data = data
        word = np.zeros(len(data) + 2, bool)
        np.logical_not(SEPARATORS[data], out=word[1:-1])
        edge = np.zeros(len(data) + 1, bool)
        edge[edges] = True
        self.starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        self.ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        self.hashes = span_hashes(VALUES[data], self.starts, self.ends)
        breaks = np.flatnonzero(BREAKS[data] | edge[:-1])
        self.piece = np.searchsorted(breaks, self.starts, side="right")
        text = np.searchsorted(edges, self.starts, side="right") - 1
        self.text, self.language = first_text + text, languages[text]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where n-grams of ``size`` words begin, and their hashes, which tell languages and sizes apart.

        The one of no words begins at every word, so it counts all words of a language.
        """
        if not size:
            return np.arange(len(self.starts)), mixed(mixed(self.language * np.uint64(16)))
        last = len(self.starts) - size + 1
        if last <= 0:
            return np.zeros(0, "int64"), np.zeros(0, "uint64")
        at = np.flatnonzero(self.piece[:last] == self.piece[size - 1:])
        return at, mixed(gram_hashes(self.hashes, size)[at] + mixed(self.language[at] * np.uint64(16) + np.uint64(size)))


def stretches(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of texts and languages, in stretches of about ``SEGMENT`` bytes that split no piece."""
    data, offsets = text_bytes(batch.column(0))
    languages = np.array([zlib.crc32(x.encode()) for x in batch.column(1).to_pylist()], "uint64")
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and not BREAKS[data[end]]:
            rest = BREAKS[data[end:end + SEGMENT]]
            end += int(rest.argmax()) if rest.any() else len(rest)
        first = int(np.searchsorted(offsets, at, side="right")) - 1
        last = int(np.searchsorted(offsets, end))
        yield Words(data[at:end], np.maximum(offsets[first:last] - at, 0), languages[first:last], first)
        at = end


def added_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their counts added up."""
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype("int64")


class Summary:
    """Counts of a stream of n-grams that are too low by ``lost`` at most, which stays below ``threshold``."""

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.hashes, self.counts = np.zeros(0, "uint64"), np.zeros(0, "int64")

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Take in another summary's n-grams."""
        self.hashes, self.counts = added_up([self.hashes, hashes], [self.counts, counts])
        if len(self.counts) > self.capacity:
            over = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            over = min(over, self.threshold - 1 - self.lost)
            self.lost += over
            left = self.counts > over
            self.hashes, self.counts = self.hashes[left], self.counts[left] - over

    def frequent(self) -> np.ndarray:
        """All n-grams that reach the threshold, and perhaps some that do not."""
        return self.hashes[self.counts + self.lost >= self.threshold]


class Counts:
    """Exact counts of n-grams by hash, each with the least of the text numbers it came with."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.hashes, self.counts, self.texts = np.zeros(0, "uint64"), np.zeros(0, "int64"), np.zeros(0, "uint32")
        self.waiting, self.held = [], 0

    def add(self, hashes: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> None:
        self.waiting.append((hashes, counts, texts))
        self.held += len(hashes)
        if self.held > max(len(self.hashes), HELD // 8):  # so that each entry is sorted few times
            self.settle()

    def settle(self) -> None:
        """Put all that was added in order of hashes."""
        hashes, counts, texts = (np.concatenate(x) for x in zip((self.hashes, self.counts, self.texts), *self.waiting))
        order = np.lexsort((texts, hashes))
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        self.hashes, self.texts = hashes[first], texts[order][first]
        self.counts = np.add.reduceat(counts[order], first, dtype="int64") if len(first) else self.counts
        self.waiting, self.held = [], 0


class Survivors:
    """A bitmap of n-grams that may be frequent: none of them is missing, others are rarely in it."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def among(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(FILTER_BITS)).astype("int64")
        return (self.bits[at >> 3] >> (at & 7)) & 1 == 1

    def grams(self, words: Words, size: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of ``size`` all of whose parts of ``known`` words survived."""
        at, hashes = words.grams(size)
        if known and len(at):
            places, parts = words.grams(known)
            good = np.zeros(len(words.starts), bool)
            good[places] = self.among(parts)
            keep = np.ones(len(at), bool)
            for k in range(size - known + 1):
                keep &= good[at + k]
            at, hashes = at[keep], hashes[keep]
        return at, hashes


def dealt(hashes: np.ndarray, bounds: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Ordered hashes and their values, a row for each hash partition in use."""
    cuts = np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])
    used = np.flatnonzero(np.diff(cuts))
    spans = list(zip(cuts[used].tolist(), cuts[used + 1].tolist()))
    return pa.RecordBatch.from_pydict({"part": pa.array(used.astype("int32"))} | {
        name: pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for name, x in {"hashes": hashes, **values}.items()})


def frequent_grams(docs: DataFrame, sizes: range, known: int, survivors: Broadcast, threshold: int, parts: int) -> DataFrame:
    """``hash, n, text_number``: exact counts of frequent n-grams of these sizes, and a text with each.

    Only n-grams all of whose parts of ``known`` words are among the ``survivors`` are counted.
    """
    bounds = np.array([part * (1 << 64) // parts for part in range(1, parts)], "uint64")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counts()

        def settled() -> pa.RecordBatch:
            found.settle()
            return dealt(found.hashes, bounds, counts=found.counts.astype("<i4"), texts=found.texts)

        for whole in batches:
            for batch in slices(whole, 0):
                numbers = batch.column(2).to_numpy().astype("uint32")
                for words in stretches(batch):
                    for size in sizes:
                        at, hashes = survivors.value.grams(words, size, known)
                        distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                        found.add(distinct, n, numbers[words.text[at[first]]])
                    if len(found.hashes) + found.held > HELD:
                        yield settled()
                        found.clear()
        yield settled()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counts()
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("hashes", "counts", "texts"))):
                found.add(*(np.frombuffer(x, kind) for x, kind in zip(row, ("uint64", "<i4", "uint32"))))
        found.settle()
        often = found.counts >= threshold
        yield pa.RecordBatch.from_arrays([pa.array(found.hashes[often].view("int64")), pa.array(found.counts[often]),
                                          pa.array(found.texts[often].astype("int64"))], ["hash", "n", "text_number"])

    return (docs.mapInArrow(gather, "part int, hashes binary, counts binary, texts binary")
            .groupBy("part").applyInArrow(merge, "hash long, n long, text_number long"))


def marked(found: DataFrame, bits: np.ndarray) -> np.ndarray:
    """The bitmap with further hashes in it."""
    at = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    blocks = found.select(at.alias("at")).groupBy(F.floor(F.col("at") / BLOCK_BITS).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(F.col("at") % BLOCK_BITS).alias("bits"))
    bits = bits.copy().reshape(-1, BLOCK_BITS // 8)
    for row in blocks.toLocalIterator():  # at most FILTER_BITS / BLOCK_BITS rows
        bits[row["block"]] |= np.frombuffer(row["bits"], "uint8")
    return bits.ravel()


def named(counts: DataFrame, docs: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, n`` of n-grams counted by hash. Only the texts that ``counts`` names are moved."""
    wanted = counts.groupBy("text_number").agg(F.collect_list("hash").alias("hashes"))
    # Copies of a text are one row, wherever they are.
    texts = docs.where(may_be_among(counts.select("text_number"))(F.col("text_number"))).distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                hashes = np.unique(batch.column(2).flatten().to_numpy().view("uint64"))
                for words in stretches(batch):
                    text = words.data.tobytes().translate(LOWER)
                    for size in range(longest + 1):
                        at, grams = words.grams(size)
                        distinct, first = np.unique(grams, return_index=True)
                        here = np.isin(distinct, hashes)
                        at = at[first[here]]
                        spans = [zip(words.starts[k:k + size].tolist(), words.ends[k:k + size].tolist()) for k in at.tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(distinct[here].view("int64")), batch.column(1).take(pa.array(words.text[at])),
                             pa.array([b" ".join([text[a:b] for a, b in own]) for own in spans], pa.binary()).cast(pa.string())],
                            ["hash", "lang", "phrase"])

    phrases = (texts.join(wanted, "text_number").select("text", "lang", "hashes")
               .mapInArrow(read, "hash long, lang string, phrase string").distinct())
    return phrases.join(counts, "hash").select("lang", "phrase", "n")


def frequent_phrases(docs: DataFrame, longest: int, threshold: int) -> DataFrame:
    """``lang, phrase, n`` of all n-grams of up to ``longest`` words that occur ``threshold`` times.

    The phrase '' counts all words of a language that has so many. ``docs`` has the columns ``text`` and ``lang``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    bits = np.zeros(FILTER_BITS // 8, "uint8")
    survivors = spark.sparkContext.broadcast(Survivors(bits))
    numbered = docs.select("text", "lang", F.coalesce(F.crc32("text"), F.lit(0)).alias("text_number"))
    found = []
    for sizes, known in ((range(2), 0), (range(2, 3), 1), (range(3, longest + 1), 2)):
        if sizes:
            found.append(written(frequent_grams(numbered, sizes, known, survivors, threshold, parts * len(sizes)), "frequent-grams"))
            bits = marked(found[-1], bits)
            survivors = spark.sparkContext.broadcast(Survivors(bits))
    return written(named(reduce(DataFrame.union, found), numbered, longest), "phrases")


def joined_words(words: str, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, start, n), " ")


def scored(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates with the cut of the lowest score: ``l``, ``r`` and ``score``."""
    whole = counts.where("phrase <> ''").select("lang", "phrase", "n")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined_words("words", F.lit(1), F.col("k")).alias("first"),
                       joined_words("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("all_words"))
    cuts = (cuts.join(whole.toDF("lang", "first", "l"), ["lang", "first"]).join(whole.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(total, "lang"))
    # Products pass 64 bits, so they are decimals, and div drops what is after the point.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(all_words AS DECIMAL(19, 0)))"
                   " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    return (cuts.select("lang", "phrase", "a", "all_words", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
            .groupBy("lang", "phrase", "a", "all_words").agg(F.min("cut").alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"))


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000, covered: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of text, and occurs ``a`` times, at
    least ``threshold``. Pieces end at line breaks and at ``. , ; : ! ?``, words at
    spaces and tabs; A to Z count as small letters. The score compares ``a`` with
    what the counts ``l`` and ``r`` of its two parts and all ``n`` words would give
    by chance: 1000 a n / (l r), at the cut where that is lowest. Phrases inside a longer one that
    occurs ``covered`` percent as often are left out. NULL and empty texts have no
    words, a NULL language is ``und``, and repeated rows count each time.
    """
    ensure_shipped(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    counts = frequent_phrases(texts, longest, threshold)
    candidates = (counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
                  .where(F.size("words") >= 2))
    inside = F.expr("flatten(transform(sequence(1, size(words)), s -> transform("
                    "filter(sequence(2, size(words) - 1), n -> s + n - 1 <= size(words)),"
                    " n -> array_join(slice(words, s, n), ' '))))")
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(counts, candidates).join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
