"""Link texts whose sets of word n-grams have a high Jaccard similarity.

The join is exact and compares few pairs. Sets of similar size form a band. In
a band, similar sets differ in at most k shingles, so when the hash range is
cut into more than k tiles, two similar sets agree fully in at least one tile.
Only sets that share a whole tile are paired. Then bitmaps of hashed shingles, a
small one and a large one, bound a pair's overlap from above, and so does one as
wide as the set for pairs of large sets. Only pairs that can still be similar have
their sorted arrays intersected.

Equal sets are one node from the start. A large group of similar texts is not
paired with itself: its members are compared with a few others of their tile,
which joins them into one component, and only members of different components
are compared further.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.hashing import mixed
from eventide.llm.id_bitmap import may_be_among
from eventide.llm.storage import written
from eventide.llm.words import WHITE_SPACE, column_words, gram_hashes, slices
from eventide.session import ensure_shipped

BAND_GROWTH = 1.5
BITS = 1024
FOLDS = 4  # parts of the bitmap that are laid over each other for the small one
BITMAP = [f"b{k}" for k in range(BITS // 64)]
NEAR = 1  # members before it in a tile that each member is compared with at first, beside the first one


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, all in one array, and its bounds.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    words, bounds = column_words(texts, WHITE_SPACE)
    grams = gram_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(mixed(grams[start:end - size + 1])))
        elif end > start:
            sets.append(mixed(gram_hashes(words[start:end], end - start) + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, "uint64"))
    return np.concatenate([np.zeros(0, "uint64"), *sets]), np.cumsum([0, *map(len, sets)])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, modulo 2**64; an empty run gives 0."""
    total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(values, dtype="uint64")])
    return total[bounds[1:]] - total[bounds[:-1]]


def nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    return mixed(sums(mixed(grams), bounds) + np.diff(bounds).astype("uint64")).view("int64")


def parities(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of 64-bit parts for each set: its shingles by hash into ``BITS`` cells, counted modulo 2."""
    rows = [np.zeros((0, BITS // 64), "int64")]
    for start in range(0, len(bounds) - 1, 256):  # sets at once, as the counts take far more memory than the bits
        some = bounds[start:start + 257]
        cell = (grams[some[0]:some[-1]] % np.uint64(BITS)).astype("int64")
        cell += np.repeat(np.arange(len(some) - 1), np.diff(some)) * BITS
        odd = np.bincount(cell, minlength=(len(some) - 1) * BITS) & 1
        rows.append(np.packbits(odd.astype("uint8")).view("int64").reshape(-1, BITS // 64))
    return np.concatenate(rows)


def wide_parity(grams: np.ndarray) -> bytes | None:
    """A bitmap like that of ``parities`` with a bit or more for each shingle of a large set; None for a small one.

    The widths are powers of 2, so a wider one can be folded to a narrower one.
    """
    if len(grams) <= BITS:
        return None
    bits = 1 << (len(grams) - 1).bit_length()
    odd = np.bincount((grams % np.uint64(bits)).astype("int64"), minlength=bits) & 1
    return np.packbits(odd.astype("uint8")).tobytes()


def bits_apart(x: bytes, y: bytes) -> int:
    """In how many bits two wide bitmaps differ, the wider one folded."""
    x, y = np.frombuffer(x, "uint8"), np.frombuffer(y, "uint8")
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, width)) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


class Bands:
    """Size bands for a similarity of ``percent``, and the tiles of each."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.percent = percent
        lows = [1]
        while lows[-1] < largest:
            lows.append(max(lows[-1] + 1, int(lows[-1] * BAND_GROWTH)))
        self.lows = np.array(lows, "int64")
        # The most shingles in which a set of the band and a larger similar one differ.
        self.differ = (100 - percent) * (self.lows[1:] - 1) // percent
        # Some tiles more, as a few of them are empty.
        self.tiles = np.where(self.differ > 0, self.differ + 2 + self.differ // 16, 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, side="right") - 1

    def keys(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of which two similar sets share at least one, and the set of each key."""
        sizes = np.diff(bounds)
        own = self.of(np.maximum(sizes, 1))
        # A similar smaller set may lie in the band below.
        reach = self.of(np.maximum(-(-sizes * self.percent // 100), 1)) < own
        found = [self._tile_keys(grams, bounds, own, sizes > 0), self._tile_keys(grams, bounds, own - 1, reach)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _tile_keys(self, grams, bounds, band, use):
        use = use & (self.tiles[band] > 0)
        sets = np.flatnonzero(use)
        sizes = np.diff(bounds)
        member = np.repeat(use, sizes)
        of_set = np.repeat(np.arange(len(use)), sizes)[member]
        grams = grams[member]
        if not len(grams):
            return np.zeros(0, "uint64"), np.zeros(0, "int64")
        tile = ((grams >> np.uint64(32)) * self.tiles[band][of_set].astype("uint64")) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (tile[1:] != tile[:-1]) | (of_set[1:] != of_set[:-1])]))
        total = sums(mixed(grams), np.append(first, len(grams)))
        of_key = of_set[first]
        keys = mixed(total + mixed(tile[first] * np.uint64(1024) + band[of_key].astype("uint64")))
        # With too few tiles in use, a set is found by its least shingles instead.
        filled = np.bincount(of_key, minlength=len(use))
        extra_keys, extra_sets = [], []
        for k in sets[filled[sets] <= self.differ[band[sets]]].tolist():
            start, size = bounds[k], int(sizes[k])
            own = np.flatnonzero(of_set == k)[:size + (-size * self.percent // 100) + 1]
            extra_keys.append(mixed(grams[own] ^ np.uint64(0x5555555555555555)))
            extra_sets.append(np.full(len(own), k))
        return np.concatenate([keys, *extra_keys]), np.concatenate([of_key, *extra_sets])


def text_hash(text: str) -> Column:
    """Tells rows apart that carry the same id, or none."""
    return F.xxhash64(F.col(text))


def set_table(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node``, a bitmap of shingle counts modulo 2, in ``BITMAP``, and the ``wide`` one."""
    def describe(batches):
        for whole in batches:
            for batch in slices(whole, 1):
                grams, bounds = shingle_sets(batch.column(1), size)
                sizes = np.diff(bounds)
                bits = parities(grams, bounds)
                wide = [wide_parity(grams[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(sizes.astype("int64")), pa.array(nodes(grams, bounds)),
                     *[pa.array(np.ascontiguousarray(b)) for b in bits.T], pa.array(wide, pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "node", *BITMAP, "wide"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col), text_hash(text_col)).mapInArrow(
        describe, ", ".join(f"{name} long" for name in ["doc_id", "text_hash", "n_shingles", "node", *BITMAP])
        + ", wide binary")


def folded(sets: DataFrame) -> DataFrame:
    """``node, n_shingles`` and the small bitmap of each set, which holds counts modulo 2 as well."""
    size = len(BITMAP) // FOLDS
    parts = [reduce(Column.bitwiseXOR, [F.col(name) for name in BITMAP[k::size]]).alias(BITMAP[k]) for k in range(size)]
    return sets.select("node", "n_shingles", *parts)


def tile_members(docs: DataFrame, size: int, percent: int, text_col: str) -> DataFrame:
    """``key, node``: the keys of every set. Equal sets in one task count once."""
    bands = Bands(percent)

    def emit(batches):
        seen: set[int] = set()
        for whole in batches:
            for batch in slices(whole, 0):
                grams, bounds = shingle_sets(batch.column(0), size)
                node = nodes(grams, bounds)
                new = np.zeros(len(node), bool)
                for k, n in enumerate(node.tolist()):
                    if n not in seen:
                        new[k] = True
                        seen.add(n)
                keys, of_set = bands.keys(grams, bounds)
                use = new[of_set]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[use].view("int64")), pa.array(node[of_set[use]])], names=["key", "node"])

    return docs.select(text_col).mapInArrow(emit, "key long, node long")


def can_be_similar(percent: int, bitmap: list[str]) -> Column:
    """Whether sizes and bitmaps of ``x`` and ``y`` leave room for enough overlap.

    Bits that differ stand for at least as many shingles that only one set has.
    """
    apart = sum(F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in bitmap)
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    small = F.least("x.n_shingles", "y.n_shingles")
    overlap = F.least(small, F.floor((both - apart) / 2))
    return 100 * overlap >= percent * (both - overlap)


def close_if_large(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` without those of two large sets whose wide bitmaps leave no room for enough overlap.

    Large sets fill the bitmaps of fixed width, which then tell hardly any two of them apart.
    """
    large = sets.where("wide IS NOT NULL").select("node", "n_shingles", "wide").dropDuplicates(["node"])
    x, y = (large.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                         F.col("wide").alias(f"wide_{name}")) for name in "ab")

    def compare(batches):
        for batch in batches:
            keep = []
            for n_x, n_y, wide_x, wide_y in zip(*[batch.column(k) for k in range(2, 6)]):
                both = n_x.as_py() + n_y.as_py()
                overlap = min(n_x.as_py(), n_y.as_py(), (both - bits_apart(wide_x.as_py(), wide_y.as_py())) // 2)
                keep.append(100 * overlap >= percent * (both - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = pairs.join(x, "a", "left").join(y, "b", "left")
    both_large = F.col("wide_a").isNotNull() & F.col("wide_b").isNotNull()
    return (known.where(~both_large).select("a", "b")
            .union(known.where(both_large).select("a", "b", "n_a", "n_b", "wide_a", "wide_b")
                   .mapInArrow(compare, "a long, b long")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int,
                  id_col: str, text_col: str) -> DataFrame:
    """The pairs of nodes ``a, b`` whose sets are similar, by intersecting them."""
    pairs = written(close_if_large(pairs, sets, percent), "close-pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    copies = sets.join(wanted, "node").groupBy("node", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    one_each = written(copies.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "rows")).alias("row"))
                       .select("node", F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"),
                               F.col("row.rows").alias("rows")), "pair-nodes")
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), text_hash(text_col).alias("hash"),
                         F.col(text_col).alias("text"))
             .where(may_be_among(one_each.select("_id"))(F.col("id")))
             .join(one_each, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")))
             .select("node", "text", "rows"))
    texts = written(texts, "texts")
    # Rows that repeat both id and text would multiply the pairs.
    texts = texts.where("rows = 1").union(texts.where("rows > 1").dropDuplicates(["node"]))
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches):
        for whole in batches:
            for batch in slices(whole, 2):
                left, left_bounds = shingle_sets(batch.column(2), size)
                right, right_bounds = shingle_sets(batch.column(3), size)
                keep = []
                for k in range(len(batch)):
                    x = left[left_bounds[k]:left_bounds[k + 1]]
                    y = right[right_bounds[k]:right_bounds[k + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def linked_rows(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` of every row; linked rows share the component."""
    ensure_shipped(docs.sparkSession)
    sets = written(set_table(docs, size, id_col, text_col), "shingle-sets")
    tile = Window.partitionBy("key").orderBy("node")
    before = F.array(*[F.lag("node", k).over(tile) for k in range(1, NEAR + 1)], F.first("node").over(tile))
    members = written(
        tile_members(docs, size, percent, text_col)
        .select("key", "node", before.alias("before"), F.row_number().over(tile).alias("nth"))
        .where(F.element_at("before", -1) < F.col("node")), "tile-members")

    one_each = sets.dropDuplicates(["node"]).drop("doc_id", "text_hash", "wide")

    def possible(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
        return (pairs.alias("p").join(bitmaps.alias("x"), F.col("p.a") == F.col("x.node"))
                .join(bitmaps.alias("y"), F.col("p.b") == F.col("y.node"))
                .where(can_be_similar(percent, bitmaps.columns[2:])).select("p.a", "p.b"))

    first = members.select(F.explode("before").alias("a"), F.col("node").alias("b")).where("a < b").distinct()
    # The small bitmaps spare most pairs the large ones.
    first = possible(written(possible(first, folded(one_each)), "pairs"), one_each.select("node", "n_shingles", *BITMAP))
    links = written(similar_pairs(written(first, "pairs"), sets, docs, size, percent, id_col, text_col), "links")
    named = components(links)

    # Tiles with more members than were compared: pairs that no chain of links joins yet.
    large = members.where(F.col("nth") > NEAR + 2).select("key").distinct()
    crowd = members.join(large, "key")
    crowd = crowd.select("key", "node").union(crowd.select("key", F.element_at("before", -1))).distinct()
    crowd = (crowd.join(named, "node", "left")
             .select("key", "node", F.coalesce("component", "node").alias("component")))
    split = crowd.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    crowd = written(crowd.join(split.where("least < most").select("key"), "key").join(one_each, "node"), "crowds")
    if not crowd.isEmpty():
        apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) \
            & (F.col("x.component") != F.col("y.component")) & can_be_similar(percent, BITMAP)
        rest = (crowd.alias("x").join(crowd.alias("y"), apart)
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
        more = similar_pairs(written(rest, "pairs"), sets, docs, size, percent, id_col, text_col)
        named = components(links.union(more))

    return sets.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    Two documents are linked when their sets of ``size``-word shingles overlap in
    ``percent`` of their union. Returns a row per input row: ``doc_id,
    n_shingles, component_id`` (the least id that links lead to, itself
    included). Words are separated by ASCII white space, and A to Z count as
    small letters. A text without words, or NULL, is linked with nothing.
    """
    grouped = linked_rows(docs, size, percent, id_col, text_col)
    full, empty = grouped.where("n_shingles > 0"), grouped.where("n_shingles = 0")
    # Written, so that the join below can split a component that holds many documents.
    least = written(full.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    return (full.join(least, "component").select("doc_id", "n_shingles", "component_id")
            .union(empty.select("doc_id", "n_shingles", "doc_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of linked ones, and all without words.

    The smallest id stays, a NULL id comes last. Rows are told apart by id and
    text, so ids may repeat or be missing.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = written(linked_rows(docs, size, percent, id_col, text_col).where("n_shingles > 0")
                   .groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows")), "linked-rows")
    first = rows.groupBy("component").agg(F.min(rank).alias("first"))
    ranked = written(rows.join(first, "component").select(
        "doc_id", "text_hash", "rows", (rank == F.col("first")).alias("stays")).where("NOT stays OR rows > 1"), "later")
    unsure = may_be_among(ranked.select("doc_id"))(F.col(id_col))
    # Whole rows travel in one column, so that no name of theirs clashes.
    moved = docs.where(unsure).select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"),
                                      text_hash(text_col).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    kept = docs.where(~unsure).unionByName(moved.join(ranked, same, "left_anti").select("doc.*"))
    repeated = ranked.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(moved.join(repeated, same).dropDuplicates(["id", "hash"]).select("doc.*"))
