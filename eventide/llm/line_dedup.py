"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines are near when one word is replaced, added or missing. Each line emits
a key for every way of leaving out one word, and near lines share such a key
(a deletion neighbourhood):

* leaving out the word at the same place of equally long lines: all lines with
  that key are near to each other, so each is compared with the earliest;
* leaving out a word of the longer line gives the shorter line: those lines
  are compared with the shorter one, and that one with the earliest of them.

So groups are never paired with themselves. A near line has half of its words
unchanged at one end; only lines that share such a half with another one emit
keys, and only for words outside that half. This spares most of the expansion
and loses no pair. Texts are cut into lines and words once; later steps read a
table of the lines' places, hashes and half keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written

MASK = (1 << 40) - 1  # sums of so many bits stay in range for eight million words
BLANKS = "\t\v\f\r"  # white space inside a line, beside the space itself
HALVES = ["k0", "k1", "k2", "k3"]
BITMAP_ROWS = 1 << 18  # of 64 bits each


def word_code(place: Column) -> Column:
    """A number for a word at a place; a line's code is the sum over its words."""
    return F.xxhash64("word", place).bitwiseAND(F.lit(MASK))


def halves() -> list[Column]:
    """Keys of the first and the last half, for the line as the shorter and as the longer of a pair."""
    keys = []
    for shorter in (F.col("n_words"), F.col("n_words") - 1):
        half = F.floor(shorter / 2).cast("int")
        rest = (shorter - half).cast("int")
        keys += [F.xxhash64(shorter, F.lit("first"), F.slice("words", F.lit(1), half)),
                 F.xxhash64(shorter, F.lit("last"), F.slice("words", -F.greatest(rest, F.lit(1)), rest))]
    return keys


def words_of(line: str) -> Column:
    return F.array_remove(F.split(line, " "), "")


def line_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that are not blank, with their place, two hashes of their words and the keys of their halves."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Few texts have other white space than spaces, and looking for it is cheaper than replacing it.
    has_others = reduce(Column.__or__, [F.contains(text, F.lit(c)) for c in BLANKS])
    plain = F.when(has_others, F.translate(text, BLANKS, " " * len(BLANKS))).otherwise(text)
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(plain, "\n")).alias("line_no", "line"))
    return (lines.where(F.trim("line") != "")
            .select(F.struct("doc_id", "line_no").alias("place"), "line", words_of("line").alias("words"))
            .select("*", F.size("words").alias("n_words"))
            .select("place", "line", "n_words", F.xxhash64("words").alias("h1"),
                    F.xxhash64(F.lit("again"), "words").alias("h2"), *[k.alias(n) for n, k in zip(HALVES, halves())]))


def one_word_apart(a: str, b: str) -> Column:
    """Whether word lists ``a`` and ``b`` are equal up to one word, by their common ends."""
    longer = F.greatest(F.size(a), F.size(b))
    shorter = F.least(F.size(a), F.size(b))

    def common(x: Column, y: Column) -> Column:
        same = F.zip_with(F.slice(x, F.lit(1), shorter), F.slice(y, F.lit(1), shorter), lambda p, q: p == q)
        differs = F.array_position(same, False)
        return F.when(differs == 0, shorter).otherwise(differs - 1)

    return common(F.col(a), F.col(b)) + common(F.reverse(a), F.reverse(b)) >= longer - 1


def maybe_among(rows: DataFrame, name: str, wanted: DataFrame) -> DataFrame:
    """The rows whose hash ``name`` may be in ``wanted``, among them all that are.

    A bitmap of fixed size tells this where the rows are, so that a join moves
    only these. With very many hashes wanted it lets more rows pass, never fewer.
    """
    row = F.pmod(F.shiftright(name, 6), F.lit(BITMAP_ROWS))
    bit = F.expr(f"shiftleft(1L, CAST({name} & 63 AS INT))")
    bitmap = wanted.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_bits"))  # at most BITMAP_ROWS rows
    return (rows.withColumn("_row", row).join(F.broadcast(bitmap), "_row")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_row", "_bits"))


def sharing_halves(distinct: DataFrame) -> DataFrame:
    """``h1, h2, first, shared`` of lines that share a half; bit i of ``shared`` stands for the i-th of ``HALVES``."""
    keyed = distinct.select("h1", "h2", "first", F.posexplode(F.array(*HALVES)).alias("which", "key"))
    shared = written(keyed.groupBy("key").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b")
                     .select("key"), "shared-halves")
    return maybe_among(keyed, "key", shared).join(shared, "key").groupBy("h1", "h2", "first").agg(
        F.bit_or(F.expr("shiftleft(1, which)")).alias("shared"))


def variants(lines: DataFrame) -> DataFrame:
    """``h1, h2, first, key, kind``: a key for each word that may be the one in which a line differs."""
    # Lines move before they are cut into words, and the sums over words then need no exchange.
    each = (lines.repartition("h1", "h2").select("h1", "h2", "first", "shared", words_of("line").alias("words"))
            .select("h1", "h2", "first", "shared", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")))
    line = Window.partitionBy("h1", "h2")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    each = (each.withColumn("code", word_code(F.col("at"))).withColumn("moved", word_code(F.col("at") - 1))
            .withColumn("head", F.coalesce(F.sum("code").over(before), F.lit(0)))
            .withColumn("head_moved", F.coalesce(F.sum("moved").over(before), F.lit(0)))
            .withColumn("total", F.sum("code").over(line)).withColumn("total_moved", F.sum("moved").over(line)))

    def outside(shorter: Column, first_half: int, last_half: int) -> Column:
        """Whether the word lies outside a shared half."""
        return F.col("shared").bitwiseAND(F.when(F.col("at") >= F.floor(shorter / 2), first_half).otherwise(last_half)) > 0

    n = F.col("n_words")
    tail_moved = F.col("total_moved") - F.col("head_moved") - F.col("moved")
    keys = F.array(
        F.when(outside(n, 1, 2), F.struct(
            F.xxhash64(n, "at", F.col("total") - F.col("code")).alias("key"), F.lit("same").alias("kind"))),
        F.when(outside(n - 1, 4, 8), F.struct(
            F.xxhash64(n - 1, F.col("head") + tail_moved).alias("key"), F.lit("longer").alias("kind"))),
        F.when((F.col("at") == 0) & (F.col("shared").bitwiseAND(3) > 0), F.struct(
            F.xxhash64(n, "total").alias("key"), F.lit("whole").alias("kind"))))
    return each.select("h1", "h2", "first", F.explode(F.array_compact(keys)).alias("v")).select("h1", "h2", "first", "v.*")


def near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``h1, h2`` of ``distinct`` lines that are near to a line that comes earlier."""
    wanted = written(sharing_halves(distinct).withColumnRenamed("first", "place"), "sharing-lines")
    some = written(maybe_among(lines.select("h1", "h2", "place", "line"), "h1", wanted).join(wanted, ["h1", "h2", "place"])
                   .dropDuplicates(["h1", "h2"]).withColumnRenamed("place", "first"), "near-lines")
    emitted = written(variants(some), "line-variants")

    best = F.struct("first", "h1", "h2")
    kinds = ("same", "longer", "whole")
    earliest = emitted.groupBy("key").agg(*[F.min(F.when(F.col("kind") == k, best)).alias(k) for k in kinds],
                                          F.count_if(F.col("kind") == "same").alias("n_same"))
    earliest = earliest.where("n_same > 1 OR longer IS NOT NULL AND whole IS NOT NULL")  # most keys stand alone
    other = F.when(F.col("kind") == "same", F.col("same")).when(F.col("kind") == "longer", F.col("whole")) \
        .otherwise(F.col("longer"))
    pairs = (emitted.join(earliest, "key").withColumn("other", other).where("other.first < first")
             .select("h1", "h2", F.col("other.h1").alias("g1"), F.col("other.h2").alias("g2")).distinct())
    texts = some.select("h1", "h2", "line")
    return (pairs.join(texts, ["h1", "h2"]).join(texts.toDF("g1", "g2", "earlier"), ["g1", "g2"])
            .select("h1", "h2", words_of("line").alias("words"), words_of("earlier").alias("earlier"))
            .where(one_word_apart("words", "earlier")).select("h1", "h2").distinct())


def repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop: ``doc_id, line_no, near`` (False for an exact repetition).

    A line goes if an earlier one, by id and line number, is equal or near to
    it, whether or not that one stays. White space does not count, and blank
    lines, NULL and empty texts have none. Lines of fewer than ``min_words``
    words go only if they are equal: with one word changed they say something else.
    Rows that repeat an id share the places of their lines, so equal ones stay.
    """
    lines = written(line_table(docs, id_col, text_col), "lines")
    distinct = written(lines.groupBy("h1", "h2").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"), F.min("n_words").alias("n_words"),
        *[F.min(k).alias(k) for k in HALVES]), "distinct-lines")
    near = near_lines(lines, distinct.where(F.col("n_words") >= min_words)).withColumn("near", F.lit(True))
    # Most lines are neither near to another nor repeated, and need not be looked up.
    hits = distinct.select("h1", "h2", "first", "rows").join(near, ["h1", "h2"], "left").where("near OR rows > 1")
    return (lines.select("place", "h1", "h2").join(hits, ["h1", "h2"])
            .where(F.col("near") | (F.col("first") < F.col("place")))
            .select("place.doc_id", "place.line_no", (F.col("first") == F.col("place")).alias("near")))


def line_report(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its number of lines and the numbers of those to drop, from 0."""
    drop = repeated.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines"), F.count_if("near").alias("n_near"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.size(F.split(text, "\n")).alias("n_lines"))
            .join(drop, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines")))


def without_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents, with the given lines cut out of their texts."""
    drop = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    # Whole rows travel in one column, so that no name of theirs clashes.
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id")).join(drop, F.col("id") == F.col("doc_id"), "left")
    whole = F.col("doc").getField(text_col)
    left = F.filter(F.split(whole, "\n"), lambda line, n: ~F.array_contains("lines", n))
    text = F.when(F.col("lines").isNull(), whole).otherwise(F.array_join(left, "\n"))
    return rows.select(*[(text if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns])
