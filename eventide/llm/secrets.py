"""Find credentials in texts: known forms by pattern, others by how random they look.

Assigned passwords and tokens, access keys and long hexadecimal strings have
patterns of their own. Any other long run of key-like characters is put to a
battery of tests: are its characters spread evenly over the alphabet of its
likely encoding (chi-squared), do they change sides of that alphabet as often
as chance has it (runs), and do neighbours correlate? A key passes all three,
an identifier or a path does not. A key in a link would fail together with the
words around it, so the parts of a run are tested as well. How strict the battery is follows from the
corpus: for every class of lengths, the bar is the lowest at which no more
ordinary strings than a given share show among those reported. It rises only on
evidence beyond chance, so a key is found in a corpus with few others too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written

KEY_CHARS = "[A-Za-z0-9+/_-]"
# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Whole runs of key-like characters, the parts of a path, and the parts between any separators.
CANDIDATES = [rf"(?<!{chars}){chars}{{20,}}" for chars in (KEY_CHARS, "[A-Za-z0-9+_-]", "[A-Za-z0-9+]")]

# Encodings from the narrowest alphabet to the widest.
ENCODINGS = [
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_",
]
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"
P_BINS = 100


def matches(text: Column, kind_no: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches, in code points, whose ``group`` is long enough.

    The pieces between matches and the matches alternate, so their lengths
    add up to positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["found"].alias("value"))
        long_enough = F.coalesce(F.length(part["counted"]) >= least, F.lit(False))
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step, lambda s: s["spans"])) \
        .otherwise(F.array().cast(SPAN))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (error below 1e-7)."""
    size = F.abs(z)
    t = 1 / (1 + 0.2316419 * size)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-size * size / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(value: Column) -> Column:
    """p-value of the hypothesis that the string is random in its encoding.

    Fisher's sum combines the three tests; each p-value is kept above 1e-12.
    """
    def battery(alphabet: Column) -> Column:
        codes = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - 1)
        return F.transform(F.array(F.struct(codes.alias("codes"), F.length(alphabet).alias("k"))), tests)[0]

    def tests(x: Column) -> Column:
        codes, k = x["codes"], x["k"].cast("double")
        n = F.size(codes).cast("double")
        squares = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda s, c: s + F.pow(
            (F.length(value) - F.length(F.replace(value, c, F.lit("")))).cast("double"), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))

        high = F.aggregate(codes, F.lit(0.0), lambda s, c: s + F.when(c * 2 >= k, 1.0).otherwise(0.0))
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"),
                             F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when(
            (p["a"] * 2 >= k) != (p["b"] * 2 >= k), 1.0).otherwise(0.0))
        expected = 2 * high * (n - high) / n
        spread = F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-6))
        runs = (changes - expected) / F.sqrt(spread)

        # Sums of deviations from the mean, from plain sums, so that a run is gone through once for each.
        total = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c)
        mean = total / n
        around = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c * c) - total * mean
        inner = 2 * total - codes[0] - F.element_at(codes, -1)
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"]) - mean * inner + (n - 1) * mean * mean
        serial = (product / F.greatest(around, F.lit(1e-6)) + 1 / n) * F.sqrt(n)

        p_values = [upper_tail(uneven), 2 * upper_tail(F.abs(runs)), 2 * upper_tail(F.abs(serial))]
        half = -sum(F.log(F.greatest(p, F.lit(1e-12))) for p in p_values)
        return F.exp(-half) * (1 + half + half * half / 2)

    narrowest = F.coalesce(*[F.when(F.translate(value, a, "") == "", F.lit(a)) for a in ENCODINGS])
    # An array of one binds the alphabet, so that it is found once and not for every character.
    return F.transform(F.array(narrowest), battery)[0]


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def bars(candidates: DataFrame, share: float) -> dict[int, float]:
    """For every class of lengths, the p-value from which strings are reported.

    p-values of random strings are even over 0 to 1, those of ordinary strings
    gather at 0. Twice the count above one half therefore estimates the random
    ones, and what exceeds them above a bar are ordinary strings. With few
    strings that excess is mostly chance, so two standard deviations of it are
    allowed for. The table is one row for each length class and hundredth.
    """
    rows = (candidates.groupBy("length_class", F.least(F.floor(F.col("p") * P_BINS), F.lit(P_BINS - 1)).alias("bin"))
            .count().collect())
    counts: dict[int, list[int]] = {}
    for row in rows:
        counts.setdefault(row["length_class"], [0] * P_BINS)[row["bin"]] += row["count"]
    found = {}
    for length_class, by_bin in counts.items():
        upper = sum(by_bin[P_BINS // 2:])
        for k in range(1, P_BINS):
            reported = sum(by_bin[k:])
            excess = reported - 2 * upper * (1 - k / P_BINS)
            chance = math.sqrt(max(reported - upper, 0) + upper * (1 - 2 * k / P_BINS) ** 2)
            if excess <= share * reported + 2 * chance:
                found[length_class] = k / P_BINS
                break
    return found


def find_secrets(docs: DataFrame, false_share: float = 0.05, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets of every text: ``doc_id, base, random``, two arrays of spans.

    ``base`` has the matches of ``PATTERNS``, ``random`` the strings beside
    them that pass the battery. Where a run and a part of it both pass, the run
    is reported, so that no key is cut at a separator of its own. Beyond chance, at most ``false_share`` of those are expected to
    be ordinary strings. Spans count code points and end before ``end``. A NULL
    text counts as empty and has none; rows that repeat stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[matches(text, no, *pattern) for no, pattern in enumerate(PATTERNS)])
    runs = F.array_distinct(F.concat(*[matches(text, len(PATTERNS), "random", c) for c in CANDIDATES]))
    rows = docs.select(F.col(id_col).alias("doc_id"), base.alias("base"), runs.alias("runs"))

    def place(r: Column) -> list[Column]:
        return [r[c].alias(c) for c in ("start", "kind_no", "end", "kind")]

    new = F.filter("runs", lambda r: (
        r["value"].rlike("[0-9]") & r["value"].rlike("[A-Za-z]")
        & ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))
    # Only places and results are stored, never the secrets themselves.
    tested = F.transform(new, lambda r: F.struct(
        *place(r), randomness(r["value"]).alias("p"),
        F.floor(F.log2((r["end"] - r["start"]).cast("double")) * 2).cast("int").alias("length_class")))
    places = F.transform("base", lambda r: F.struct(*place(r)))
    found = written(rows.select("doc_id", places.alias("base"), tested.alias("runs")), "secrets")
    limits = bars(found.select(F.inline("runs")), false_share)
    pairs = [F.lit(x) for pair in limits.items() for x in pair] or [F.lit(0), F.lit(2.0)]
    bar = F.create_map(*pairs)
    kept = F.filter("runs", lambda r: r["p"] >= F.coalesce(bar[r["length_class"]], F.lit(2.0)))
    widest = F.filter("kept", lambda r: ~F.exists("kept", lambda w: (
        (w["start"] <= r["start"]) & (r["end"] <= w["end"]) & (r["end"] - r["start"] < w["end"] - w["start"]))))
    random = F.transform(widest, lambda r: F.struct(*place(r)))
    return found.select("doc_id", "base", kept.alias("kept")).select("doc_id", "base", random.alias("random"))


def secret_digests(secrets: DataFrame) -> DataFrame:
    """Counts by kind and spans as text, without the secrets themselves."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    return secrets.select(
        "doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))
