import random
from collections import Counter

from eventide.llm.line_dedup import line_report, repeated_lines, without_repeated_lines
from eventide.llm.shards import assign_shards, write_shards
from tests.llm.helpers import documents, odd_texts, sentences


def near(a: list, b: list) -> bool:
    """One word replaced, added or missing."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_repeated_lines_match_all_pairs(spark):
    draw = random.Random(6)
    base = [s.split() for s in sentences(25, seed=17, words=8)]
    pool = []
    for line in base:
        k = draw.randrange(8)
        pool += [line, line, line[:k] + ["new"] + line[k + 1:], line[:k] + line[k + 1:], line[:k] + ["more"] + line[k:],
                 line[:k] + ["new"] + line[k + 1:] + ["end"], line[1:] + line[:1], line[:3]]
    draw.shuffle(pool)
    texts = ["\n".join(" ".join(x) for x in pool[k:k + 4]) for k in range(0, len(pool), 4)] + odd_texts()
    places = [((d, n), line.split()) for d, text in enumerate(texts) for n, line in enumerate((text or "").split("\n"))]
    places = [(p, w) for p, w in places if w]
    expected = set()
    for k, (place, line) in enumerate(places):
        if any(line == w for _, w in places[:k]):
            expected.add((*place, False))
        elif len(line) >= 5 and any(len(w) >= 5 and abs(len(line) - len(w)) < 2 and near(line, w) for _, w in places[:k]):
            expected.add((*place, True))
    docs = documents(spark, texts)
    repeated = repeated_lines(docs)
    got = [tuple(r) for r in repeated.collect()]
    # A line that repeats is an exact repetition, whatever else it is near to.
    assert Counter((d, n) for d, n, _ in got) == Counter((d, n) for d, n, _ in expected)
    assert {x for x in got if not x[2]} == {x for x in expected if not x[2]}
    report = {r.doc_id: r for r in line_report(docs, repeated).collect()}
    clean = {r.doc_id: r.text for r in without_repeated_lines(docs, repeated).collect()}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        drop = {n for d, n, _ in expected if d == k}
        assert set(report[k].dropped_lines) == drop and report[k].n_lines == len(lines)
        assert clean[k] == (text if not drop else "\n".join(x for n, x in enumerate(lines) if n not in drop))


def test_lines_of_repeated_rows_and_of_none(spark):
    text = "one two three four five six\nshort\vline\n" + "word " * 20000
    docs = documents(spark, [text])
    same = docs.union(docs)  # equal ids share their places, so all lines stay
    assert repeated_lines(same).count() == 0
    later = same.union(documents(spark, [text.replace("\v", " \t"), "one two 3 four five six"], first_id=5))
    assert sorted(map(tuple, repeated_lines(later).collect())) == [(5, 0, False), (5, 1, False), (5, 2, False), (6, 0, True)]
    assert repeated_lines(docs.where("false")).count() == 0


def test_shards_fit_and_split_only_when_needed(spark, tmp_path):
    texts = odd_texts() + sentences(300, seed=19)
    docs = documents(spark, texts)
    limit = 4000
    rows = assign_shards(docs, limit).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sums = Counter()
    for r in rows:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        sums[r.shard] += r.n_bytes
    members = Counter(r.shard for r in rows)
    assert all(size <= limit or members[shard] == 1 for shard, size in sums.items())
    assert all(sums[r.shard] == r.shard_bytes for r in rows)
    for shard in sums:  # the bucket that a shard was split from was too large
        parent = shard.split("-")[0][:-1]
        if shard:
            assert sum(n for s, n in sums.items() if s.startswith(parent)) > limit
    assert {r.shard for r in assign_shards(docs).collect()} == {""}
    write_shards(docs, assign_shards(docs, limit), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(texts)


def test_written_shards_hold_every_row_once(spark, tmp_path):
    """Ids that repeat with other texts, and equal rows that fill several shards."""
    same_id = documents(spark, sentences(60, seed=23)).selectExpr("7L AS doc_id", "text", "node")
    equal = spark.range(40).selectExpr("1L AS doc_id", "repeat('x', 100) AS text", "CAST(id AS STRING) AS node")
    docs = same_id.union(equal)
    write_shards(docs, assign_shards(docs, 1000), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter((r.doc_id, r.text, r.node) for r in back.collect()) == Counter(map(tuple, docs.collect()))
    sizes = back.selectExpr("input_file_name() AS f", "length(text) AS n", "shard").groupBy("shard").sum("n").collect()
    assert max(r[1] for r in sizes) <= 1000


def test_repeated_rows_fill_shards_of_their_own(spark):
    row = documents(spark, ["x" * 100])
    many = row
    for _ in range(5):
        many = many.union(many)
    rows = assign_shards(many.union(documents(spark, sentences(5), first_id=10)), 1000).collect()
    sums = Counter()
    for r in rows:
        sums[r.shard] += r.n_bytes
    assert len(rows) == 37 and max(sums.values()) <= 1000
    assert assign_shards(row.where("false"), 1000).count() == 0
