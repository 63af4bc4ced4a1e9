import numpy as np

from eventide.llm import embedding_dups
from eventide.llm.embedding_dups import linked_vectors
from eventide.llm.vector_graph import build, search, unit

SCHEMA = "vec_id long, embedding array<float>, vector string, ball int, part string"


def vectors(spark, rows, first_id: int = 0):
    """Made-up vectors with ids in order, and extra columns named like those used inside."""
    return spark.createDataFrame([(first_id + k, None if v is None else [None if x is None else float(x) for x in v],
                                   "v", 1, "p") for k, v in enumerate(rows)], SCHEMA).repartition(4)


def brute(rows, cosine=0.95):
    ok = [k for k, v in enumerate(rows) if v is not None and len(v) == 16 and all(x is not None for x in v)
          and np.isfinite(np.array(v, "float32")).all() and np.any(v)]
    x = unit(np.array([rows[k] for k in ok], "float32").astype("float64"))
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    name = list(range(len(ok)))
    for a, b in np.argwhere(linked).tolist():
        if name[a] != name[b]:
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = [new if n == old else n for n in name]
    got = {k: (0, k, True) for k in range(len(rows))}
    return got | {ok[k]: (int(linked[k].sum()), ok[name[k]], name[k] == k) for k in range(len(ok))}


def result(table, **more):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table, **more).collect()}


def groups_of_copies(draw, groups=25, size=12, spread=0.13):
    """Groups around one vector each, wide enough that some pairs in them are not linked."""
    middles = draw.normal(size=(groups, 16))
    return [m + spread * np.linalg.norm(m) / 4 * draw.normal(size=16) * draw.uniform(0.2, 3.5)
            for m in middles for _ in range(size)]


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = groups_of_copies(draw) + list(draw.normal(size=(200, 16)))
    rows += [rows[5], 7 * rows[5], 1e-30 * rows[5], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16,
             [float("inf")] + [1.0] * 15, [1.0] * 3, []]
    expected = brute(rows)
    assert len({n for n, _, _ in expected.values()}) > 8
    assert result(vectors(spark, rows)) == expected


def test_many_shards_and_parts(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = groups_of_copies(draw, 40, 10) + [draw.normal(size=16)] * 60
    expected = brute(rows)
    audits = []
    monkeypatch.setattr(embedding_dups, "SHARD", 40)
    monkeypatch.setattr(embedding_dups, "LARGEST_PART", 60)
    got = result(vectors(spark, rows), least_recall=1.0, report=lambda *x: audits.append(x))
    assert audits[-1][1] == 1.0
    assert got == expected


def test_repeated_rows_and_no_rows(spark):
    table = vectors(spark, [np.arange(1, 17), np.arange(16, 0, -1)])
    twice = linked_vectors(table.union(table)).collect()
    assert sorted(map(tuple, twice)) == [(0, 1, 0, True)] * 2 + [(1, 1, 1, True)] * 2
    assert linked_vectors(table.where("false")).count() == 0
    assert result(vectors(spark, [None, [0.0]])) == {0: (0, 0, True), 1: (0, 1, True)}


def test_graph_search_finds_the_range():
    draw = np.random.default_rng(5)
    x = unit(np.array(groups_of_copies(draw, 60, 15)))
    edges = [np.array(e) for e in build(x)]
    true = found = 0
    for query in x[::7]:
        near = set(np.flatnonzero(x @ query >= 0.9).tolist())
        got = search(query, [0], x, edges, 0.9, 16)
        assert near >= set(got) and len(set(got)) == len(got)
        true, found = true + len(near), found + len(got)
    assert found >= 0.9 * true
