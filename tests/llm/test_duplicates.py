import hashlib
import random
import re
from collections import Counter, defaultdict

from eventide.llm import ngram_join
from eventide.llm.components import components
from eventide.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from eventide.llm.ngram_join import one_of_each_group, similar_groups
from eventide.llm.storage import written
from tests.llm.helpers import documents, odd_texts, sentences


def test_exact_groups_match_a_dictionary(spark):
    texts = odd_texts() + ["a b", "ab", " a  b ", "A b"]
    got = {r.doc_id: r for r in duplicate_groups(documents(spark, texts)).collect()}
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(k)
    for content, ids in groups.items():
        best = min(ids, key=lambda k: (-len(texts[k] or ""), k))
        for k in ids:
            row = got[k]
            assert (row.keep_id, row.group_size, row.kept) == (best, len(ids), k == best)
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_repeated_ids_leave_one_row(spark):
    docs = documents(spark, odd_texts())
    twice = docs.union(docs).union(documents(spark, ["word "], first_id=3))
    assert duplicate_groups(twice).where("kept").count() == 5
    kept = drop_exact_duplicates(twice)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 5 and "word " in texts


def test_no_rows(spark):
    none = documents(spark, ["a"]).where("false")
    assert duplicate_groups(none).count() == drop_exact_duplicates(none).count() == similar_groups(none).count() == 0


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    names = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(names[a], names[b]), min(names[a], names[b])
                names = [new if x == old else x for x in names]
    return {k: (len(s), names[k]) for k, s in enumerate(sets)}


def edited(text: str, changes: int, draw: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = "x%d" % draw.randrange(10**6)
    return " ".join(words)


def test_similar_groups_match_all_pairs(spark):
    draw = random.Random(4)
    base = sentences(12, words=60) + sentences(4, seed=3, words=400) + sentences(4, seed=5, words=9)
    texts = odd_texts() + base
    for text in base:
        texts += [edited(text, draw.randint(0, 4), draw) for _ in range(8)]
        texts += [" ".join(text.split()[:draw.randint(4, 400)]) for _ in range(3)]
    for size, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in similar_groups(documents(spark, texts), size, percent).collect()}
        assert got == brute_groups(texts, size, percent)


def test_crowded_passage_loses_no_link(spark):
    # Many short texts around one passage share tiles without being similar; some pairs among them are.
    draw = random.Random(8)
    passage = sentences(1, seed=21, words=40)[0]
    texts = []
    for tail in sentences(40, seed=22, words=14):
        texts += [f"{passage} {tail}", edited(f"{passage} {tail}", 1, draw)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts), 4, 85).collect()}
    assert got == brute_groups(texts, 4, 85)


def test_one_document_of_each_group_stays(spark):
    base = sentences(5, words=80)
    kept = one_of_each_group(documents(spark, base + [t + " end" for t in base] + [None, ""]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 10, 11]


def test_near_copies_with_repeated_and_missing_ids(spark):
    a, b, c, d, e = sentences(5, seed=31, words=80)
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (None, d), (None, d + " end"), (4, e), (4, e),
            (None, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "h", None, "k", "s", None, "x") for k, t in rows], documents(spark, ["a"]).schema)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect()]
    assert Counter(got) == Counter([(1, a), (2, b), (3, c), (None, d), (4, e), (None, ""), (None, "")])


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)}


def test_large_texts_with_a_common_passage_are_not_moved(spark, monkeypatch):
    moved = []

    def counted(df, name):
        rows = written(df, name)
        if name == "texts":
            moved.append(rows.count())
        return rows

    monkeypatch.setattr(ngram_join, "written", counted)
    draw = random.Random(5)
    passage = " ".join(sentences(6, seed=3))
    texts = [f"{passage} " + " ".join(sentences(100, seed=k)) for k in range(10, 22)]
    alone = documents(spark, texts)
    assert {r.component_id for r in similar_groups(alone).collect()} == set(range(12))
    assert sum(moved) == 0
    # Copies with a few other words, one of them long enough for a bitmap of another width.
    copies = [edited(texts[0], 20, draw), texts[1] + " " + " ".join(sentences(20, seed=2))]
    found = {r.doc_id: r.component_id for r in similar_groups(documents(spark, texts + copies)).collect()}
    assert found == {**{k: k for k in range(12)}, 12: 0, 13: 1}
