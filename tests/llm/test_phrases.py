import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm import phrases
from eventide.llm.phrases import Summary, collocations
from tests.llm.helpers import odd_texts


def brute(rows, threshold, longest, top):
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[k:k + n])) for k in range(len(words) - n + 1))
    often = {x: a for x, a in counts.items() if a >= threshold and len(x[1]) > 1}
    inside = {}
    for (lang, words), a in often.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                part = lang, words[k:k + n]
                inside[part] = max(a, inside.get(part, 0))
    found = {}
    for (lang, words), a in often.items():
        if inside.get((lang, words), 0) < a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * words_of[lang] // (l * r), k, l, r) for l, r, k in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, words_of[lang]))
    return sorted((lang, rank, p.decode(), -a, l, r, n, -s) for lang, all_ in found.items()
                  for rank, (s, a, p, l, r, n) in enumerate(sorted(all_)[:top], 1))


def made_up(n, seed=2):
    """Texts with set phrases, odd spacing and marks, in languages of which one is missing."""
    draw = random.Random(seed)
    names = [draw.choice(["Ab", "é", "x-", "文", "o'", "q"]) + str(k) for k in range(60)]
    fixed = [" ".join(draw.choices(names, k=size)) for size in (2, 3, 4, 5, 6) for _ in range(3)]
    for _ in range(n):
        parts = [draw.choice(fixed) if draw.random() < 0.4 else draw.choice(names) for _ in range(40)]
        yield "".join(p + draw.choice([" ", " ", "  ", "\t", ", ", ". ", "\n"]) for p in parts), draw.choice(["a", "b", None, "und"])


def table(spark, rows):
    return spark.createDataFrame([(t, x, "p", 1) for t, x in rows], "text string, lang string, phrase string, n int").repartition(5)


def test_phrases_match_plain_counting(spark, monkeypatch):
    rows = [*made_up(150), *[(t, "a") for t in odd_texts()], (" ".join(t for t, _ in made_up(60, seed=8)), "b")]
    expected = brute(rows, 8, 5, 60)
    assert len(expected) > 100
    got = collocations(table(spark, rows), threshold=8, top=60).collect()
    assert sorted(map(tuple, got)) == expected
    # Small hash partitions, summaries and stretches, so that counts are lowered and texts are cut.
    monkeypatch.setattr(phrases, "PART_BYTES", 4000)
    monkeypatch.setattr(phrases, "SEGMENT", 700)
    monkeypatch.setattr(phrases, "HELD", 300)
    assert sorted(map(tuple, collocations(table(spark, rows), threshold=8, top=60).collect())) == expected


def test_score_passes_64_bits(spark):
    counts = spark.createDataFrame([("a", "", 4 * 10**15), ("a", "x", 10**9), ("a", "y", 3 * 10**9), ("a", "x y", 7 * 10**8)],
                                   "lang string, phrase string, n long")
    candidates = counts.where("phrase = 'x y'").selectExpr("lang", "phrase", "n AS a", "split(phrase, ' ') AS words")
    (row,) = phrases.scored(counts, candidates).collect()
    assert row.score == 1000 * 7 * 10**8 * 4 * 10**15 // (3 * 10**18)


@pytest.mark.parametrize("capacity", [1, 20, 300])
def test_summary_loses_no_frequent_entry(capacity):
    draw = np.random.default_rng(capacity)
    summary, true = Summary(50, capacity), Counter()
    for _ in range(40):
        hashes, counts = np.unique((draw.pareto(1, 500) * 10).astype("uint64"), return_counts=True)
        summary.add(hashes, counts)
        true.update(dict(zip(hashes.tolist(), counts.tolist())))
    found = set(summary.frequent().tolist())
    assert {h for h, n in true.items() if n >= 50} <= found
    assert summary.lost < 50


def test_counts_do_not_grow_with_tasks(spark):
    """However many tasks hold an n-gram, it is one row, and its words are read from one text."""
    texts = [f"{' '.join(f'w{k}' for k in range(30))}, only {n}" for n in range(200)]
    docs = (spark.createDataFrame([(t, "a") for t in texts], "text string, lang string").repartition(20)
            .selectExpr("text", "lang", "crc32(text) AS text_number"))
    none = spark.sparkContext.broadcast(phrases.Survivors(np.zeros(phrases.FILTER_BITS // 8, "uint8")))
    counts = phrases.frequent_grams(docs, range(3), 0, none, 100, 3).cache()
    # 30 words and "only", 29 pairs, and all words.
    assert Counter(r.n for r in counts.collect()) == {200: 60, 200 * 32: 1}
    (number,) = {r.text_number for r in counts.collect()}
    assert number in {zlib.crc32(t.encode()) for t in texts}
    named = {r.phrase: r.n for r in phrases.named(counts, docs, 2).collect()}
    assert len(named) == 61 and named["w3 w4"] == named["only"] == 200 and named[""] == 6400


def test_no_words(spark):
    assert collocations(table(spark, [(None, None), ("", "a"), (" .,\n", "a")]), threshold=1).count() == 0
    assert collocations(table(spark, [("a", "a")]).where("false")).count() == 0
