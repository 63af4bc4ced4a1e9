"""Small tables for the tests, with every kind of odd row. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, hash string, node string, key string, score string, _id string, shard string"


def documents(spark, texts: list, first_id: int = 0):
    """Documents with ids in order, and extra columns named like those the operators use inside."""
    rows = [(first_id + k, t, "h", None, "k", "s", None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(n: int, seed: int = 1, words: int = 30) -> list[str]:
    draw = random.Random(seed)
    names = ["".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    return [" ".join(draw.choice(names) for _ in range(words)) for _ in range(n)]


def odd_texts() -> list:
    """NULL, empty, blank, one word, repeated rows and a very long text."""
    long = " ".join(sentences(40, seed=9, words=100))
    return [None, "", "  \n\t ", "word", "word", "Ünï cödé 文字 'S", long, long, "a " * 3000]
