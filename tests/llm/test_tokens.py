import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import tokenizing
from eventide.llm.packing import best_two_fit, pack
from eventide.llm.token_counts import length_histogram, length_quantiles, totals_at_limits
from eventide.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from eventide.llm.tokenizing import TokenEncoder, tokenizer_path
from tests.llm.helpers import documents, odd_texts, sentences

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def expected(path: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_library(path, monkeypatch):
    draw = random.Random(2)
    texts = odd_texts() + ["".join(draw.choice("aab'sTRe  \n\t1!é\xa0Ⱥlmvd'''½文") for _ in range(draw.randint(0, 40)))
                           for _ in range(3000)]
    texts += ["one <|endoftext|> two", "<|ENDOFTEXT|>", "a" * 60 + " b  <|startoftext|>  c d<|endoftext|>文"]
    for longest in (1 << 20, 50):
        monkeypatch.setattr(tokenizing, "LONG", longest)
        got = TokenEncoder(path).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == expected(path, texts)


def test_histogram_answers_every_limit(spark):
    texts = odd_texts() + sentences(20)
    lengths = [len(x) for x in expected(BYTES, texts)]
    table = length_histogram(documents(spark, texts), BYTES)
    for row in table.collect():
        assert row.n_docs == lengths.count(row.n_tokens)
        assert row.docs_longer == sum(x > row.n_tokens for x in lengths)
        assert row.truncated_tokens == sum(min(x, row.n_tokens) for x in lengths)
    got = {r.context_limit: r.truncated_tokens for r in totals_at_limits(table, [0, 17, 10**6]).collect()}
    assert got == {limit: sum(min(x, limit) for x in lengths) for limit in (0, 17, 10**6)}
    half = length_quantiles(table, [0.5]).first().n_tokens
    assert half == sorted(lengths)[(len(lengths) - 1) // 2]


def test_packing_places_every_piece_once(spark):
    texts = odd_texts() + sentences(60)
    docs = documents(spark, texts)
    rows = pack(docs.union(docs), WORDS, sequence_length=128).collect()
    pieces = Counter()
    for ids in expected(WORDS, texts):
        ids = ids + [0]
        for at in range(0, len(ids), 128):
            pieces[tuple(ids[at:at + 128]), at] += 2
    assert Counter((tuple(r.ids), r.start) for r in rows) == pieces
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    ends: dict = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    # No packing has fewer sequences than the tokens fill, or than there are pieces of more than half of one.
    least = max(-(-sum(r.length for r in rows) // 128), sum(r.length > 64 for r in rows))
    assert max(ends.values()) <= 128 and len(ends) <= least + 2
    assert pack(docs.where("false"), WORDS).count() == 0


def test_two_pieces_replace_the_smallest():
    # 6 and 3 fill greedily and leave a gap of 1; 2 and 2 fill the place of 3 fully.
    assert best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_token_files_round_trip(spark, tmp_path):
    texts = odd_texts() + sentences(30)
    docs = documents(spark, texts).union(spark.createDataFrame([(None, "no id", *[""] * 6)], docs_schema(spark)))
    files = write_token_files(docs, f"{tmp_path}/tokens", BYTES, frame_bytes=2000)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, ids) in zip(got, [(None, expected(BYTES, ["no id"])[0]), *enumerate(expected(BYTES, texts))],
                                  strict=True):
        ids = np.array(ids + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def docs_schema(spark):
    return documents(spark, ["a"]).schema


def test_one_document_is_found_and_damage_is_noticed(tmp_path):
    path = os.path.join(tmp_path, "a.tokens")
    writer = TokenFileWriter(path, 400)
    for k in range(50):
        writer.add(k // 2, np.arange(k, dtype="<u4").tobytes())
    writer.close()
    file = TokenFile(path)
    assert len(file.frames) > 5
    assert [len(x) for x in file.find(17)] == [34, 35] and not list(file.find(99))
    data = bytearray(open(path, "rb").read())
    data[int(file.starts[2]) + 12] ^= 255
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        list(TokenFile(path).frame(2))
    assert list(TokenFile(path).frame(1))
