import hashlib
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm.alignment import Aligner, align_tokens, aligned_documents
from eventide.llm.tokenizing import tokenizer_path
from tests.llm.helpers import documents, odd_texts, sentences

FILES = [tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")]

# Made up: marks that tokenizers know, the piece model's own space, runs of white space, other scripts.
STRANGE = ["one <|endoftext|> two <s> three", "a\u2581b", " ", "  two  spaces  ", "tab\tand\n\nlines \n", "\x00 nul",
           "naïve café №5", "日本語のテキスト", "👩‍👩‍👧 emoji", "x" * 500, " " * 300 + "end", "a\xa0b\u3000c"]


def encodings(texts):
    """The libraries' own ids of every whole text, None where they do not give back its bytes."""
    bpe, piece = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    bpe.encode_special_tokens = True
    for text in texts:
        if not text:
            yield None
            continue
        whole = (" " + text).encode()
        ids_b = piece.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if piece.is_byte(k) else p.replace("\u2581", " ").encode()
                  for k, p in zip(ids_b, piece.id_to_piece(ids_b))]
        if b"".join(pieces) != whole:
            yield None
            continue
        yield bpe.encode(" " + text, add_special_tokens=False).ids, ids_b, pieces


def brute(texts):
    aligner = Aligner(*FILES)
    groups_of = []
    for one in encodings(texts):
        groups = []
        if one:
            ids_a, ids_b, pieces = one
            left = [(k, len(aligner.a.bytes[k])) for k in ids_a]
            right = list(zip(ids_b, map(len, pieces)))
            a, b, at_a, at_b = [], [], 0, 0
            while left or right:
                side, ids = (left, a) if at_a <= at_b else (right, b)
                k, size = side.pop(0)
                ids.append(k)
                at_a, at_b = (at_a + size, at_b) if side is left else (at_a, at_b + size)
                if at_a == at_b:
                    groups.append((a, b))
                    a, b = [], []
        groups_of.append(groups)
    count = Counter(pair for groups in groups_of for pair in {(x, y) for a, b in groups for x in a for y in b})
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for groups in groups_of:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_matches_plain_lists(spark):
    texts = odd_texts() + STRANGE + sentences(30, words=40) + sentences(3, seed=5, words=900)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(documents(spark, texts), *FILES).collect()}
    assert got == dict(enumerate(brute(texts)))
    assert got[len(odd_texts()) + 1][:3] == (0, 0, 0)  # its bytes do not come back from the pieces


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = [" ".join(sentences(20, words=60)), "  a  b c " * 200, "x" * 5000]
    whole = [one[:4] for one in Aligner(*FILES).align(texts)]
    monkeypatch.setattr("eventide.llm.alignment.LONG", 50)
    assert [one[:4] for one in Aligner(*FILES).align(texts)] == whole


def test_large_groups_count_repeated_ids(monkeypatch):
    texts = ["日本語 " * 40, "𓀀𓀁𓀂" * 20]
    plain = [Counter(dict_of(one)) for one in Aligner(*FILES).align(texts)]
    monkeypatch.setattr("eventide.llm.alignment.CROWDED", 0)
    assert [dict_of(one) for one in Aligner(*FILES).align(texts)] == plain


def dict_of(aligned):
    links = Counter()
    for pair, times in zip(aligned[4].tolist(), aligned[5].tolist()):
        links[pair] += times
    return links


def test_no_documents(spark):
    assert align_tokens(documents(spark, ["a"]).where("false"), *FILES).count() == 0


def test_each_document_is_stored_in_a_row_of_its_own(spark):
    texts = sentences(30, words=40) + [None, ""]
    rows = aligned_documents(documents(spark, texts).coalesce(1), *FILES, "doc_id", "text").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    pairs = defaultdict(list)
    for r in rows:
        assert r["first"] == len(pairs[r["block"]])
        pairs[r["block"]] += r["pairs"]
        assert max(memoryview(r["places"]).cast("i"), default=-1) < len(pairs[r["block"]])
    assert all(len(set(found)) == len(found) for found in pairs.values())
