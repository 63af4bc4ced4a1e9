"""Align the tokens of two tokenizers, and count how often each pair of ids goes together.

Both tokenizers cover the same bytes, so each token has an end on a common ruler.
Dictionaries lead from the ends of either side to the tokens before them. Where both
sides have an end, a group closes, and all its tokens of one side are linked with
all of the other side.

Texts are worked on in blocks. A block keeps its distinct id pairs once, and only
those travel to be counted over the corpus and back, not the links of every document.
Each document is a row of its own, which holds the pairs that its block had not seen before
it, so no task has to hold many blocks to write or read them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written
from eventide.llm.tokenizing import TokenEncoder
from eventide.llm.words import slices
from eventide.session import ensure_shipped

WORD_START = re.compile(r"(?<=\S)(?= )")
LONG = 1 << 20  # characters that go through a tokenizer together, up to the next word
CROWDED = 10_000  # links of a group from which on repeated ids in it are counted, not paired

# ``nth`` counts a block's documents, ``first`` its distinct pairs before those that the document adds.
# ``places`` holds the numbers of a document's pairs as 32-bit integers, ``times`` how often each is linked in 64 bits.
ALIGNED = ("nth long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "places binary, times binary, first long, pairs array<long>, documents array<long>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def word_parts(text: str) -> Iterator[str]:
    """A long text in parts that begin with a space, before which every token ends."""
    start = 0
    while len(text) - start > LONG and (cut := WORD_START.search(text, start + LONG)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class ByteLevelTokens:
    """Ids and bytes by a byte-level tokenizer file; special tokens in a text are plain text."""

    def __init__(self, tokenizer_file: str):
        self.encoder = TokenEncoder(tokenizer_file)
        if not self.encoder.byte_level:
            raise ValueError(f"{tokenizer_file} is not a byte-level tokenizer")
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.added = []
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        tokens = {number: token for token, number in self.encoder.tokenizer.get_vocab().items()}
        self.bytes = [bytes(byte[c] for c in tokens.get(k, "")) for k in range(max(tokens) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self.encoder.encode(texts)]


class PieceTokens:
    """Ids and bytes by a piece model, which puts a space before a text itself."""

    SPACE = "▁"

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(re.search(f"[^{self.SPACE}]{self.SPACE}", piece) for piece in pieces):
            raise ValueError(f"{model_file} has pieces that reach into the next word")
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(k) else p.replace(self.SPACE, " ").encode()
                      for k, p in enumerate(pieces)]
        self.space = self.model.piece_to_id(self.SPACE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that begin with a space."""
        parts = [list(word_parts(text)) for text in texts]
        ids = iter(self.model.encode([part[1:] for text in parts for part in text], num_threads=1))
        # The model has no ids for nothing, though the space before it is a token.
        return [np.concatenate([np.array(next(ids) or [self.space], "int64") for _ in text]) for text in parts]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each place where both have an end."""
    before_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    before_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(before_a.keys() & before_b.keys())
    return tuple(np.fromiter(map(before.__getitem__, common), "int64", len(common)) for before in (before_a, before_b))


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id pairs linked in the groups, and how often each is; pairs may repeat.

    A pair is one number, the first id times 2**32 plus the second.
    """
    from_a, from_b = np.concatenate([[0], cuts_a[:-1]]), np.concatenate([[0], cuts_b[:-1]])
    size_b, links = cuts_b - from_b, (cuts_a - from_a) * (cuts_b - from_b)
    pairs, times = [], []
    for k in np.flatnonzero(links > CROWDED).tolist():
        ids_a, times_a = np.unique(a[from_a[k]:cuts_a[k]], return_counts=True)
        ids_b, times_b = np.unique(b[from_b[k]:cuts_b[k]], return_counts=True)
        pairs.append(np.add.outer(ids_a << 32, ids_b).ravel())
        times.append(np.multiply.outer(times_a, times_b).ravel())
    plain = np.where(links > CROWDED, 0, links)
    group = np.repeat(np.arange(len(links)), plain)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(plain) - plain, plain)
    pairs.append((a[from_a[group] + nth // size_b[group]] << 32) + b[from_b[group] + nth % size_b[group]])
    times.append(np.ones(len(group), "int64"))
    return np.concatenate(pairs), np.concatenate(times)


class Aligner:
    """Two tokenizers and what is looked up for their ids."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteLevelTokens(byte_file), PieceTokens(piece_file)
        self.lengths = [np.array([len(x) for x in side.bytes], "int64") for side in (self.a, self.b)]
        # The text of every id, followed by "," and by what ends its side of a group.
        self.shown = np.array([f"{k}{mark}" for side, close in ((self.a, "|"), (self.b, ";"))
                               for k in range(len(side.bytes)) for mark in (",", close)], object)

    def groups_text(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of every group."""
        last_a, last_b = np.zeros(len(a), "int64"), np.zeros(len(b), "int64")
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        entry = np.empty(len(a) + len(b), "int64")
        entry[np.arange(len(a)) + np.concatenate([[0], cuts_b])[group_a]] = 2 * a + last_a
        entry[np.arange(len(b)) + cuts_a[group_b]] = 2 * (len(self.a.bytes) + b) + last_b
        return "".join(self.shown[entry].tolist())[:-1]

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text ``(tokens of a, tokens of b, groups, digest, pairs, times)``, zeros if it has no tokens."""
        spaced = [f" {text}" for text in texts if text]
        encoded = zip(spaced, self.a.encode(spaced), self.b.encode(spaced))
        for text in texts:
            whole, a, b = next(encoded) if text else ("", (), ())
            if not text or any(b"".join(map(side.bytes.__getitem__, ids.tolist())) != whole.encode()
                               for side, ids in ((self.a, a), (self.b, b))):
                yield 0, 0, 0, "", np.zeros(0, "int64"), np.zeros(0, "int64")
                continue
            a, b = a.astype("int64"), b.astype("int64")
            cuts = common_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
            digest = hashlib.sha256(self.groups_text(a, b, *cuts).encode()).hexdigest()
            yield len(a), len(b), len(cuts[0]), digest, *linked_pairs(a, b, *cuts)


_ALIGNERS: dict[tuple, Aligner] = {}


def aligner(*files: str) -> Aligner:
    """This process's aligner of two files, kept between the tasks of a worker."""
    if files not in _ALIGNERS:
        _ALIGNERS[files] = Aligner(*files)
    return _ALIGNERS[files]


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive stretches of the given sizes."""
    cuts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def aligned_block(doc_ids: pa.Array, texts: list, aligner: Aligner) -> pa.RecordBatch:
    """All documents of a block, and its distinct id pairs with the number of documents that link them.

    Pairs are numbered as they first appear, and stand with the document where they do.
    """
    n_a, n_b, n_groups, digests, pairs, times = zip(*aligner.align(texts))
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    of_doc = np.repeat(np.arange(len(texts)), [len(p) for p in pairs])
    links, link = np.unique(of_doc * max(1, len(distinct)) + place, return_inverse=True)
    link_times = np.bincount(link, np.concatenate(times), len(links)).astype("int64")
    doc, place = np.divmod(links, max(1, len(distinct)))
    _, seen = np.unique(place, return_index=True)
    order = np.argsort(seen)
    number = np.empty(len(distinct), "int32")
    number[order] = np.arange(len(distinct))
    linked, added = np.bincount(doc, minlength=len(texts)), np.bincount(doc[seen], minlength=len(texts))
    return pa.RecordBatch.from_pydict({
        "nth": np.arange(len(texts)), "doc_id": doc_ids, "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(n_groups, pa.int64()), "n_links": np.bincount(doc, link_times, len(texts)).astype("int64"),
        "groups_sha256": pa.array(digests, pa.string()), "places": packed(number[place], linked),
        "times": packed(link_times, linked), "first": np.cumsum(added) - added, "pairs": lists(distinct[order], added),
        "documents": lists(np.bincount(place, minlength=len(distinct))[order], added)})


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    """A row for each document, with the ``block`` that numbers its pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                yield aligned_block(batch.column(0), batch.column(1).to_pylist(), aligner(byte_file, piece_file))

    # The documents of a block follow each other, so they share the row number of the first.
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, ALIGNED)
            .select((F.monotonically_increasing_id() - F.col("nth")).alias("block"), "*").drop("nth"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: the documents that link each id pair, and whether its first id has no commoner one."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x"))
    counts = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.documents").alias("n"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_first))


def _scored(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block, with the counts of its pairs added up over their links."""
    stored = docs.column("places").to_pylist()
    ends = np.cumsum([len(x) // 4 for x in stored])
    places, times = np.frombuffer(b"".join(stored), "int32"), np.frombuffer(b"".join(docs.column("times").to_pylist()), "int64")
    at = counts.column("at").to_numpy()
    for name, column in (("n_best", "best"), ("count_sum", "n")):
        value = np.zeros(len(at), "int64")
        value[at] = counts.column(column).to_numpy()
        total = np.concatenate([[0], np.cumsum(value[places] * times)])
        docs = docs.append_column(name, pa.array(np.diff(total[np.concatenate([[0], ends])])))
    return docs.select([part.split()[0] for part in RESULT.split(", ")])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For every document, how its tokens by two tokenizers go together.

    ``n_a`` and ``n_b`` tokens fall into ``n_groups`` groups with ``n_links``
    links. An id pair counts as many documents as link it; ``count_sum`` adds
    these counts over the links, ``n_best`` is the number of links to a partner
    that no other one of the first id exceeds. ``groups_sha256`` is a digest of
    all groups in order. Texts that are NULL or empty, or whose tokens do not
    give back their bytes, have zeros and ''. Every row counts as a document,
    repeated ones too.
    """
    ensure_shipped(docs.sparkSession)
    aligned = written(aligned_documents(docs, byte_file, piece_file, id_col, text_col), "aligned")
    asked = aligned.select(F.col("block").alias("of_block"), "first", F.posexplode("pairs").alias("pos", "pair"))
    counts = (asked.join(pair_counts(aligned), "pair")
              .select("of_block", (F.col("first") + F.col("pos")).alias("at"), "n", "best"))
    return (aligned.drop("first", "pairs", "documents").groupBy("block")
            .cogroup(counts.groupBy("of_block")).applyInArrow(_scored, RESULT))
