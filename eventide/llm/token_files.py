"""Token ids in compressed binary files that can be read document by document.

A file is a series of independent zstandard frames, each with whole documents,
followed by two skippable frames: the first document of every frame, and a seek
table in zstandard's seekable format with the sizes and a checksum of every
frame. A reader opens the end of a file, picks the frames it needs and
decompresses only those; ``zstd -d`` reads the files too.

A frame holds, little-endian: the number of documents (unsigned 64-bit), their
ids (signed 64-bit), their token counts (unsigned 64-bit) and all token ids
(unsigned 32-bit).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import written
from eventide.llm.tokenizing import blocks, encoder
from eventide.session import ensure_shipped

SKIPPABLE = 0x184D2A50  # first of the sixteen magic numbers of skippable frames
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(1 << 63)  # stands for a NULL document id

FILES = "file string, part int, n_docs long, n_ids long, n_bytes long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _open(uri: str, write: bool = False):
    """A file of any store that Arrow knows, local paths included."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    if write:
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


class TokenFileWriter:
    """Writes one file; ``add`` takes documents in the order they are to have."""

    def __init__(self, uri: str, frame_bytes: int):
        import zstandard

        self.out = _open(uri, write=True)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frame_bytes = frame_bytes
        self.frames: list[tuple[int, int, int]] = []
        self.first_ids: list[int] = []
        self.docs: list[tuple[int, bytes]] = []
        self.size = self.n_docs = self.n_ids = self.n_bytes = 0

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.n_bytes += len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, ids))
        self.size += len(ids)
        if self.size >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if not self.docs:
            return
        names, ids = zip(*self.docs)
        counts = [len(x) // 4 for x in ids]
        data = b"".join([struct.pack("<Q", len(names)), np.array(names, "<i8").tobytes(),
                         np.array(counts, "<u8").tobytes(), *ids])
        packed = self.compress(data)
        self._put(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))
        self.first_ids.append(names[0])
        self.n_docs += len(names)
        self.n_ids += sum(counts)
        self.docs, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        first = np.array(self.first_ids, "<i8").tobytes()
        self._put(struct.pack("<II", SKIPPABLE, len(first)) + first)
        table = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE)
        self._put(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Reads one file through its seek table."""

    def __init__(self, uri: str):
        self.uri, self.source = uri, _open(uri)
        size = self.source.size()
        self.source.seek(size - 9)
        n, kind, magic = struct.unpack("<IBI", self.source.read(9))
        if magic != SEEKABLE or kind != CHECKSUMS:
            raise ValueError(f"{uri} does not end with a seek table")
        self.source.seek(size - 9 - 12 * n - 8 - 8 * n)
        self.first_ids = np.frombuffer(self.source.read(8 * n), "<i8")
        self.source.seek(size - 9 - 12 * n)
        self.frames = np.frombuffer(self.source.read(12 * n), "<u4").reshape(n, 3).astype("int64")
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0])])

    def frame(self, k: int) -> Iterator[tuple[int | None, np.ndarray]]:
        """Documents of frame ``k``: id and token ids. A damaged frame raises ValueError."""
        import zstandard

        self.source.seek(int(self.starts[k]))
        packed_size, size, checksum = map(int, self.frames[k])
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed_size), max_output_size=size)
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"frame {k} of {self.uri} is damaged")
        n = struct.unpack_from("<Q", data)[0]
        names = np.frombuffer(data, "<i8", n, 8)
        ends = np.cumsum(np.frombuffer(data, "<u8", n, 8 + 8 * n).astype("int64"))
        ids = np.frombuffer(data, "<u4", offset=8 + 16 * n)
        for name, start, end in zip(names.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            yield None if name == NO_ID else name, ids[start:end]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        for k in range(len(self.frames)):
            yield from self.frame(k)

    def find(self, doc_id: int) -> Iterator[np.ndarray]:
        """The token ids of one document, decompressing only the frames that can hold it."""
        low = max(0, int(np.searchsorted(self.first_ids, doc_id, side="left")) - 1)
        for k in range(low, int(np.searchsorted(self.first_ids, doc_id, side="right"))):
            yield from (ids for name, ids in self.frame(k) if name == doc_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      frame_bytes: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' token ids in ascending id order; returns the list of files.

    NULL ids come first; rows that repeat an id are all written. A NULL or
    empty text is the end id alone. Each attempt of a task writes a file of
    its own name and only the list's files count, so a repeated task leaves the
    result whole.
    """
    ensure_shipped(docs.sparkSession)

    def write(batches):
        part = TaskContext.get().partitionId()
        uri = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.tokens.zst"
        end = np.array([end_id], dtype="<u4").tobytes()
        out = None
        for batch in batches:
            for names, texts in zip(blocks(batch.column(0).to_pylist()), blocks(batch.column(1).to_pylist())):
                out = out or TokenFileWriter(uri, frame_bytes)
                for name, ids in zip(names, encoder(tokenizer_file).encode(texts)):
                    out.add(name, ids + end)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file": [uri], "part": pa.array([part], pa.int32()), "n_docs": [out.n_docs], "n_ids": [out.n_ids],
                "n_bytes": [out.n_bytes]})

    # The hash spreads an id that repeats very often over several files.
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    return written(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files, checked against the frames' checksums.

    Columns: ``doc_id``, ``start`` (token ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit values.
    """
    ensure_shipped(files.sparkSession)

    def read(batches):
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(uri)
                for k in range(len(file.frames)):
                    names, lengths, sums = [], [], []
                    for name, ids in file.frame(k):
                        names.append(name)
                        lengths.append(len(ids))
                        sums.append(zlib.crc32(ids.tobytes()))
                    starts = start + np.concatenate([[0], np.cumsum(lengths)])
                    start = int(starts[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                         pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row a file: its place in the whole is a running sum over the files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))
    # Spark would put these few rows into one task, but keeps to a number that is given.
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)
