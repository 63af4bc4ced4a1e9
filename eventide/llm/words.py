"""Word hashes of whole text columns, in a few array operations for many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.llm.hashing import letter_values, span_hashes

SEGMENT = 1 << 18  # bytes worked on at once; each takes about 80 bytes of memory, and workers keep them


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Whether each byte lies in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# What separates words, beside the ASCII capitals that count as small letters.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

VALUES = letter_values(256)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and the last ends; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "int64", len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def column_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and the last end."""
    data, offsets = text_bytes(texts)
    hashes, starts, at = [np.zeros(0, "uint64")], [np.zeros(0, "int64")], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and not separators[data[end]]:  # a word may be longer than a segment
            rest = separators[data[end:end + SEGMENT]]
            end += int(rest.argmax()) if rest.any() else len(rest)
        part = data[at:end]
        word = np.zeros(len(part) + 2, bool)
        np.logical_not(separators[part], out=word[1:-1])
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, side="right")] - at] = True
        first = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        last = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        hashes.append(span_hashes(VALUES[part], first, last))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, "uint64")
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return total


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``size`` bytes of text, one text at least."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # workers live on after their task
