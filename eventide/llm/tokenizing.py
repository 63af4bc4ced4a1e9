"""Token ids of many texts by the tokenizers library, reusing words seen before.

A byte-pair tokenizer first cuts a text into words and then encodes each word
on its own. So the ids of a word can be remembered, and a text's ids are those
of its words in turn. The words of a block of texts are found and looked up with
array operations; only new words go through the library. That gives the
library's own ids at several times the speed of encoding every text afresh.
Texts that hold an added token, such as an end-of-text mark, go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from eventide.llm.hashing import letter_values, span_hashes

KNOWN = 0x250  # characters below this one have a class in the table; others are left to the library
SPACE, LETTER, NUMBER, MARK = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")
LONG = 1 << 20


def _classes() -> np.ndarray:
    """White space, letter, number or mark, for every character below KNOWN."""
    table = np.full(KNOWN, MARK, "uint8")
    for kind, ranges in (
        (SPACE, "\t\r  \x85\x85\xa0\xa0"),
        (NUMBER, "09²³¹¹¼¾"),
        (LETTER, "AZazªªµµººÀÖØöøɏ"),
    ):
        for first, last in zip(ranges[::2], ranges[1::2]):
            table[ord(first):ord(last) + 1] = kind
    return table


def _lower() -> np.ndarray:
    """Lower case of every character below KNOWN; KNOWN itself if it is not one such character."""
    lows = [chr(c).lower() for c in range(KNOWN)]
    return np.array([ord(x) if len(x) == 1 and ord(x) < KNOWN else KNOWN for x in lows], "uint32")


CLASSES, LOWER, VALUES = _classes(), _lower(), letter_values(KNOWN)


class TokenEncoder:
    """Encodes lists of texts with one tokenizer file.

    ``encode`` returns each text's ids as little-endian unsigned 32-bit bytes;
    a missing text counts as empty. It knows two ways of cutting words: the
    byte-level one, where a word takes the space before it along, and the one
    that lowers case and drops white space. ``max_words`` bounds what is
    remembered.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
        self.byte_level = steps[0]["type"] == "ByteLevel"
        if not self.byte_level and "Lowercase" not in json.dumps(settings["normalizer"]):
            raise ValueError(f"{tokenizer_file} cuts words in a way that is not supported")
        # The library finds these in a text before it cuts words.
        self.added = [t["content"].lower() for t in settings["added_tokens"]]
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, "uint64")  # of known words, ascending
        self.numbers = np.zeros(0, "int64")  # their places in bounds
        self.bounds = np.zeros(1, "int64")
        self.ids = np.zeros(0, "<u4")

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str, chars: np.ndarray, texts_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, none of which spans two texts."""
        kind = CLASSES[chars]
        start = np.empty(len(kind) + 1, bool)
        start[0] = start[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=start[1:-1])
        edge = np.zeros(len(kind) + 1, bool)
        edge[texts_end] = True
        start |= edge
        if self.byte_level:
            # The last of several spaces stands apart; a plain one belongs to the word after it.
            last = np.flatnonzero((kind == SPACE) & start[1:])
            last = last[~edge[last + 1]]
            start[last] = True
            start[last[chars[last] == 32] + 1] = False
        else:
            start[:-1] |= kind == NUMBER
        marks = np.flatnonzero((chars == 39) & start[:-1])
        for at in marks.tolist():
            for short in CONTRACTIONS:
                if text.startswith(short, at) and not edge[at + 1:at + len(short)].any():
                    start[at + 1], start[at + len(short)] = False, True
                    break
        bounds = np.flatnonzero(start)
        starts, ends = bounds[:-1], bounds[1:]
        if not self.byte_level:
            solid = kind[starts] != SPACE
            starts, ends = starts[solid], ends[solid]
        return starts, ends

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts of known characters."""
        text = "".join(texts)
        if not text:
            return [b""] * len(texts)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if not self.byte_level:
            chars = LOWER[chars]
            text = text.lower()
        texts_end = np.cumsum([len(t) for t in texts])
        starts, ends = self._words(text, chars, texts_end)
        hashes, first, word = np.unique(span_hashes(VALUES[chars], starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            found = self._library([text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            numbers = len(self.bounds) - 1 + np.arange(len(found))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], "<u4")])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.numbers = np.insert(self.numbers, at[new], numbers)
            at = np.searchsorted(self.hashes, hashes)
        number = self.numbers[at][word]
        sizes = self.bounds[number + 1] - self.bounds[number]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.bounds[number] - total[:-1], sizes) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, np.concatenate([[0], texts_end]))]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _has_added(self, text: str) -> bool:
        low = text.lower()
        return any(token in low for token in self.added)

    def _plain(self, text: str) -> bool:
        """Whether the tables settle every character of the text."""
        if text.isascii():
            return True
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return bool(chars.max() < KNOWN and (self.byte_level or LOWER[chars].max() < KNOWN))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        if len(self.hashes) > self.max_words:
            self._forget()
        texts = [t or "" for t in texts]
        result: list = [np.array(self._library([t])[0], "<u4").tobytes() if self._has_added(t) else None for t in texts]
        plain = [k for k, t in enumerate(texts) if result[k] is None and len(t) <= LONG and self._plain(t)]
        for k, ids in zip(plain, self._encode([texts[k] for k in plain])):
            result[k] = ids
        for k, text in enumerate(texts):
            if result[k] is None:
                result[k] = b"".join(
                    self._encode([part])[0] if self._plain(part)
                    else np.array(self._library([part])[0], "<u4").tobytes() for part in parts(text))
        return result


def parts(text: str) -> Iterator[str]:
    """A long text in parts that are cut where no word of a tokenizer continues."""
    start = 0
    while len(text) - start > LONG and (cut := SAFE_CUT.search(text, start + LONG)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(tokenizer_file: str) -> TokenEncoder:
    """This process's encoder of a file, kept between the tasks of a worker."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TokenEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def blocks(rows: list, size: int = 300) -> Iterator[list]:
    """Consecutive blocks of a list, so that the arrays made from one stay small."""
    for start in range(0, len(rows), size):
        yield rows[start:start + size]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
