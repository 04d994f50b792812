"""Fast encoding of many texts: each distinct word is given to the tokenizer once."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

# Neither a byte-level nor a piece vocabulary joins a character to a single space after
# it, so texts can be cut before such a space without changing their tokens.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Letters, then punctuation other than an apostrophe: two runs to any byte-level tokenizer.
_PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")


def words_of(text: str) -> list[str]:
    """Cut a text at every single space between two other characters."""
    if (
        "  " in text or " \n" in text or "\n " in text or text[:1].isspace() or text[-1:].isspace()
        or not text.replace("\n", "").isprintable()  # there may be other white space
    ):
        return _CUT.split(text)
    return text.split(" ")


def pieces_of(text: str, size: int) -> Iterator[str]:
    """Cut a long text at such a space after every ``size`` characters or more."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


class Ragged:
    """Rows of numbers of different lengths, kept end to end."""

    def __init__(self) -> None:
        self.values, self.ends, self.n_rows = np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        size, n_rows = int(self.ends[self.n_rows]), self.n_rows + len(lengths)
        if size + len(values) > len(self.values):  # room for as much again
            self.values = np.concatenate([self.values[:size], np.empty(size + 2 * len(values), np.int32)])
        if n_rows >= len(self.ends):
            self.ends = np.concatenate([self.ends[: self.n_rows + 1], np.empty(2 * n_rows, np.int64)])
        self.values[size : size + len(values)] = values
        self.ends[self.n_rows + 1 : n_rows + 1] = size + np.cumsum(lengths)
        self.n_rows = n_rows

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen rows end to end, and their lengths."""
        lengths = self.ends[rows + 1] - self.ends[rows]
        shift = self.ends[rows] - (np.cumsum(lengths) - lengths)
        return self.values[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].astype(np.int64), lengths


def ragged(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows end to end, and their lengths."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, int(lengths.sum())), lengths


class _Numbers(dict):
    """Numbers words in the order they are first seen; ``new`` lists the latest."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordCache:
    """Keeps what ``encode`` gives for each distinct word: for a list of words, one
    ``ragged`` pair per column. All are forgotten once they hold over ``size`` characters."""

    def __init__(self, encode: Callable[[list[str]], list[tuple[np.ndarray, np.ndarray]]], size: int):
        self._encode, self._limit = encode, size
        self._numbers, self._size, self.columns = _Numbers(), 0, []

    def look_up(self, words: list[str]) -> np.ndarray:
        """The row of every word in ``columns``; valid until the next call."""
        if self._size > self._limit:
            self._numbers, self._size, self.columns = _Numbers(), 0, []
        rows = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if new := self._numbers.new:
            self._numbers.new = []
            self._size += sum(map(len, new))
            encoded = self._encode(new)
            self.columns = self.columns or [Ragged() for _ in encoded]
            for column, values in zip(self.columns, encoded, strict=True):
                column.append(*values)
        return rows


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are, and the
    other bytes, in order, as the characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file, with the bytes of each token.

    With ``special_as_text`` a special token's string inside a text is ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        special = self._tokenizer.get_added_tokens_decoder()
        of = _byte_of_character()
        self.size = self._tokenizer.get_vocab_size()
        self.token_bytes = [b""] * self.size
        for token, i in self._tokenizer.get_vocab().items():
            self.token_bytes[i] = token.encode() if i in special else bytes(map(of.__getitem__, token))
        self.token_lengths = np.array([len(x) for x in self.token_bytes])
        model = self._tokenizer.model
        self._punctuation = functools.lru_cache(10_000)(lambda x: [t.id for t in model.tokenize(x)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, as ``ragged`` rows."""
        return ragged([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word after a space.

        Words of plain letters skip the search for runs. The others are encoded many at
        once and told apart by their bytes, which costs half as much as one by one.
        """
        model, rows, others = self._tokenizer.model, [], []
        for word in words:
            if plain := _PLAIN.fullmatch(word):
                row = [t.id for t in model.tokenize("Ġ" + plain[1])]
                rows.append(row + self._punctuation(plain[2]) if plain[2] else row)
            else:
                rows.append(None)
                others.append(word)
        for low in range(0, len(others), 1000):
            some = others[low : low + 1000]
            ids = self.encode([" " + " ".join(some)])[0]
            ends = np.cumsum([len(x.encode()) + 1 for x in some])
            after = np.searchsorted(np.cumsum(self.token_lengths[ids]), ends) + 1
            ids = ids.tolist()
            others[low : low + 1000] = [ids[a:b] for a, b in pairwise([0, *after.tolist()])]
        rest = iter(others)
        return ragged([next(rest) if row is None else row for row in rows])
