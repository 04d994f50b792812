"""Vectorised text helpers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts are hashed in blocks of about this many bytes, so that memory follows
# the block and not the longest text.
BLOCK = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}

# A random 64-bit value per byte.
BYTE_VALUES = np.random.default_rng(20240101).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


# Everything but white space; letters, digits and all bytes beyond ASCII.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_LOWER_VALUES = BYTE_VALUES[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the rolling-hash base (or of its inverse) modulo 2^64."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, BLOCK + 4096), _BASE if sign > 0 else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Rolling-hash prefix sums: entry i covers the first i values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content wherever it stands."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix), -1)[starts])


def word_blocks(
    data: bytes, word_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Maximal runs of ``word_bytes``, block by block: the block's bytes, then each
    word's hash (A-Z taken as a-z), start and end in the block."""
    whole, at = np.frombuffer(data, np.uint8), 0
    while at < len(whole):
        end = min(len(whole), at + BLOCK)
        while end < len(whole) and word_bytes[whole[end]]:  # never cut a word
            end += 1
        block = whole[at:end]
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = word_bytes[block]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        yield block, span_hashes(prefix_hashes(_LOWER_VALUES[block]), starts, ends), starts, ends
        at = end


def word_hashes(data: bytes, word_bytes: np.ndarray) -> np.ndarray:
    """64-bit hashes, in order, of the words of a text."""
    parts = [hashes for _, hashes, _, _ in word_blocks(data, word_bytes)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text
    is one shingle, and an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return np.unique(mix(out + np.uint64(size)))


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def in_parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch as parts of up to ``size`` rows, without a copy."""
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)


def map_batches(
    rows: DataFrame, make: Callable[[pa.RecordBatch], dict | None], schema: str, at_once: int | None = None
) -> DataFrame:
    """Apply ``make`` to every Arrow batch of ``rows``; it returns the output
    columns by name, in the order of ``schema``.

    With ``at_once``, it gets at most that many rows in a call, so that the Python objects
    it makes of them take little memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, at_once or max(1, whole.num_rows))):
            columns = make(batch)
            if columns is not None:
                yield pa.RecordBatch.from_pydict(
                    {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()}
                )

    return rows.mapInArrow(run, schema)


def map_groups(rows: DataFrame, key: str, make: Callable[[pa.Table, np.ndarray], dict | None], schema: str) -> DataFrame:
    """Apply ``make`` to whole groups of rows with equal ``key`` (a long).

    Each call gets a table of one or more complete groups, sorted by key, and the
    row numbers where groups start (with the table's length at the end). Callers
    keep groups small: a task holds one group at a time, with its neighbours.
    """

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table, keys = pa.Table.from_batches([batch]), batch[key].to_numpy(zero_copy_only=False)
            if last is not None and keys[0] != last:
                yield pa.concat_tables(pending)
                pending = []
            last = keys[-1]
            cut = int(np.searchsorted(keys, last))
            if cut:
                yield pa.concat_tables([*pending, table.slice(0, cut)])
                pending = []
            pending.append(table.slice(cut))
        if pending:
            yield pa.concat_tables(pending)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete(batches):
            keys = table[key].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            columns = make(table.combine_chunks(), starts)
            if columns is not None:
                yield pa.RecordBatch.from_pydict(
                    {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()}
                )

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
