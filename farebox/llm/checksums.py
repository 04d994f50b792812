"""CRC-32 checksums of many byte spans at once, and of joined pieces."""

from __future__ import annotations

import zlib

import numpy as np

# Longer spans are folded in blocks of this many bytes.
SPAN = 256
_ONES = np.uint32(0xFFFFFFFF)


def _contributions() -> np.ndarray:
    """What each byte value adds to the checksum, by its distance from the span's end."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    table = np.empty((SPAN, 256), np.uint32)
    table[0] = last
    for distance in range(1, SPAN):
        before = table[distance - 1]
        table[distance] = before >> np.uint32(8) ^ last[before & np.uint32(255)]
    return table


_TABLE = _contributions()


def _look_up(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = step[0][crc & np.uint32(255)]
    for i in (1, 2, 3):
        out = out ^ step[i][crc >> np.uint32(8 * i) & np.uint32(255)]
    return out


def _zero_steps() -> list[np.ndarray]:
    """How 1, 2, 4, ... further zero bytes change a checksum's four bytes."""
    crc = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    steps = [crc >> np.uint32(8) ^ _TABLE[0][crc & np.uint32(255)]]
    while len(steps) < 48:
        steps.append(_look_up(steps[-1], steps[-1]))
    return steps


_ZEROS = _zero_steps()


def moved(crc: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Contributions after ``lengths`` more bytes follow the bytes they stand for."""
    lengths = np.broadcast_to(np.asarray(lengths, np.int64), crc.shape)
    bit = 0
    while (lengths >> bit).any():
        crc = np.where(lengths >> bit & 1, _look_up(_ZEROS[bit], crc), crc)
        bit += 1
    return crc


def _of_zeros(lengths: np.ndarray) -> np.ndarray:
    return moved(np.full(len(lengths), _ONES), lengths) ^ _ONES


_LENGTHS = _of_zeros(np.arange(2 * SPAN))


def _folded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The joint contribution of the bytes of each span of 1 to ``SPAN`` bytes."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()))
    distance = np.repeat(first + lengths - 1, lengths) - place
    values = data[place + np.repeat(starts - first, lengths)]
    return np.bitwise_xor.reduceat(_TABLE.ravel()[distance << 8 | values], first)


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every non-empty span [start, end) of ``data``."""
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = ends - starts
    at = starts + (lengths - 1) % SPAN + 1
    crc = _folded(data, starts, at)
    rest = np.flatnonzero(at < ends)
    while len(rest):
        crc[rest] = moved(crc[rest], SPAN) ^ _folded(data, at[rest], at[rest] + SPAN)
        at[rest] += SPAN
        rest = rest[at[rest] < ends[rest]]
    out = crc ^ _LENGTHS[np.minimum(lengths, 2 * SPAN - 1)]
    long = np.flatnonzero(lengths >= 2 * SPAN)
    out[long] = crc[long] ^ _of_zeros(lengths[long])
    return out


def crc32_joined(first: int, second: int, second_bytes: int) -> int:
    """CRC-32 of two joined pieces, from theirs and the second one's length."""
    return int(moved(np.array([first], np.uint32), second_bytes)[0]) ^ second
