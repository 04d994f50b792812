"""Re-Pair compression of id sequences with random access to the decoded ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A pair becomes a rule where it is replaced at least this often.
LEAST_USES = 8
# Further rounds must shorten the sequence by at least one part in this many.
LEAST_GAIN = 50
_HASH_BITS = 20


@dataclass
class Grammar:
    """A compressed sequence: symbols below ``first_rule`` are ids, the others rules.

    ``rules`` holds the pair of symbols that each rule stands for, and ``lengths`` how
    many ids it expands to.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids [start, end), expanding only the symbols that hold them."""
        of_symbol = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        ends = np.cumsum(of_symbol[self.symbols])
        total = int(ends[-1]) if len(ends) else 0
        start, end = max(start, 0), total if end is None else min(end, total)
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(ends, [start, end - 1], side="right")
        skipped = int(ends[first - 1]) if first else 0
        symbols = self.symbols[first : last + 1]
        # Each rule in use is expanded once; the symbols then copy their expansions.
        present = np.zeros(len(of_symbol), bool)
        present[symbols] = True
        used, row = np.flatnonzero(present), (np.cumsum(present) - 1)[symbols]
        expanded, lengths = self._expanded(used.astype(np.uint32)), of_symbol[used]
        taken = lengths[row]
        shift = (np.cumsum(lengths) - lengths)[row] - (np.cumsum(taken) - taken)
        return expanded[np.arange(int(taken.sum())) + np.repeat(shift, taken)][start - skipped : end - skipped]

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        while len(deep := np.flatnonzero(symbols >= self.first_rule)):
            pairs = self.rules[symbols[deep] - self.first_rule]
            wide = np.ones(len(symbols), np.int64)
            wide[deep] = 2
            at = (np.cumsum(wide) - wide)[deep]
            symbols = np.repeat(symbols, wide)
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols


def _hashed(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs that occur often enough, the distinct pairs, and which one
    stands at each place; the most frequent pair has the highest number."""
    hashed = _hashed(pairs)
    places = np.flatnonzero((np.bincount(hashed, minlength=1 << _HASH_BITS) >= LEAST_USES)[hashed])
    distinct, counts = np.unique(pairs[places], return_counts=True)
    distinct, counts = distinct[counts >= LEAST_USES], counts[counts >= LEAST_USES]
    if not len(distinct):
        return places[:0], distinct, places[:0]
    distinct = distinct[np.argsort(counts, kind="stable")]
    # Of pairs with the same hash the most frequent one is taken; the others wait a round.
    slots = np.zeros(1 << _HASH_BITS, np.int64)
    np.maximum.at(slots, _hashed(distinct), np.arange(len(distinct)))
    rank = slots[hashed[places]]
    held = distinct[rank] == pairs[places]
    return places[held], distinct, rank[held]


def _without_overlaps(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the ascending places to replace: where pairs overlap, the more frequent
    one wins, and a run of one repeated id is paired off from its start."""
    joined = places[1:] == places[:-1] + 1
    new_run = np.concatenate([[True], ~joined | (rank[1:] != rank[:-1])])
    run_starts = np.flatnonzero(new_run)
    run = np.cumsum(new_run) - 1
    run_rank = rank[run_starts]
    touches = np.concatenate([[False], joined])[run_starts]  # the run before ends right here
    before = np.where(touches, np.roll(run_rank, 1), -1)
    after = np.where(np.append(touches[1:], False), np.roll(run_rank, -1), -1)
    wins = (run_rank > before) & (run_rank > after)
    return wins[run] & ((np.arange(len(places)) - run_starts[run]) % 2 == 0)


def compress(ids: np.ndarray, first_rule: int) -> Grammar:
    """Replace frequent pairs of neighbouring symbols by rules, round by round, until
    that no longer shortens the sequence much. Ids are below ``first_rule``."""
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.empty((0, 2), np.uint32)], np.ones(first_rule, np.int64)
    while len(symbols) > LEAST_USES:
        places, distinct, rank = _frequent_pairs(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:])
        if not len(places):
            break
        chosen = _without_overlaps(places, rank)
        used = np.bincount(rank[chosen], minlength=len(distinct)) >= LEAST_USES
        chosen &= used[rank]
        at = places[chosen]
        if not len(at):
            break
        symbols[at] = (len(lengths) + np.cumsum(used) - 1)[rank[chosen]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        made = np.stack([distinct[used] >> np.uint64(32), distinct[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.concatenate([lengths, lengths[made[:, 0]] + lengths[made[:, 1]]])
        rules.append(made)
        symbols = symbols[keep]
        if len(at) * LEAST_GAIN < len(symbols):
            break
    return Grammar(first_rule, np.concatenate(rules), lengths[first_rule:], symbols)
