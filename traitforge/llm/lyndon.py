"""Find all runs (maximal repetitions) in an integer sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than each of its proper suffixes. Under either ascending
or descending symbol order, every run contains a period that is the longest Lyndon word at its
position (Bannai et al., "The 'Runs' Theorem", 2017). Extending these 2n candidates in both
directions finds every run.
"""

from collections.abc import Sequence

import numpy as np


def maximal_runs(symbols: np.ndarray, min_length: int = 2) -> np.ndarray:
    """Return one (start, length, smallest period) row per run, sorted by start and then period.

    A run spans at least two periods and ``min_length`` symbols, and cannot be extended either way.
    """
    ranks = np.unique(symbols, return_inverse=True)[1]
    lce = _LongestCommonExtensions(ranks)
    positions = np.arange(len(ranks))
    runs = []
    for ranking in (ranks, ranks.max(initial=0) - ranks):
        periods = np.array(lyndon_array(ranking.tolist()), np.int64)
        left_extensions = lce.backward(positions, positions + periods)
        lengths = (
            left_extensions + periods + lce.forward(positions, positions + periods)
        )
        is_run = lengths >= np.maximum(min_length, 2 * periods)
        runs.append(
            np.column_stack([positions - left_extensions, periods, lengths])[is_run]
        )
    return np.unique(np.concatenate(runs), axis=0)[:, [0, 2, 1]]


def lyndon_array(ranks: Sequence[int]) -> list[int]:
    """Return the length of the longest Lyndon word at each position, given zero-based symbol ranks.

    Implements phase one of Baier's algorithm ("Linear-time Suffix Sorting", 2016). Positions are
    grouped by context: a Lyndon word starting at that position, initially a single symbol. Groups
    are processed in descending order. Processing a position appends its context to that of the
    nearest preceding unprocessed position, which moves to a new group directly above its old one.
    A position's context at the time it is processed is its longest Lyndon word.
    """
    n_symbols = max(ranks, default=-1) + 1
    lengths, group_ids = [1] * len(ranks), list(ranks)
    prev_unprocessed = list(range(-1, len(ranks)))
    prev_group = list(range(-1, n_symbols - 1))
    next_group = list(range(1, n_symbols + 1))
    members: dict[int, list[int]] = {group: [] for group in range(n_symbols)}
    for position, symbol in enumerate(ranks):
        members[symbol].append(position)

    group = n_symbols - 1
    while group >= 0:
        extended = []
        for position in members.pop(group):
            if group_ids[position] != group:
                continue
            previous = prev_unprocessed[position + lengths[position]] = (
                prev_unprocessed[position]
            )
            if previous >= 0:
                lengths[previous] += lengths[position]
                if not extended or extended[-1] != previous:
                    extended.append(previous)

        # Longest first: contexts extended more times sort higher, and each new group is inserted
        # below earlier ones.
        successors: dict[tuple[int, int], int] = {}
        for position in sorted(extended, key=lengths.__getitem__, reverse=True):
            old_group = group_ids[position]
            new_group = group_ids[position] = successors.setdefault(
                (old_group, lengths[position]), len(prev_group)
            )
            if new_group == len(prev_group):
                higher_group = next_group[old_group]
                prev_group.append(old_group)
                next_group.append(higher_group)
                prev_group[higher_group] = next_group[old_group] = new_group
                members[new_group] = []
            members[new_group].append(position)
        group = prev_group[group]
    return lengths


class _LongestCommonExtensions:
    """Exact, vectorized longest common extension (LCE) queries on pairs of distinct positions.

    Uses prefix doubling: level k assigns the same ID to equal substrings of 2**k symbols, so an
    extension length is computed one bit at a time. Doubling stops once all substrings are distinct.
    """

    def __init__(self, ranks: np.ndarray):
        self._size, self._levels = len(ranks), []
        ids = ranks.astype(np.int64)
        while ids.max(initial=-1) + 1 < len(ids):
            width = 2 ** len(self._levels)
            self._levels.append((width, ids.astype(np.int32)))
            ids = np.unique(
                ids[:-width] * self._size + ids[width:], return_inverse=True
            )[1]

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of positions."""
        lengths = np.zeros_like(left)
        for width, ids in reversed(self._levels):
            left_ids, right_ids = (
                ids.take(pos + lengths, mode="clip") for pos in (left, right)
            )
            lengths += width * (
                (left_ids == right_ids) & (right + lengths + width <= self._size)
            )
        return lengths

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each position pair."""
        lengths = np.zeros_like(left)
        for width, ids in reversed(self._levels):
            left_ids, right_ids = (
                ids.take(pos - lengths - width, mode="clip") for pos in (left, right)
            )
            lengths += width * ((left_ids == right_ids) & (lengths + width <= left))
        return lengths
