"""Exact Jaccard similarity search within one task, using set-relation skipping (Wang et al., 2017).

A set is represented by its ``size`` and its ``tokens`` in ascending order, rarest first. Elements
unique to one set need no token and are treated as sorting before all others.

- Index-level skipping: each token's posting list is split into blocks by set size, each sorted by
  token position. Once an entry's position is too high to reach the required overlap, the rest of
  its block is skipped as well.
- Answer-level skipping: a set similar to the last probed set needs no probe. Its overlaps are
  derived from the cached ones by adding one per matching added token and subtracting one per
  matching removed token.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from traitforge.llm.batches import lengths_to_offsets, concat_ranges, run_offsets

# Relax a probe's required overlap by this fraction of the set size so later queries can reuse it.
SLACK = Fraction(1, 5)


class _CandidateMatches(NamedTuple):
    """All indexed sets within ``slack`` of a query set's required overlap, and their overlaps."""

    tokens: np.ndarray
    size: int
    slack: int
    partners: np.ndarray
    overlaps: np.ndarray


class SkipIndex:
    """Inverted index over token sets delimited by ``offsets``. Tokens are below ``n_tokens``."""

    def __init__(
        self,
        sizes: np.ndarray,
        offsets: np.ndarray,
        tokens: np.ndarray,
        n_tokens: int,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._offsets = offsets
        self._tokens = tokens
        self._threshold = threshold
        self._pair_share = threshold / (1 + threshold)
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(offsets))
        positions = np.arange(len(tokens)) + (sizes - offsets[1:])[set_ids]
        order = np.lexsort((positions, sizes[set_ids], tokens))
        self._owners = set_ids[order]
        sorted_tokens = tokens[order]
        self._list_starts = np.searchsorted(sorted_tokens, np.arange(n_tokens + 1))

        self._block_starts = run_offsets(sorted_tokens, sizes[self._owners])
        self._block_sizes = sizes[self._owners[self._block_starts[:-1]]]
        self._first_blocks = np.searchsorted(self._block_starts, self._list_starts)
        blocks = np.repeat(
            np.arange(len(self._block_sizes)), np.diff(self._block_starts)
        )
        self._block_and_position = blocks << 32 | positions[order]

        self._marks = np.zeros(n_tokens, bool)
        self._last: _CandidateMatches | None = None
        self.n_probed = self.n_derived = self.n_skipped = 0

    def links(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of all sets whose similarity to the query meets the threshold."""
        overlaps = self._derive(self._last, tokens, size) if self._last else None
        if overlaps is None:
            self._last = self._probe(tokens, size)
            overlaps = self._last.overlaps
        candidates = self._last.partners
        return candidates[
            overlaps >= _ceil_fraction(self._pair_share, size + self._sizes[candidates])
        ]

    def _derive(
        self, cached: _CandidateMatches, tokens: np.ndarray, size: int
    ) -> np.ndarray | None:
        """Derive overlaps from a cached probe, or return None if its candidates may be incomplete.

        Each added token and each unit decrease in set size consumes one unit of slack.
        """
        added = tokens[~self._among(tokens, cached.tokens)]
        if len(added) + max(0, cached.size - size) > cached.slack:
            return None
        removed = cached.tokens[~self._among(cached.tokens, tokens)]
        self.n_derived += 1
        return (
            cached.overlaps + (self._hits(added) - self._hits(removed))[cached.partners]
        )

    def _probe(self, tokens: np.ndarray, size: int) -> _CandidateMatches:
        slack = min(int(SLACK * size), _ceil_fraction(self._threshold, size) - 1)
        min_overlap = _ceil_fraction(self._threshold, size) - slack
        prefix = tokens[: max(0, len(tokens) - min_overlap + 1)]
        start_blocks = self._first_blocks[prefix]
        end_blocks = self._first_blocks[prefix + 1]
        blocks = concat_ranges(start_blocks, end_blocks)
        n_remaining = np.repeat(
            len(tokens) - np.arange(len(prefix)), end_blocks - start_blocks
        )
        sizes = self._block_sizes[blocks]
        required = np.maximum(
            _ceil_fraction(self._pair_share, size + sizes) - slack, min_overlap
        )
        is_feasible = required <= np.minimum(n_remaining, sizes)

        blocks = blocks[is_feasible]
        max_positions = (sizes - required)[is_feasible]
        stops = np.searchsorted(
            self._block_and_position, blocks << 32 | max_positions, "right"
        )
        matched_ids = self._owners[concat_ranges(self._block_starts[blocks], stops)]
        self.n_probed += 1
        self.n_skipped += (self._block_starts[blocks + 1] - stops).sum()

        candidates = np.flatnonzero(np.bincount(matched_ids))
        starts = self._offsets[candidates]
        ends = self._offsets[candidates + 1]
        is_common = self._among(self._tokens[concat_ranges(starts, ends)], tokens)
        overlaps = np.add.reduceat(
            is_common, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
        )
        return _CandidateMatches(tokens, size, slack, candidates, overlaps)

    def _hits(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        postings = concat_ranges(
            self._list_starts[tokens], self._list_starts[tokens + 1]
        )
        return np.bincount(self._owners[postings], minlength=len(self._sizes))

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marks[other_tokens] = True
        is_member = self._marks[tokens]
        self._marks[other_tokens] = False
        return is_member


def _ceil_fraction(fraction: Fraction, count: int | np.ndarray) -> int | np.ndarray:
    return -(-count * fraction.numerator // fraction.denominator)
