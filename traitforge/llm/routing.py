"""Route queries to the prefix ranges of an LSH forest that they need to probe.

The leading bits of a vector's hash are shared by all trees and identify its range. Each bit records
which side of a random hyperplane the vector is on. A neighbour most likely differs from the query
in the bits whose hyperplanes are closest to the query, so ranges are probed in that order (Lv et
al., "Multi-Probe LSH", 2007), until they would contain a vector as close as the k-th best with the
target probability.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PrefixRouter:
    """Routes by ``n_bits``-bit prefix, probing a neighbour's range with probability ``reach``."""

    n_bits: int
    reach: float
    seed: int = 0

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Return the normalised vectors' signed hyperplane margins, shaped (n_vectors, n_bits)."""
        planes = np.random.default_rng([self.seed, 1]).normal(
            size=(self.n_bits, vectors.shape[1])
        )
        # Unlike a matrix product, einsum gives a vector the same margins in any batch.
        return (
            np.einsum("ij,kj->ik", vectors, planes)
            / np.linalg.norm(vectors, axis=1)[:, None]
        )

    def prefixes(self, margins: np.ndarray) -> np.ndarray:
        """Return the prefix of the range that stores a vector with these margins."""
        return (margins > 0) @ (1 << np.arange(self.n_bits))

    def visits(
        self, margins: np.ndarray, min_score: float, probe_slice: slice
    ) -> np.ndarray:
        """Return the required prefixes in ``probe_slice`` of a query's best-first probe sequence.

        ``min_score`` is a known lower bound on the k-th best cosine. It determines how many ranges
        are needed but not their order, so a search can resume with a tighter bound. If the bound
        is not positive, every range is needed.
        """
        cotangent = (
            min_score / math.sqrt(max(1 - min_score**2, math.ulp(1)))
            if min_score > 0
            else 0
        )
        flip_masks = np.zeros(1, np.int64)
        costs = np.zeros(1)
        probs = np.ones(1)
        for bit, margin in enumerate(np.abs(margins)):
            flip_prob = math.erfc(margin * cotangent / math.sqrt(2)) / 2
            flip_masks = np.append(flip_masks, flip_masks | 1 << bit)
            costs = np.append(costs, costs + margin)
            probs = np.append(probs * (1 - flip_prob), probs * flip_prob)
            top_indices = np.lexsort((flip_masks, costs))[: probe_slice.stop]
            flip_masks = flip_masks[top_indices]
            costs = costs[top_indices]
            probs = probs[top_indices]
        is_needed = (probs.cumsum() - probs < self.reach) | (min_score <= 0)
        return self.prefixes(margins) ^ flip_masks[is_needed][probe_slice]
