"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

A shingle's weight is its occurrence count. The similarity (Moulton and Jiang, 2018) equals the
ordinary Jaccard similarity as long as no shingle repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    mix64,
    local_indices,
    bits_to_uniform,
)

ARRIVALS_PER_PASS = 1 << 15

# The text index and shingle hash are packed into a 64-bit key, so one sort groups and counts them.
_HASH_BITS = np.uint64(50)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of up to 16,384 texts, sorted by text index and hash."""

    hashes: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Extract all shingles of ``width`` lowercased words. A shorter text is a single shingle."""
        trimmed = pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        words = Words.listed(pc.ascii_split_whitespace(trimmed))
        hashes = words.hashes()[words.codes]
        positions = local_indices(words.counts)
        words_left = words.counts[words.owners] - positions
        shingle_hashes = np.zeros_like(hashes)
        for offset in range(width):
            shingle_hashes = shingle_hashes * GOLDEN_GAMMA + np.roll(
                hashes, -offset
            ) * (offset < words_left)
        keys = words.owners.astype(np.uint64) << _HASH_BITS | mix64(shingle_hashes) >> (
            64 - _HASH_BITS
        )
        keys, weights = np.unique(
            keys[(words_left >= width) | (positions == 0)], return_counts=True
        )
        text_indices = (keys >> _HASH_BITS).astype(np.int64)
        text_offsets = lengths_to_offsets(np.bincount(text_indices))
        return cls(
            keys << (64 - _HASH_BITS), weights.astype(float), text_indices, text_offsets
        )

    def signatures(self, length: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) of ``length`` shingle hashes for each text.

        Two signatures match at each position with probability equal to the texts' similarity. Each
        shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
        random register, which keeps the earliest. A shingle stops once it can no longer update any
        register of its text, so in a long text it needs only one arrival.
        """
        min_times = np.full((len(self.bounds) - 1, length), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        active = np.arange(len(self.hashes))
        last_times = 0.0
        n_drawn = 0
        while len(active):
            batch_size = min(length, 1 + ARRIVALS_PER_PASS // len(active))
            hashes = self.hashes[active]
            text_indices = self.owners[active]
            arrivals = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)
            bits = mix64(hashes + GOLDEN_GAMMA * arrivals[:, None])
            wait_times = -np.log(bits_to_uniform(bits)) / self.weights[active]
            wait_times[0] += last_times
            times = wait_times.cumsum(axis=0) if batch_size > 1 else wait_times
            registers = text_indices * length + bits.astype(np.uint32) % np.uint32(
                length
            )
            np.minimum.at(min_times.ravel(), registers.ravel(), times.ravel())
            updated = np.flatnonzero(min_times.ravel()[registers] == times)
            signatures.ravel()[registers.ravel()[updated]] = hashes[
                updated % len(active)
            ]
            still_active = times[-1] < min_times.max(axis=1)[text_indices]
            active = active[still_active]
            last_times = times[-1][still_active]
            n_drawn = n_drawn + batch_size
        return signatures

    def similarity(self, first: int, second: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts, given their indices.

        It is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). When
        sorted by x / y, the maximum is the second term for j < i and the first for j >= i.
        """
        a, b = (
            slice(self.bounds[index], self.bounds[index + 1])
            for index in (first, second)
        )
        _, in_a, in_b = np.intersect1d(
            self.hashes[a], self.hashes[b], True, return_indices=True
        )
        x = self.weights[a][in_a]
        y = self.weights[b][in_b]
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[a].sum() - (x.cumsum() - x)
        y_prefix_sum = self.weights[b].sum() - y.sum() + (y.cumsum() - y)
        return round(float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum()), 12)

    def upper_bounds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return one row per query text with an upper bound on its similarity to every text.

        If shared shingles make up fractions p and q of two texts, the bound is 1 / (1/p + 1/q - 1).
        """
        distinct, codes = np.unique(self.hashes, return_inverse=True)
        totals = np.bincount(self.owners, self.weights)
        is_common = np.bincount(codes)[codes] > 1
        common_codes = codes[is_common]
        text_indices = self.owners[is_common]
        weights = self.weights[is_common]
        bounds = np.zeros((len(query_indices), len(totals)))
        query_weights = np.zeros(len(distinct))
        for row, query in zip(bounds, query_indices):
            query_slice = slice(self.bounds[query], self.bounds[query + 1])
            query_weights[codes[query_slice]] = self.weights[query_slice]
            shared_weights = query_weights[common_codes]
            query_weights[codes[query_slice]] = 0
            p = np.bincount(text_indices, shared_weights, len(totals)) / totals[query]
            q = (
                np.bincount(text_indices, weights * (shared_weights > 0), len(totals))
                / totals
            )
            np.divide(p * q, p + q - p * q, out=row, where=p > 0)
        return bounds + 1e-9
