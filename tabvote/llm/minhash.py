"""MinHash signatures, Hamming distance bounds, and multi-index hashing for Hamming search."""

import math
from itertools import accumulate, combinations

import numpy as np

from tabvote.llm.words import random_odd_numbers, mix64

# Target number of permuted hash values held in memory at once.
_WORK_SIZE = 1 << 18


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a 32-bit MinHash signature per set. Each set is a non-empty slice of ``hashes``."""
    values = hashes.astype(np.uint32) | 1
    multipliers = random_odd_numbers(n_hashes, np.uint32)[:, None]
    batch_size = max(1, _WORK_SIZE // max(1, len(values)))
    parts = [
        np.minimum.reduceat(
            multipliers[start : start + batch_size] * values, offsets, axis=1
        )
        for start in range(0, n_hashes, batch_size)
    ]
    return np.concatenate(parts).T


def compute_row_signatures(hashes: np.ndarray, n_hashes: int) -> np.ndarray:
    """Like ``compute_signatures``, but for many small, equal-sized sets given as matrix rows."""
    columns = np.ascontiguousarray(hashes.T, dtype=np.uint32) | 1
    multipliers = random_odd_numbers(n_hashes, np.uint32)
    return np.stack(
        [(multiplier * columns).min(axis=0) for multiplier in multipliers], axis=1
    )


def max_hamming_distance(n_hashes: int, similarity: float, miss_rate: float) -> int:
    """Return the smallest radius with a false negative rate <= ``miss_rate`` at ``similarity``."""
    probabilities = (
        math.comb(n_hashes, k) * (1 - similarity) ** k * similarity ** (n_hashes - k)
        for k in range(n_hashes, 0, -1)
    )
    return n_hashes - sum(tail <= miss_rate for tail in accumulate(probabilities))


class MultiIndex:
    """Multi-index hashing: any two signatures within a Hamming radius share at least one key.

    The signature is split into chunks, and chunk i allows e_i mismatches, where the e_i + 1 sum to
    radius + 1. By the pigeonhole principle, two signatures within the radius stay within that limit
    in at least one chunk. Each combination of mismatch positions in a chunk defines a probe, whose
    key is a hash of the remaining symbols.
    """

    def __init__(self, n_chunks: int, chunk_size: int, radius: int):
        if radius >= n_chunks * chunk_size:
            raise ValueError("the radius must be smaller than the signature")
        self.radius = radius
        probes = []
        for chunk, radius_split in enumerate(
            np.array_split(np.arange(radius + 1), n_chunks)
        ):
            positions = range(chunk * chunk_size, (chunk + 1) * chunk_size)
            max_mismatches = len(radius_split) - 1
            probes += combinations(positions, chunk_size - max_mismatches)
        self.n_probes = len(probes)
        self._probes = [list(probe) for probe in probes]
        self._reads = np.zeros((n_chunks * chunk_size, len(probes)), dtype=np.float32)
        for probe_idx, probe in enumerate(self._probes):
            self._reads[probe, probe_idx] = 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a non-negative key per signature and probe; ``key % n_probes`` is the probe index."""
        weighted = (
            signatures.T * random_odd_numbers(signatures.shape[1], np.uint64)[:, None]
        )
        sums = np.stack([weighted[probe].sum(axis=0) for probe in self._probes], axis=1)
        hashes = (mix64(sums) >> 2).astype(np.int64)
        return hashes - hashes % self.n_probes + np.arange(self.n_probes)

    def first_probe(self, mismatches: np.ndarray) -> np.ndarray:
        """Return the first matching probe of each pair within the radius, given its mismatch mask."""
        return np.argmax(mismatches.astype(np.float32) @ self._reads == 0, axis=1)
