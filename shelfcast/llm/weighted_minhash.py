"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfcast.llm.arrays import GOLDEN_RATIO_64, mix64

_VARIATE_BITS = 12
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Draws MinHash samples whose collision probability is the weighted Jaccard similarity.

    Two sets of similarity s collide in at least one LSH band with probability
    1 - (1 - s^band_size)^n_bands. With the defaults, that is 0.9996 at s = 0.8 and 0.05 at s = 0.3.
    """

    n_bands: int = 20
    band_size: int = 5
    seed: int = 0

    @cached_property
    def _variates(self) -> tuple[np.ndarray, ...]:
        """Lookup tables for r, ln c and beta, each indexed by different bits of a shingle hash."""
        rng = np.random.default_rng(self.seed)
        shape = (2**_VARIATE_BITS, self.n_bands * self.band_size)
        tables = rng.gamma(2, size=shape), np.log(rng.gamma(2, size=shape))
        return tuple(table.astype(np.float32) for table in (*tables, rng.random(shape)))

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a set's signature; each sample hashes a shingle and its quantized log weight."""
        columns = np.arange(self.n_bands * self.band_size)
        min_log_a = np.full(len(columns), np.inf)
        samples = np.zeros(len(columns), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            r, log_c, beta = (
                table[(shingles[batch] >> (_VARIATE_BITS * i)) % len(table)]
                for i, table in enumerate(self._variates)
            )
            t = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_indices = log_a.argmin(axis=0)
            selected_t = t[min_indices, columns].astype(np.int64).view(np.uint64)
            is_new_min = log_a[min_indices, columns] < min_log_a
            samples[is_new_min] = (
                shingles[batch][min_indices] + selected_t * GOLDEN_RATIO_64
            )[is_new_min]
            min_log_a = np.minimum(min_log_a, log_a[min_indices, columns])
        return samples

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band by hashing its samples and their positions."""
        samples = mix64(self.sample(shingles, weights))
        positional_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
        return positional_hashes.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)


def shared_weight(shingles: np.ndarray, weights: np.ndarray) -> float:
    """Return the intersection weight of two sorted sets, passed as concatenated arrays."""
    order = np.argsort(shingles, kind="stable")
    matches = np.flatnonzero(np.diff(shingles[order]) == 0)
    return float(
        np.minimum(weights[order[matches]], weights[order[matches + 1]]).sum(
            dtype=float
        )
    )
