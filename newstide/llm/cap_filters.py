"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A *filter* is a direction, and a vector passes it if their inner product exceeds a threshold. A code's directions
are all concatenations of one random codeword from each of ``NUM_BLOCKS`` codebooks, so finding a vector's filters
takes one inner product per codeword instead of one per direction. The vector is repeated for each block and the
codewords are Gaussian. The probability that two vectors share a filter therefore depends only on their cosine
similarity, not on their dimensionality or how their magnitude is distributed across dimensions.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

NUM_BLOCKS = 3

# Expected number of filters a vector passes per code.
FILTERS_PER_CODE = 4

# Approximate number of unrelated vectors each vector collides with per code.
FALSE_COLLISIONS_PER_CODE = 0.02

SIMULATED_PAIRS = 1000


@dataclass(frozen=True)
class ProductCodes:
    """``codes`` independent product codes with ``codewords`` per block; ``level`` is the summed score threshold."""

    codes: int
    codewords: int
    level: float
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, miss_rate: float, seed: int
    ) -> "ProductCodes":
        """Size codes for ``num_vectors`` and simulate how many are needed to meet ``miss_rate`` at this ``cosine``."""
        num_codewords = max(
            math.ceil(
                (num_vectors * FILTERS_PER_CODE**2 / FALSE_COLLISIONS_PER_CODE)
                ** (1 / NUM_BLOCKS)
            ),
            16,
        )
        threshold = -math.sqrt(NUM_BLOCKS) * NormalDist().inv_cdf(
            FILTERS_PER_CODE / num_codewords**NUM_BLOCKS
        )
        rng, collisions = np.random.default_rng(seed), 0
        for _ in range(SIMULATED_PAIRS):
            scores = rng.standard_normal((2, NUM_BLOCKS, num_codewords))
            scores[1] = cosine * scores[0] + math.sqrt(1 - cosine**2) * scores[1]
            _, filter_ids = list_decode(scores, threshold)
            collisions += len(set(filter_ids.tolist())) < len(filter_ids)
        code_miss_rate = 1 - (collisions + 1) / (SIMULATED_PAIRS + 2)
        return cls(
            math.ceil(math.log(miss_rate) / math.log(code_miss_rate)),
            num_codewords,
            threshold,
            seed,
        )

    def filters(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry per filter that a vector passes."""
        row_indices = []
        filter_ids = []
        batch_size = (1 << 18) // self.codewords + 1
        for code in range(self.codes):
            codebook = np.random.default_rng([self.seed, code]).standard_normal(
                (unit_vectors.shape[1], NUM_BLOCKS * self.codewords)
            )
            for start in range(0, len(unit_vectors), batch_size):
                scores = (unit_vectors[start : start + batch_size] @ codebook).reshape(
                    -1, NUM_BLOCKS, self.codewords
                )
                batch_rows, batch_filter_ids = list_decode(scores, self.level)
                row_indices.append(start + batch_rows)
                filter_ids.append(batch_filter_ids * self.codes + code)
        return np.concatenate(row_indices), np.concatenate(filter_ids)


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose summed ``scores[row, block, codeword]`` meet ``threshold``.

    A partial combination is pruned once the best codewords of the remaining blocks cannot bring it to the
    threshold, so the cost is proportional to the output size.
    """
    max_scores = scores.max(axis=2)
    rows = np.arange(len(scores))
    filter_ids = np.zeros(len(scores), np.int64)
    totals = np.zeros(len(scores))
    for block in range(scores.shape[1]):
        required = threshold - totals - max_scores[rows, block + 1 :].sum(axis=1)
        candidates, codewords = np.divmod(
            np.flatnonzero(scores[rows, block] >= required[:, None]), scores.shape[2]
        )
        rows = rows[candidates]
        filter_ids = filter_ids[candidates] * scores.shape[2] + codewords
        totals = totals[candidates] + scores[rows, block, codewords]
    return rows, filter_ids
