"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches vectors whose inner product with it exceeds a threshold (the
cap height). The directions are all concatenations of one codeword from each of a few small
codebooks. There are millions of them, but list decoding finds a vector's matches without scanning
the rest.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_BLOCK_DIMENSIONS = 32
_MAX_CODEWORDS = 512
_DIRECTIONS_PER_VECTOR = 64
_FILTERS_PER_TRIAL = 1.5
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """A product code applied under several independent random projections.

    Attributes:
        codebooks: The codewords, with shape (blocks, dimensions, codewords).
        height: The minimum inner product for a unit vector to match a filter.
        trials: The number of projections.
        seed: The random seed for the projections.
    """

    codebooks: np.ndarray
    height: float
    trials: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, miss_prob: float, seed: int
    ) -> "CapFilters":
        """Build filters with a false-negative rate of about ``miss_prob`` at similarity ``cosine``.

        The code size scales with ``num_vectors`` to keep random collisions per vector rare. After
        a random projection, the collision probability depends only on the angle, not on the data.
        It is therefore estimated on synthetic pairs and used to set the number of trials.
        """
        rng = np.random.default_rng(seed)
        num_directions = _DIRECTIONS_PER_VECTOR * max(num_vectors, 64)
        num_blocks = math.ceil(math.log(num_directions, _MAX_CODEWORDS))
        shape = (
            num_blocks,
            _BLOCK_DIMENSIONS,
            math.ceil(num_directions ** (1 / num_blocks)),
        )
        codebooks = rng.standard_normal(shape)
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )

        first, noise = rng.standard_normal(
            (2, _CALIBRATION_PAIRS, num_blocks * _BLOCK_DIMENSIONS)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        filters = cls(codebooks.astype(np.float32), 0.7, 1, seed)
        sample = first[:256]
        while len(filters.decode(sample)[0]) < _FILTERS_PER_TRIAL * len(sample):
            filters = replace(filters, height=filters.height * 0.99)

        matches = (
            ids * len(first) + rows
            for rows, ids in map(filters.decode, (first, second))
        )
        collisions = len(np.unique(np.intersect1d(*matches) % len(first)))
        # Subtract two standard errors so that an overestimate from calibration does not hurt recall.
        collision_prob = (collisions - 2 * math.sqrt(collisions)) / len(first)
        if collision_prob <= 0:
            raise ValueError(
                f"a cosine of {cosine} is too low to filter {num_vectors} vectors by"
            )
        return replace(
            filters, trials=math.ceil(math.log(miss_prob, 1 - collision_prob))
        )

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and matching filter ids across all trials."""
        shape = vectors.shape[1], len(self.codebooks) * _BLOCK_DIMENSIONS
        all_rows, all_filters = [], []
        for trial in range(self.trials):
            projection = np.random.default_rng([self.seed, trial + 1]).standard_normal(
                shape
            )
            rows, directions = self.decode(vectors @ projection)
            all_rows.append(rows)
            all_filters.append(directions * self.trials + trial)
        return np.concatenate(all_rows), np.concatenate(all_filters)

    def decode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row index with every direction scoring above ``height``, or else its nearest.

        Directions are built block by block. A prefix is pruned unless the best codewords of the
        remaining blocks would bring its score to ``height``, so every extended prefix gives a match.
        """
        unit_vectors = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            np.float32
        )
        blocks = unit_vectors.reshape(
            len(unit_vectors), -1, _BLOCK_DIMENSIONS
        ).swapaxes(0, 1)
        scores = blocks @ self.codebooks
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.int64)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        for losses in max_scores[:, :, None] - scores:
            prefix_indices, codewords = np.nonzero(losses[rows] <= slack[:, None])
            rows = rows[prefix_indices]
            slack = slack[prefix_indices] - losses[rows, codewords]
            directions = directions[prefix_indices] * losses.shape[1] + codewords
        return rows, directions
