"""An inverted file index with product-quantised residuals, for unit vectors (IVFADC, Jégou et al. 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_WIDTH = 4
_N_CODEWORDS = 256
_MAX_SUBSPACES = 32
_K_MEANS_ITERATIONS = 8
_HOLDOUT_SIZE = 2048
# Minimum k-means training points per centre, and the batch size for computing distances to all centres.
_POINTS_PER_CENTRE = 16
_ROWS_PER_BATCH = 1024


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        points @ (-2 * centres.T)
        + (centres**2).sum(axis=1)
        + (points**2).sum(axis=1, keepdims=True)
    )


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centres, ordered by ascending distance."""
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        distances = _squared_distances(points[batch], centres)
        nearest[batch] = (
            distances.argmin(axis=1, keepdims=True)
            if k == 1
            else distances.argsort(axis=1)[:, :k]
        )
    return nearest


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit cluster centres with Lloyd's algorithm.

    The first points initialise the centres, so the input must be in random order. Empty clusters keep their centres.
    """
    centres = points[:n_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centres(points, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors,
        min(math.ceil(vectors.shape[1] / SUBSPACE_WIDTH), _MAX_SUBSPACES),
        axis=1,
    )


@dataclass(frozen=True)
class Quantiser:
    """Inverted list centres, one residual codebook per subspace, and the number of lists to probe."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit on randomly ordered unit vectors, tuning ``n_probes`` to reach ``recall`` at similarity ``cosine``.

        The probe count is tuned on held-out vectors, because training vectors would overestimate recall.
        """
        sample = sample.astype(np.float32)
        held_out, training = np.split(
            sample, [min(math.ceil(len(sample) / 4), _HOLDOUT_SIZE)]
        )
        training = training if len(training) else held_out
        centres = _fit_k_means(
            training, max(min(n_lists, len(training) // _POINTS_PER_CENTRE), 1)
        )
        codebook_sample = training[-2 * _POINTS_PER_CENTRE * _N_CODEWORDS :]
        residuals = (
            codebook_sample
            - centres[_find_nearest_centres(codebook_sample, centres)[:, 0]]
        )
        quantiser = cls(
            centres,
            [_fit_k_means(part, _N_CODEWORDS) for part in _split_subspaces(residuals)],
            len(centres),
        )
        return replace(
            quantiser,
            n_probes=quantiser._sufficient_probes(held_out, training, cosine, recall),
        )

    def _sufficient_probes(
        self, points: np.ndarray, targets: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate the probe count needed to reach ``recall`` on synthetic pairs at the similarity threshold.

        Each pair is a point and a copy rotated towards a target until their similarity equals ``cosine``.
        """
        directions = targets[: len(points)]
        directions = directions - points * (points * directions).sum(
            axis=1, keepdims=True
        )
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * points + math.sqrt(1 - cosine**2) * directions
        left, right = (
            _find_nearest_centres(side, self.centres, len(self.centres))
            for side in (points, rotated)
        )
        min_probes = (
            np.minimum(
                (left == right[:, :1]).argmax(axis=1),
                (right == left[:, :1]).argmax(axis=1),
            )
            + 1
        )
        return int(np.quantile(min_probes, recall, method="higher"))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lists to probe, the PQ codes and the reconstruction error for each unit vector.

        Each vector is assigned to the first list it probes.
        """
        vectors = vectors.astype(np.float32)
        probes = _find_nearest_centres(vectors, self.centres, self.n_probes)
        residuals = vectors - self.centres[probes[:, 0]]
        codes = np.hstack(
            [
                _find_nearest_centres(part, codebook)
                for part, codebook in zip(_split_subspaces(residuals), self.codebooks)
            ]
        )
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        )
        return (
            probes,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's encoded vectors to the queries, with one lookup per subspace."""
        squared = np.zeros((len(codes), len(queries)), np.float32)
        residuals = queries.astype(np.float32) - self.centres[list_id]
        for part, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            squared += _squared_distances(codebook, part)[code]
        return np.sqrt(np.maximum(squared, 0))
