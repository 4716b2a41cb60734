"""Cell grid for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector has its own codebook, and a cell is a pair of codewords. The squared distance to a cell is
the sum of the squared distances to its codewords, so cells can be probed nearest first without scanning them all.
"""

from dataclasses import dataclass, replace

import numpy as np

from topicsieve.llm.batches import sizes_to_offsets

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 512
_CALIBRATION_PAIRS = 20_000
# Minimum number of sampled vectors for a near-duplicate cluster to get a hub. This also bounds the number of hubs.
_MIN_HUB_SIZE = 16
# Tolerance well above the rounding error of a cosine or a squared distance.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Grid:
    """Two codebooks and a `slack`: the extra squared distance to probe beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @property
    def n_dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells within each vector's slack, nearest first, as a flat array and per-vector offsets.

        This is a vectorized multi-sequence algorithm. With both codebooks sorted by distance, the next unvisited column
        of each grid row is a candidate, and each step selects the nearest candidate.
        """
        excess = self._excess(vectors)
        widths = [int((half <= self.slack).sum(axis=1).max()) for half in excess]
        codes = [
            np.argsort(half, axis=1, kind="stable")[:, :width]
            for half, width in zip(excess, widths)
        ]
        row_excess, column_excess = (
            np.take_along_axis(half, order, axis=1)
            for half, order in zip(excess, codes)
        )
        column_excess = np.pad(column_excess, ((0, 0), (0, 1)), constant_values=np.inf)
        next_column = np.zeros(row_excess.shape, np.intp)
        active = np.arange(len(vectors))
        vector_ids, cells = [], []
        while len(active):
            candidates = row_excess[active] + np.take_along_axis(
                column_excess[active], next_column[active], axis=1
            )
            within_slack = candidates.min(axis=1) <= self.slack
            active = active[within_slack]
            row = candidates.argmin(axis=1)[within_slack]
            vector_ids.append(active)
            cells.append(
                codes[0][active, row] * len(self.codebooks[1])
                + codes[1][active, next_column[active, row]]
            )
            next_column[active, row] += 1
        vector_ids = np.concatenate(vector_ids)
        return np.concatenate(cells)[
            np.argsort(vector_ids, kind="stable")
        ], sizes_to_offsets(np.bincount(vector_ids))

    def needed_slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of vectors, the minimum slack at which either one probes the other's cell."""
        slacks = []
        for start in range(0, len(left), _ROW_BATCH_SIZE):
            left_excess, right_excess = (
                self._excess(side[start : start + _ROW_BATCH_SIZE])
                for side in (left, right)
            )
            slacks.append(
                np.minimum(
                    _required_slack(left_excess, right_excess),
                    _required_slack(right_excess, left_excess),
                )
            )
        return np.concatenate(slacks)

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to every codeword minus that to the nearest one."""
        distances = (
            _codeword_distances(half, codebook)
            for half, codebook in zip(_split_halves(vectors), self.codebooks)
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]


@dataclass(frozen=True)
class Hubs:
    """Centroids (`centres`) of large near-duplicate clusters.

    By the triangle inequality, all vectors within half the angle of `min_cosine` of a centroid are pairwise linked.
    """

    centres: np.ndarray
    min_cosine: float

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of each unit vector's nearest centroid within the half angle, or 0 if none."""
        threshold = np.full(
            (len(vectors), 1), np.sqrt((1 + self.min_cosine) / 2) + _MARGIN
        )
        return np.hstack([threshold, vectors @ self.centres.T]).argmax(axis=1)


def fit_index(
    sample: np.ndarray, n_codewords: int, min_cosine: float, target_recall: float
) -> tuple[Grid, Hubs]:
    """Fit the codebooks and hubs to unit vectors, and calibrate the slack for `target_recall` on the hardest pairs.

    These are each sampled vector's weakest link in the sample, found by brute force, and synthetic pairs at exactly
    `min_cosine`. A near-duplicate cluster counts once in codebook training, to avoid splitting it across many cells.
    """
    rng = np.random.default_rng(0)
    first_link, weakest_link = _find_first_and_weakest_links(sample, min_cosine)
    deduplicated = sample[first_link == np.arange(len(sample))]
    grid = Grid(
        tuple(_k_means(half, n_codewords, rng) for half in _split_halves(deduplicated)),
        0.0,
    )

    anchors = deduplicated[rng.integers(len(deduplicated), size=_CALIBRATION_PAIRS)]
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    pair_sets = [
        (anchors, min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal)
    ]
    if len(linked := np.flatnonzero(weakest_link != np.arange(len(sample)))):
        pair_sets.append((sample[linked], sample[weakest_link[linked]]))
    slack = max(
        np.quantile(grid.needed_slack(*pairs), target_recall, method="higher")
        for pairs in pair_sets
    )

    sums = np.zeros_like(sample)
    np.add.at(sums, first_link, sample)
    centroids = l2_normalize(
        sums[np.bincount(first_link, minlength=len(sample)) >= _MIN_HUB_SIZE]
    )
    return replace(grid, slack=float(slack) + _MARGIN), Hubs(centroids, min_cosine)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    vectors = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True).astype(float), tiny
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distances to all codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _required_slack(
    query_excess: list[np.ndarray], target_excess: list[np.ndarray]
) -> np.ndarray:
    return sum(
        query[np.arange(len(query)), target.argmin(axis=1)]
        for query, target in zip(query_excess, target_excess)
    )


def _find_first_and_weakest_links(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each vector's first neighbour (including itself) and least similar one (itself if none)."""
    sample = sample.astype(np.float32)
    first_link = np.arange(len(sample))
    weakest_link = np.arange(len(sample))
    for start in range(0, len(sample), _ROW_BATCH_SIZE):
        rows = np.arange(start, min(start + _ROW_BATCH_SIZE, len(sample)))
        cosines = sample[rows] @ sample.T
        cosines[rows - start, rows] = 2
        is_link = cosines >= min_cosine
        first_link[rows], weakest_link[rows] = is_link.argmax(axis=1), np.where(
            is_link, cosines, 3
        ).argmin(axis=1)
    return first_link, weakest_link


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_codeword_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
