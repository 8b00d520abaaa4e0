"""Find inner products between a threshold and an upper limit within a task, based on L2AP.

Dimensions are sorted by their weight across the anchors and split into *bands*. An inverted index
maps each band to the anchors that need it. An anchor's trailing bands are omitted as long as their
norm times the maximum row norm is below the anchor's threshold. Partial scores are accumulated over
the index. By the Cauchy-Schwarz inequality, the omitted contribution is at most the product of the
two suffix norms; only pairs that may still be in range are scored exactly, in integer arithmetic
(Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search With Prefix L-2 Norm Bounds", 2014).
"""

import numpy as np

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)

BANDS = 8
# Number of vector components per chunk when computing exact scores.
SCORED_COMPONENTS = 1 << 19
# Bounds are widened by this fraction of the maximum possible score to allow for rounding error.
_SLACK = 1e-9


def _suffix_norms(bands: list[np.ndarray]) -> np.ndarray:
    """Return each vector's norm from each band onwards, followed by a row of zeros."""
    squared_norms = [
        np.zeros(len(bands[0])),
        *(np.einsum("ij,ij->i", band, band) for band in bands[::-1]),
    ]
    return np.sqrt(np.cumsum(squared_norms, axis=0))[::-1]


class AnchorIndex:
    """Inverted index of integer ``anchors``, pruned using ``thresholds`` and ``max_row_norm``."""

    def __init__(
        self, anchors: np.ndarray, thresholds: np.ndarray, max_row_norm: float
    ) -> None:
        weights = np.square(anchors, dtype=float).sum(0)
        self._dimensions = np.array_split(np.argsort(-weights), BANDS)
        bands = self._in_bands(anchors)
        suffix_norms = _suffix_norms(bands)
        slack = _SLACK * suffix_norms[0] * max_row_norm
        self.depths = (suffix_norms[:-1] * max_row_norm + slack >= thresholds).sum(0)
        # Sort anchors by descending depth so that every posting list is a prefix of that order.
        anchor_ids = np.argsort(-self.depths)[: np.count_nonzero(self.depths)]
        self._postings = [
            band[anchor_ids[self.depths[anchor_ids] > i]]
            for i, band in enumerate(bands)
        ]
        self._omitted = suffix_norms[self.depths[anchor_ids], anchor_ids, None]
        self._listed = anchor_ids
        self._thresholds = thresholds
        self._slack = slack[anchor_ids, None]

    def _in_bands(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors.take(dims, axis=1).astype(float) for dims in self._dimensions]

    def candidates(
        self, rows: np.ndarray, max_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (anchor, row) index pairs that may score between threshold and ``max_scores``."""
        bands = self._in_bands(rows)
        anchor_ids = self._listed
        partial_scores = np.zeros((len(anchor_ids), len(rows)))
        for posting, band in zip(self._postings, bands):
            partial_scores[: len(posting)] += posting @ band.T
        error_bound = (
            self._omitted * _suffix_norms(bands)[self.depths[anchor_ids]] + self._slack
        )
        may_reach_threshold = (
            partial_scores + error_bound >= self._thresholds[anchor_ids, None]
        )
        positions, row_ids = np.nonzero(
            may_reach_threshold
            & (partial_scores - error_bound <= max_scores[anchor_ids, None])
        )
        return anchor_ids[positions], row_ids


def exact_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor_ids: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Compute the exact integer inner product of each given (anchor, row) index pair."""
    scores = np.empty(len(row_ids), np.int64)
    chunk_size = SCORED_COMPONENTS // (rows.shape[1] + 1) + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(scores), chunk_size)
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i", anchors[anchor_ids[chunk]], rows[row_ids[chunk]]
        )
    return scores
