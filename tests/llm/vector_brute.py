"""Plain restatements of the searches among vectors, over all pairs."""

from __future__ import annotations

import numpy as np


def integer_scores(vectors: np.ndarray, levels: int = 256) -> np.ndarray:
    whole = np.floor(levels * vectors.astype(np.float64)).astype(np.int64)
    return whole @ whole.T


def hard_negatives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray, positives: int = 5, negatives: int = 3) -> set:
    scores, out = integer_scores(vectors), set()
    for a in np.flatnonzero(anchors):
        order = [j for j in np.lexsort((ids, -scores[a])) if j != a]
        best = [j for j in order if labels[j] == labels[a]][:positives]
        for p in best:
            inside = [j for j in order if labels[j] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, j] <= 95 * scores[a, p]]
            out |= {(int(ids[a]), int(ids[p]), r + 1, int(ids[j]), int(scores[a, p]), int(scores[a, j])) for r, j in enumerate(inside[:negatives])}
    return out


def links(labels: np.ndarray, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of rows are linked."""
    units = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    found = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(found, False)
    return found
