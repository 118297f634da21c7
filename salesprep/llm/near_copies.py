"""Weight training texts so that each cluster of near-duplicates counts as one example.

Texts that share half their shingles are not independent examples. This threshold is much looser
than deduplication requires, so a MinHash estimate of the similarity is enough (Broder, 1997).
"""

import numpy as np
import pyarrow as pa

from salesprep.llm.shingles import shingle_sets

SKETCH_SIZE = 128

_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.5
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=SKETCH_SIZE, dtype=np.uint64) * 2
    + 1
)


def compute_minhash_sketches(texts: pa.Array) -> np.ndarray:
    """Return one MinHash sketch row per text. Texts without words get all zeros."""
    sets = shingle_sets(texts, _SHINGLE_WORDS)
    sizes = np.fromiter(map(len, sets), np.int64)
    shingles = np.concatenate(sets).view(np.uint64)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    sketches = np.zeros((len(texts), SKETCH_SIZE), np.uint64)
    for column, multiplier in zip(sketches.T, _MULTIPLIERS):
        column[sizes > 0] = np.minimum.reduceat(shingles * multiplier, offsets)
    return sketches.view(np.int64)


def compute_duplicate_weights(sketches: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weight each text by the inverse size of its near-duplicate cluster within its label."""
    weights = np.ones(len(labels))
    for label in np.unique(labels):
        cluster_ids = _cluster_sketches(sketches[labels == label])
        weights[labels == label] = 1 / np.bincount(cluster_ids)[cluster_ids]
    return weights


def _cluster_sketches(sketches: np.ndarray) -> np.ndarray:
    """Label each sketch with the lowest index in its connected component.

    For each hash function, a sketch is compared only with the first sketch that shares its value.
    """
    edges = []
    for column in sketches.T:
        _, first_indices, inverse = np.unique(
            column, return_index=True, return_inverse=True
        )
        src = np.flatnonzero(first_indices[inverse] != np.arange(len(column)))
        dst = first_indices[inverse[src]]
        similarity = np.mean(sketches[src] == sketches[dst], axis=1)
        edges.append(np.stack([src, dst])[:, similarity >= _MIN_SIMILARITY])
    src, dst = np.concatenate(edges, axis=1)

    cluster_ids = np.arange(len(sketches))
    while np.any(cluster_ids[src] != cluster_ids[dst]):
        np.minimum.at(cluster_ids, src, cluster_ids[dst])
        np.minimum.at(cluster_ids, dst, cluster_ids[src])
        cluster_ids = cluster_ids[cluster_ids]
    return cluster_ids
