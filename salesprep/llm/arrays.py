"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks of about this size, which bounds the memory of a task.
CHUNK_BYTES = 2 << 20

# 2**64 divided by the golden ratio: the odd multiplier of all rolling hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of about ``max_bytes`` plus at most one long text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts(np.cumsum(sizes) // max_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and how many each text has."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def all_characters() -> pa.Array:
    """Every code point as a text, for building lookup tables. Surrogates stand in as U+FFFD."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0xFFFD
    return pa.array(
        iter(points.tobytes().decode("utf-32-le")), pa.utf8(), size=len(points)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is several times slower than a sort."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive segments begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of several consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive segments of rows, in double precision; zero for an empty one."""
    sums = np.zeros((len(lengths), *values.shape[1:]))
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][filled], dtype=np.float64
    )
    return sums


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of every row of unsigned integers."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the different values: each element's number, and one position of each number."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy()
    examples = np.empty(len(encoded.dictionary), np.int64)
    examples[numbers] = np.arange(len(values))
    return numbers, examples


def softmax(logits: np.ndarray) -> np.ndarray:
    """Every row of logits as probabilities."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
