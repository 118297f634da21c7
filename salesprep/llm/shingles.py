"""Compute each document's word shingles, ordered by document frequency across the corpus.

Counting requires shuffling every shingle of every document. One row per shingle would be several
times the size of the corpus, so shingles are shuffled as packed arrays, with one row per chunk of
texts and *bucket*. They are bucketed first by shingle for counting, then by document for sorting.
Most shingles occur only once and cannot match, so they are dropped before the second shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesprep.llm import arrays
from salesprep.llm.memory import release_memory, iter_with_memory_release
from salesprep.session import HOT_KEY_ROWS

# This much text yields about two million shingles per bucket, which one task sorts in memory.
_TEXT_BYTES_PER_BUCKET = 12 << 20

# Expected count in the hot-key sample for a shingle that appears in HOT_KEY_ROWS documents.
_SAMPLE_HITS = 100

_PACKED_SCHEMA = "bucket long, docs binary, shingles binary, counts binary"
_ITEM_TYPES = {"docs": np.int64, "shingles": np.int64, "counts": np.int32}


@dataclass(frozen=True)
class ShingleSet:
    """A document's shingle count and the shingles it shares with other documents, rarest first."""

    doc: int
    size: int
    shared: np.ndarray
    frequencies: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, lowercasing only A-Z.

    A text with fewer words yields a single shingle of all its words. One with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    unique_words = np.asarray(words.dictionary.view(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    hashes = word_hashes[words.indices.to_numpy()[is_word]]
    text_offsets = arrays.segment_offsets(is_word)[
        word_lists.offsets.to_numpy()
    ].tolist()

    windows = sliding_window_view(np.pad(hashes, (0, width)), width)
    shingle_hashes = arrays.hash_rows(windows).view(np.int64)
    return [
        (
            arrays.sorted_distinct(shingle_hashes[start : stop - width + 1])
            if stop - start >= width
            else arrays.hash_rows(windows[start:stop][:1, : stop - start]).view(
                np.int64
            )
        )
        for start, stop in pairwise(text_offsets)
    ]


def map_shingle_sets(
    texts_df: DataFrame,
    width: int,
    text_bytes: int,
    map_fn: Callable[[Iterator[ShingleSet]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``map_fn`` to the shingle sets of all (``doc``, ``text``) rows, one bucket at a time.

    ``text_bytes`` is the total size of the texts and determines the number of buckets.
    """
    sc = texts_df.sparkSession.sparkContext
    bucket_count = max(
        sc.defaultParallelism, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
    )
    hot_shingles = sc.broadcast(_find_hot_shingles(texts_df, width))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_set_chunks(batches, width):
            sizes = np.fromiter(map(len, sets), np.int32)
            yield _pack_buckets(doc_ids, bucket_count, docs=doc_ids, counts=sizes)
            posting_doc_ids = np.repeat(doc_ids, sizes)
            shingles = np.concatenate(sets)
            # Hot shingles need no count, so bucket them by document to avoid skew.
            keys = np.where(
                _is_in(shingles, hot_shingles.value), posting_doc_ids, shingles
            )
            yield _pack_buckets(
                keys, bucket_count, docs=posting_doc_ids, shingles=shingles
            )

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        release_memory()
        sizes, postings = _split_sizes_and_postings(bucket)
        doc_ids, shingles = _unpack_buckets(postings, "docs", "shingles")
        order = np.argsort(shingles)
        run_lengths = np.diff(
            arrays.run_starts(shingles[order]), append=len(order)
        ).astype(np.int32)
        counts = np.empty(len(order), np.int32)
        counts[order] = np.repeat(run_lengths, run_lengths)
        counts[_is_in(shingles, hot_shingles.value)] = np.iinfo(np.int32).max
        doc_ids, shingles, counts = (
            column[counts > 1] for column in (doc_ids, shingles, counts)
        )
        shared_postings = _pack_buckets(
            doc_ids, bucket_count, docs=doc_ids, shingles=shingles, counts=counts
        )
        return pa.concat_tables(
            [sizes.cast(shared_postings.schema), pa.table(shared_postings)]
        )

    def map_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        return map_fn(_sets_from_postings(*_split_sizes_and_postings(bucket)))

    frequencies_df = (
        texts_df.mapInArrow(emit_postings, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_frequencies, _PACKED_SCHEMA)
    )
    return frequencies_df.groupBy("bucket").applyInArrow(map_bucket, schema)


def _find_hot_shingles(texts_df: DataFrame, width: int) -> pa.Array:
    """Sample the texts to find shingles that appear in roughly ``HOT_KEY_ROWS`` or more documents.

    Hot shingles sort last without being counted; any ordering is valid if all documents use it. At
    most one in ``HOT_KEY_ROWS`` shingles can be hot, which is twenty per bucket by default.
    """
    hot_key_threshold = HOT_KEY_ROWS.get(texts_df.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS / hot_key_threshold)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_set_chunks(batches, width):
            yield pa.record_batch({"shingle": np.concatenate(sets)})

    sample_df = texts_df.sample(fraction=fraction, seed=0).mapInArrow(
        emit_shingles, "shingle long"
    )
    hot_shingles_df = (
        sample_df.groupBy("shingle")
        .count()
        .filter(col("count") >= hot_key_threshold * fraction)
    )
    return hot_shingles_df.toArrow()["shingle"].combine_chunks()


def _iter_shingle_set_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in iter_with_memory_release(batches):
        for row_slice in arrays.chunk_slices(batch["text"], 2 * arrays.CHUNK_BYTES):
            yield batch["doc"][row_slice].to_numpy(), shingle_sets(
                batch["text"][row_slice], width
            )


def _sets_from_postings(sizes: pa.Table, postings: pa.Table) -> Iterator[ShingleSet]:
    doc_ids, sizes = _unpack_buckets(sizes, "docs", "counts")
    posting_doc_ids, shingles, counts = _unpack_buckets(
        postings, "docs", "shingles", "counts"
    )
    doc_order = np.argsort(posting_doc_ids)
    starts, stops = (
        np.searchsorted(posting_doc_ids, doc_ids, side, doc_order)
        for side in ("left", "right")
    )
    for doc_id, size, start, stop in zip(
        doc_ids.tolist(), sizes.tolist(), starts, stops
    ):
        indices = doc_order[start:stop]
        indices = indices[np.lexsort((shingles[indices], counts[indices]))]
        yield ShingleSet(doc_id, size, shingles[indices], counts[indices])


def _is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return (
        np.asarray(pc.is_in(values, value_set))
        if len(value_set)
        else np.zeros(len(values), bool)
    )


def _split_sizes_and_postings(bucket: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Separate set-size rows (null ``shingles``, always bucketed by document) from postings."""
    is_size_row = bucket["shingles"].is_null()
    return bucket.filter(is_size_row), bucket.filter(pc.invert(is_size_row))


def _pack_buckets(
    keys: np.ndarray, bucket_count: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns by ``keys`` into one row of packed bytes per non-empty bucket."""
    hashes = (keys.view(np.uint64) * arrays.HASH_MULTIPLIER) >> np.uint64(32)
    bucket_ids = ((hashes * np.uint64(bucket_count)) >> np.uint64(32)).astype(
        np.min_scalar_type(bucket_count)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = arrays.run_starts(bucket_ids[order])
    packed = {name: pa.nulls(len(starts), pa.binary()) for name in _ITEM_TYPES}
    for name, values in columns.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64)} | packed
    )


def _unpack_buckets(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(
            b"".join(cell.as_buffer() for cell in table[name]), _ITEM_TYPES[name]
        )
        for name in column_names
    ]
