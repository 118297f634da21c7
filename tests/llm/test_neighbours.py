import logging
import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from salesprep.llm import queries
from salesprep.llm.hilbert import hilbert_index
from salesprep.llm.neighbours import nearest_neighbours
from salesprep.sources.inline import inline_table
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import to_multiset


def make_vectors_df(spark, data):
    return inline_table(spark, data, "vec_id long, embedding array<double>")


def check_and_compute_recall(result_df, matrix, query_ids, k):
    """Validate every rank and score, then return recall@k against an exact search."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, neighbour_id, score in sorted(result_df.collect()):
        results_by_query[query_id].append((-score, neighbour_id))
        assert rank == len(results_by_query[query_id]) and neighbour_id != query_id
        assert score == pytest.approx(
            matrix[query_id] @ matrix[neighbour_id], rel=1e-12
        )
    assert sorted(results_by_query) == list(query_ids)
    for query_id, top_k in results_by_query.items():
        assert top_k == sorted(set(top_k)) and len(top_k) == k
        exact_ids = [
            row for row in np.argsort(-matrix @ matrix[query_id]) if row != query_id
        ][:k]
        hits += len({neighbour_id for _, neighbour_id in top_k} & set(exact_ids))
    return hits / k / len(results_by_query)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_clustered_vectors_with_varying_norms_use_narrow_search_window(spark, caplog):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 32))
    matrix = centroids[rng.integers(100, size=6000)] + 0.15 * rng.normal(
        size=(6000, 32)
    )
    matrix *= rng.uniform(0.9, 1, (6000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    df = make_vectors_df(spark, enumerate(matrix.tolist()))

    with caplog.at_level(logging.INFO, "salesprep.llm.neighbours"):
        result_df = nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 10, block_rows=1000
        )

    assert check_and_compute_recall(result_df, matrix, range(0, 6000, 10), 10) >= 0.9
    window, _ = caplog.records[-1].args
    assert window < 120


def test_duplicate_vectors_across_blocks_break_ties_by_id(spark, as_if_huge):
    random_vectors = np.random.default_rng(1).uniform(-0.3, 0.3, (400, 3)).tolist()
    df = make_vectors_df(spark, enumerate(random_vectors + [[0.3, 0.7, 0.9]] * 200))

    result_df = nearest_neighbours(
        df, df.filter("vec_id >= 400"), 2, curve_count=2, block_rows=64
    )

    lowest_ids = {
        qid: [n for n in (400, 401, 402) if n != qid] for qid in range(400, 600)
    }
    expected = [
        (qid, rank, ids[rank - 1]) for qid, ids in lowest_ids.items() for rank in (1, 2)
    ]
    assert to_multiset(result_df.drop("score")) == to_multiset(expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    data = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, data + list(enumerate(invalid_vectors, 4))),
        "id",
        "vector",
    )

    assert sorted(nearest_neighbours(df, df, 5).collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -3.0),
    ]
    assert nearest_neighbours(
        df.filter("vec_id = 2"), df.filter("vec_id = 2"), 5
    ).isEmpty()


def test_search_embeddings_reaches_90_percent_recall(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    result_df = queries.search_embeddings(spark, str(sample))
    assert (
        check_and_compute_recall(result_df, matrix, range(0, len(rows), 20), 20) >= 0.9
    )
