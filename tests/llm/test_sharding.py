import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesprep.llm import queries
from salesprep.llm.balanced_tree import BalancedTree
from salesprep.llm.sharding import (
    best_fit_decreasing,
    pack_evenly,
    pack_shards,
    write_shards,
)
from salesprep.sources.inline import inline_table
from tests.llm.corpus import by_id, read_rows, with_conflicting_columns
from tests.support import to_multiset


def check_and_get_shard_sizes(rows, get_group_key):
    """Return sorted shard sizes, asserting that no group is split and numbering has no gaps."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[get_group_key(row)].add(row.shard)
        shard_sizes[row.shard] += max(row.size or 0, 0)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(shards) for shards in shards_by_group.values()} == {1}
    return sorted(shard_sizes.values())


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    keys = []
    for key in [*range(2000), *rng.sample(range(2000, 9000), 3000)]:
        tree.add(key)
        insort(keys, key)
        if rng.random() < 0.5:
            index = bisect_left(keys, bound := rng.randrange(9000))
            assert tree.pop_at_least(bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_decreasing_matches_reference_implementation(seed):
    sizes = np.random.default_rng(seed).integers(0, 120, 300)
    free_space = []
    expected = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            (space, i) for i, space in enumerate(free_space) if space >= sizes[item]
        ]
        if not candidate_bins:
            free_space.append(100)
        expected[item] = (
            min(candidate_bins)[1] if candidate_bins else len(free_space) - 1
        )
        free_space[expected[item]] -= sizes[item]

    assert dict(enumerate(best_fit_decreasing(sizes, 100))) == expected


@pytest.mark.parametrize(
    ("sizes", "loads"),
    [([5] * 9, [10, 10, 10, 15]), ([90, 2, 2, 1, 1], [2, 2, 2, 90]), ([3, 1], [1, 3])],
)
def test_pack_evenly_balances_fixed_number_of_bins(sizes, loads):
    assert sorted(np.bincount(pack_evenly(np.array(sizes), 4), sizes)) == loads


def test_distributed_packing_minimizes_shard_count_within_capacity(spark, tmp_path):
    rng = random.Random(1)
    data = [
        (row_id, rng.randrange(3000), rng.randrange(1, 20)) for row_id in range(6000)
    ]
    df = inline_table(spark, data, "id long, family long, size long")

    packed_df = pack_shards(
        df, "family", "size", ["id"], capacity=15_500, rows_per_task=500
    )

    shard_sizes = check_and_get_shard_sizes(packed_df.collect(), lambda row: row.family)
    assert shard_sizes[-1] <= 15_500 and len(shard_sizes) == math.ceil(
        sum(shard_sizes) / 15_500
    )
    write_shards(packed_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(packed_df.columns)
    ) == to_multiset(packed_df)


def test_packing_handles_skew_nulls_duplicates_and_conflicting_columns(
    spark, as_if_huge
):
    data = [(n, "hot", 9) for n in range(300)] + [
        (n, f"g{n}", 5) for n in range(300, 900)
    ]
    data += [(None, None, None), (1, None, -4), (1, None, -4)]
    df = inline_table(spark, data, "id long, group string, size long")
    df = with_conflicting_columns(
        df, "shard", "position", "item", "bin", "assigned", "first"
    )

    packed_df, repacked_df = (
        pack_shards(input_df, "group", "size", ["id"], shard_count=4, rows_per_task=100)
        for input_df in (df, df.repartition(5))
    )

    assert check_and_get_shard_sizes(packed_df.collect(), lambda row: row.group) == [
        1000,
        1000,
        1000,
        2700,
    ]
    assert to_multiset(packed_df.select("id", "group", "size", "first")) == to_multiset(
        (*r, "mine") for r in data
    )
    assert to_multiset(packed_df.drop("slot")) == to_multiset(repacked_df.drop("slot"))


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"capacity": 9, "shard_count": 2}]
)
def test_pack_shards_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either a positive"):
        pack_shards(spark.range(1), "id", "id", ["id"], **limits)


def test_shard_documents_produces_16_balanced_shards(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(sample, "documents")
    }

    rows = by_id(queries.shard_documents(spark, str(sample)))

    assert [row[:3] for row in rows] == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = check_and_get_shard_sizes(rows, lambda row: texts[row.doc_id])
    assert len(shard_sizes) == 16 and shard_sizes[-1] < 1.005 * shard_sizes[0]
