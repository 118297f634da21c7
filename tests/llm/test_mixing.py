import math
import random
from collections import defaultdict
from itertools import cycle

import pytest

from salesprep.llm import queries, recipe
from salesprep.llm.mixing import compute_capped_targets, mix_sources, replicate_rows
from salesprep.sources.inline import inline_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, physical_plan

WEIGHTS = {
    "hot": 1,
    "small": 9,
    "middle": 3,
    None: 2,
    "blank": 4,
    "absent": 3,
    "unwanted": 0,
}


def reshared(sizes, weights):
    """Iteratively cap each target at 3x its source size and redistribute the excess."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
            }
        ):
            return shares | capped
        capped |= newly_capped


def check_and_group_by_source(rows):
    """Group rows by source and assert that their copy counts meet each source's target."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for docs in rows_by_source.values():
        sizes = [max(doc.size or 0, 0) for doc in docs]
        target = docs[0].target
        assert math.sumprod(sizes, [doc.rate for doc in docs]) == pytest.approx(
            target, abs=0.3
        )
        assert (
            abs(math.sumprod(sizes, [doc.copies for doc in docs]) - target)
            <= max(sizes) / 2
        )
    return rows_by_source


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["small"] * 20 + ["middle"] * 1000 + [None] * 900
    data = [
        (n, source, int(rng.lognormvariate(5, 1.3))) for n, source in enumerate(sources)
    ]
    data += [(-1, "blank", 0), (-2, "hot", None), (-3, "hot", -5), (None, "hot", 7)]
    data += [(-4, "unwanted", 9), (-5, "unlisted", 9), data[0], data[0]]
    return inline_table(spark, data, "doc_id long, source string, size long")


@pytest.mark.parametrize("seed", range(10))
def test_caps_targets_and_redistributes_excess(seed):
    rng = random.Random(seed)
    sizes = {source: rng.choice([0, 1, 10, 300, 5000]) for source in range(9)} | {9: 7}
    weights = dict(zip(sizes, cycle((5, 2, 1))))
    targets = compute_capped_targets(sizes, weights, sum(sizes.values()), 3)
    assert targets == pytest.approx(reshared(sizes, weights))


def test_sampling_rates_are_exponential_in_size_and_copies_meet_targets(
    docs, as_if_huge
):
    mixed_df = mix_sources(
        with_conflicting_columns(docs, "plan", "rate", "draw"), WEIGHTS
    )

    rows_by_source = check_and_group_by_source(mixed_df.collect())
    for name in ("hot", "middle", None):
        uncapped_docs = [
            doc
            for doc in rows_by_source[name]
            if (doc.size or 0) > 0 and 1e-200 < doc.rate < 3
        ]
        log_rate_slopes = [math.log(doc.rate) / doc.size for doc in uncapped_docs]
        assert min(log_rate_slopes) == pytest.approx(max(log_rate_slopes))
    assert any(doc.rate == 3 for doc in rows_by_source["middle"])
    assert {doc.copies for doc in rows_by_source["small"]} == {3}
    assert [
        rows_by_source[name][0].copies for name in ("blank", "unwanted", "unlisted")
    ] == [0, 0, 0]
    assert rows_by_source["hot"][0].plan == "mine"
    assert not any(
        keyword in physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_mixing_is_deterministic_regardless_of_partitioning(docs):
    baseline_df, repartitioned_df = (
        mix_sources(df, WEIGHTS) for df in (docs, docs.repartition(7))
    )
    expected = to_multiset(
        row[:1] for row in baseline_df.collect() for _ in range(row.copies)
    )
    assert to_multiset(replicate_rows(repartitioned_df).select("doc_id")) == expected


def test_zero_length_power_gives_uniform_rate_within_each_source(docs):
    rows_by_source = check_and_group_by_source(
        mix_sources(docs, WEIGHTS, epochs=0.5, length_power=0).collect()
    )
    assert {len({doc.rate for doc in rows}) for rows in rows_by_source.values()} == {1}


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = inline_table(
        spark, [(name,) for name in ("🍰", None, "a", "￮", "B")], "source string"
    )
    assert recipe.source_weights(docs) == {"B": 5, "a": 2, "￮": 1, "🍰": 5, None: 2}
    with pytest.raises(ValueError, match="at most 4 sources"):
        recipe.source_weights(docs, max_sources=4)


def test_query_samples_each_source_close_to_target(spark, sample):
    rows_by_source = check_and_group_by_source(
        queries.mix_documents(spark, str(sample)).collect()
    )

    sizes = {
        name: sum(doc.size for doc in rows_by_source[name])
        for name in sorted(rows_by_source)
    }
    expected = reshared(sizes, dict(zip(sizes, cycle((5, 2, 1)))))
    assert {
        name: docs[0].target for name, docs in rows_by_source.items()
    } == pytest.approx(expected)
    assert all(
        doc.taken == doc.copies * doc.size
        for docs in rows_by_source.values()
        for doc in docs
    )
