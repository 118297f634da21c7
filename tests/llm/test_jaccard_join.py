import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesprep.llm.jaccard_join import ShingleIndex, drop_near_duplicates
from salesprep.llm.shingles import ShingleSet, shingle_sets
from salesprep.llm.signatures import PrefixScheme
from salesprep.sources.inline import inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def brute_force_components(texts, width, threshold):
    sets = [get_shingles(text, width) for text in texts]
    component_ids = list(range(len(sets)))
    for left_id, right_id in brute_force_similar_pairs(sets, threshold):
        min_root, max_root = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_root if root == max_root else root for root in component_ids
        ]
    return list(zip(range(len(sets)), map(len, sets), component_ids))


def generate_near_duplicate_clusters(seed, num_clusters=12, variants_per_cluster=25):
    """Generate texts by editing earlier ones in the same cluster; many share a common passage."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_text(rng, 30).split()
    for _ in range(num_clusters):
        cluster = [
            generate_text(rng, rng.choice([1, 4, 9, 30, 70])).split()
            + rng.choice([[], shared_passage])
        ]
        for _ in range(variants_per_cluster):
            words = list(rng.choice(cluster))
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 4, 5])
def test_hashing_preserves_shingle_overlap(width):
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_near_duplicate_clusters(0, 3)
        + ["É a", "é A", "a b c d"]
    )
    hashed_sets = [set(hashes) for hashes in shingle_sets(pa.array(texts), width)]
    raw_sets = [get_shingles(text, width) for text in texts]
    expected = [len(a & b) for a in raw_sets for b in raw_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == expected


@pytest.mark.parametrize("class_limits", [(), (2,), (1, 3), (3, 8, 20)])
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 4), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    threshold, class_limits
):
    sets = [
        set(s.tolist())
        for s in shingle_sets(pa.array(generate_near_duplicate_clusters(1, 20)), 2)
    ]
    doc_freq = Counter(token for tokens in sets for token in tokens)
    signatures = []
    for tokens in sets:
        shared_tokens = np.array(
            sorted((doc_freq[t], t) for t in tokens if doc_freq[t] > 1), np.int64
        )
        counts, sorted_tokens = shared_tokens.reshape(-1, 2).T
        shingle_set = ShingleSet(0, len(tokens), sorted_tokens, counts)
        signatures.append(PrefixScheme(threshold, class_limits).signatures(shingle_set))

    for a, b in brute_force_similar_pairs(sets, threshold):
        min_overlap = math.ceil(
            threshold / (1 + threshold) * (len(sets[a]) + len(sets[b]))
        )
        assert any(
            min(bound, signatures[b].get(s, 0)) >= min_overlap
            for s, bound in signatures[a].items()
        )


def test_links_and_components_match_brute_force(spark, any_size):
    texts = generate_near_duplicate_clusters(2)
    docs = make_texts_df(spark, texts)

    index = ShingleIndex.build(
        docs, shingle_words=3, class_limits=(4, 15), holders_per_block=5
    )

    assert by_id(index.components()) == brute_force_components(texts, 3, Fraction(4, 5))
    sets = [
        get_shingles(text, 3) if texts.index(text) == n else set()
        for n, text in enumerate(texts)
    ]
    expected = brute_force_similar_pairs(sets, Fraction(4, 5))
    assert sorted(index.links().drop("jaccard").collect()) == sorted(
        (a, b, len(sets[a] & sets[b])) for a, b in expected
    )


def test_large_near_duplicate_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = ShingleIndex._verify
    words = generate_text(rng, 150).split()
    edit_positions = [rng.randrange(150) for _ in range(1500)]
    texts = [
        " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]])
        for n, pos in enumerate(edit_positions)
    ]

    def count_and_verify(index, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(index, pairs)

    monkeypatch.setattr(ShingleIndex, "_verify", count_and_verify)
    components = ShingleIndex.build(make_texts_df(spark, texts)).components()

    assert Counter(row.component_id for row in components.collect()) == {0: 1500}
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_cases_long_texts_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        f"new {VERY_LONG_TEXT}",
        VERY_LONG_TEXT[:100_000],
    ]
    texts += [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]

    index = ShingleIndex.build(
        make_texts_df(spark, texts), shingle_words=4, threshold=0.85
    )

    rows = by_id(index.components())
    assert rows == brute_force_components(texts, 4, Fraction(17, 20))
    assert rows[-3].component_id == rows[-2].component_id != rows[-1].component_id


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    data = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (4, "x"),
        (4, "y"),
        (None, "z"),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(
        inline_table(spark, data, "doc_id long, text string"), "doc", "dropped", "row"
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in by_id(deduplicated_df)] == [
        (3, "A B"),
        (4, "y"),
        (6, None),
        (7, None),
    ]
