"""Check typo correction and clustering against brute force, using synthetic misspellings."""

import random
from collections import Counter
from itertools import combinations

import pytest

from salesprep.operators import components, spelling
from salesprep.operators.clustering import cluster_spellings
from salesprep.operators.components import connected_components
from salesprep.queries.cleaning import cluster_item_spellings
from salesprep.sources.inline import inline_table
from tests.support import to_multiset, connect_duckdb, record_size_estimates, rows


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def is_one_edit_apart(source, target):
    shorter, longer = sorted((source, target), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_length = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def brute_force_clusters(counts):
    cluster_by_word = {word: {word} for word in counts}
    for source, target in combinations(counts, 2):
        if is_one_edit_apart(source, target):
            merged = cluster_by_word[source] | cluster_by_word[target]
            cluster_by_word |= dict.fromkeys(merged, merged)
    return [
        (
            word,
            counts[word],
            min(members, key=lambda member: (-counts[member], member)),
            len(members),
        )
        for word, members in cluster_by_word.items()
    ]


def generate_random_words(rng, count, alphabet, max_length):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def get_spelling_corrections(spark, words, entries, operator, *args):
    df = inline_table(spark, [(word,) for word in words], "word string")
    vocabulary_df = inline_table(
        spark,
        [("word", entry) for entry in entries],
        "column_name string, entry string",
    )
    labels_df = operator(spelling.count_labels(df, ["word"]), vocabulary_df, *args)
    return dict(rows(labels_df.select("label", "spelling")))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_typo_is_corrected_to_unique_nearest_entry(spark, max_edits):
    rng = random.Random(max_edits)
    entries = set(generate_random_words(rng, 25, "abBé🍰", 8))
    words = set(generate_random_words(rng, 600, "abBé🍰", 9)) | entries

    def get_expected_spelling(word):
        distances = {
            entry: edit_distance(word.lower(), entry.lower()) for entry in entries
        }
        min_distance = min(distances.values())
        candidates = [
            entry for entry, distance in distances.items() if distance == min_distance
        ]
        return (
            candidates[0]
            if min_distance <= max_edits and len(candidates) == 1
            else word
        )

    corrections = get_spelling_corrections(
        spark, words, entries, spelling.correct_spellings, max_edits
    )
    assert corrections == {word: get_expected_spelling(word) for word in words}


def test_ambiguous_variant_is_left_unchanged(spark):
    expected = {"iced\xa0 TEA": "Iced  Tea", "mug": "mug", "Iced-Tea": "Iced-Tea"}
    entries = ["Iced  Tea", "Mug", "MUG"]
    assert (
        get_spelling_corrections(
            spark, expected, entries, spelling.standardize_spellings
        )
        == expected
    )


def test_clusters_match_brute_force_for_short_and_long_strings(spark):
    rng = random.Random(3)
    words = generate_random_words(rng, 150, "abcé🍰:", 5)
    for length in (31, 32, 33, 64, 65, 3000):
        for position in {0, 30, 31, min(32, length - 1), length - 1}:
            for edit in ("", "X", "XY"):
                text = "".join(rng.choices("abcé🍰", k=length))
                words += [
                    text,
                    text[:position] + edit + text[position + 1 :],
                    text + edit,
                ]
    df = inline_table(spark, [(word,) for word in [*words, None]], "word string")

    assert to_multiset(cluster_spellings(df, "word")) == to_multiset(
        brute_force_clusters(Counter(words))
    )


def test_single_edit_is_detected_at_every_position_in_multi_block_string(spark):
    rng = random.Random(8)
    words = []
    for position in range(101):
        for edit in ("", "X"):
            text = "".join(rng.choices("abcdé🍰", k=101))
            words += [text, text[:position] + edit + text[position + 1 :]]
    long_text = "".join(rng.choices("abcd", k=200_000))
    words += [long_text, long_text[:150_000] + long_text[150_001:]]
    df = inline_table(spark, [(word,) for word in words], "word string")

    assert to_multiset(cluster_spellings(df, "word").select("cluster_size")) == {
        (2,): len(words)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"], indirect=True)
def test_raw_item_clusters_match_brute_force(spark, folder):
    items = connect_duckdb(folder).sql("SELECT item FROM till_export").fetchall()
    counts = Counter((item or "").strip(" ").lower() for (item,) in items)
    for marker in ("", "error", "unknown"):
        del counts[marker]

    clusters_df = cluster_item_spellings(spark, str(folder))

    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(counts))


def test_shuffled_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(4).sample(range(100), 100)
    star_edges = [(500, node) for node in range(400, 600)]
    edges_df = inline_table(
        spark, [*zip(chain, chain[1:]), *star_edges, *star_edges], "a long, b long"
    )

    roots = dict(rows(connected_components(edges_df)))

    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(401, 600), 400
    )


def test_multi_partition_chain_converges_with_bounded_size_estimates(
    spark, monkeypatch
):
    chain = random.Random(5).sample(range(20_000), 20_000)
    edges_df = inline_table(spark, zip(chain, chain[1:]), "a long, b long")
    size_estimates = record_size_estimates(monkeypatch, components)

    roots = dict(rows(connected_components(edges_df, edges_per_task=2000)))

    assert roots == dict.fromkeys(range(1, 20_000), 0)
    assert 5 < len(size_estimates) < 20 and max(size_estimates) < 2 * size_estimates[0]


def test_long_chain_of_similar_spellings_forms_one_cluster(spark):
    letters = [
        chr(0x4E00 + offset)
        for offset in random.Random(6).sample(range(10_001), 10_001)
    ]
    chain = [(letters[i // 2] + letters[(i + 1) // 2],) for i in range(20_000)]

    clusters_df = cluster_spellings(inline_table(spark, chain, "name string"), "name")

    assert rows(clusters_df.select("canonical", "cluster_size").distinct()) == [
        (*min(chain), 20_000)
    ]
