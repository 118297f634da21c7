"""Quality filter tests. The low-quality texts in this module are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np

from salesprep.llm import queries
from salesprep.llm.decision_list import Condition, DecisionList, learn_decision_list
from salesprep.llm.quality import (
    STATISTICS,
    evaluate_quality,
    drop_low_quality,
    learn_quality_rules,
)
from salesprep.sources.inline import inline_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import physical_plan


def compute_text_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        sum(first == second for first, second in pairwise(words)),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{VERY_LONG_TEXT} {VERY_LONG_TEXT[:500]}",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        " ".join(rng.choices(["a", "b", "b\n"], k=length)) for length in range(80)
    ]

    quality_df = evaluate_quality(
        with_conflicting_columns(make_texts_df(spark, texts), "kept", "n_words"),
        DecisionList(),
    )

    for text, row in zip(texts, by_id(quality_df), strict=True):
        assert tuple(row[name] for name in STATISTICS) == compute_text_statistics(
            text or ""
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (row.kept, row.rule, row.Fields) == (not row.base_failed, None, "mine")


def test_sequential_covering_learns_two_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.uniform(size=(4, 4000))))
    labels = (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))
    noise = rng.random(4000) < 0.02

    first, second, *rest = learn_decision_list(features, labels ^ noise).rules

    def round_thresholds(rule):
        return {(name, above, round(threshold, 1)) for name, above, threshold in rule}

    assert round_thresholds(first) == {("a", True, 0.8)}
    assert round_thresholds(second) == {("b", False, 0.3), ("c", True, 0.6)}
    assert len(rest) <= 1


def test_learns_no_rules_from_empty_single_class_or_constant_data():
    for values, labels in (([], []), ([1, 2, 3], [1, 1, 1]), ([1] * 6, [0, 1] * 3)):
        assert (
            learn_decision_list({"a": np.array(values)}, np.array(labels, bool)).rules
            == ()
        )


def test_reports_first_matching_rule(spark):
    many_symbols = Condition("symbols_per_word", True, 0.5)
    short_words = Condition("mean_word_length", False, 3)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(30)) for prefix in ("#", "", "word")
    ] + ["#"]

    rows = by_id(
        evaluate_quality(
            make_texts_df(spark, texts),
            DecisionList(((many_symbols, short_words), (short_words,))),
        )
    )

    assert [(row.rule, row.kept) for row in rows] == [
        ("symbols_per_word > 0.5 and mean_word_length <= 3", False),
        ("mean_word_length <= 3", False),
        (None, True),
        (None, False),
    ]


def test_learned_rules_filter_unlabelled_documents_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60).replace(" ", " | " if n % 4 == 0 else " ")
        for n in range(200)
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*texts, None]), "label", "counts"
    )
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (200, 0),
        (101, None),
        (None, 1),
        (0, 0),
    ]

    rules = learn_quality_rules(
        docs_df, inline_table(spark, labels, "doc_id long, quality int")
    )
    filtered_df = drop_low_quality(docs_df.repartition(2), rules)

    assert by_id(filtered_df) == [row for row in by_id(docs_df) if row.doc_id % 4]
    assert not any(
        keyword in physical_plan(filtered_df) for keyword in ("Python", "Arrow")
    )


def test_judge_documents_keeps_high_quality_and_rejects_low_quality(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in corpus.read_rows(sample, "labels")
    }

    rows = queries.judge_documents(spark, str(sample)).collect()

    assert not any(row.kept and row.base_failed for row in rows)
    pass_rates = {
        label: np.mean(
            [
                r.kept
                for r in rows
                if not r.base_failed and labels.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    }
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99
