"""Quality rules: two fixed checks, then a decision list learned from labelled statistics.

Statistics and rules are built-in expressions. Judging a corpus is one projection, with no shuffle
and no Python on the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesprep.llm.columns import (
    WORD_PATTERN,
    sample_labelled_docs,
    evaluate_once,
    text_of,
    with_struct_fields,
    split_words,
)
from salesprep.llm.decision_list import DecisionList, learn_decision_list

# The fixed checks: enough words, and not too many of them in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL_PATTERN = "[#*$%&|<>]"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
)

# The words of a window that are hashed, and the bits that the start of a window can need.
_PROBE_OFFSETS = range(0, REPEAT_WINDOW, 2)
_START_BITS = 31


def text_statistics(column: Column | str) -> Column:
    """A struct of counts over a whole text; all are 0 for a null or empty one.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines that have a word, and
    ``n_dup_lines`` those of them that equal an earlier line. ``n_repeat_words`` counts the words in
    windows of eight that occur twice or more, and ``n_stutters`` those that equal the word before.
    """
    text = text_of(column)

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            size(F.filter(words, lambda word, at: word == get(words, at - 1))),
        )
        return struct(
            *(n.cast("long").alias(name) for name, n in zip(STATISTICS, values))
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(filled_lines, lambda lines: counts(words, lines)),
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 20_000,
) -> DecisionList:
    """Learn rules that reject the documents labelled 0, from at most ``max_rows`` labelled ones.

    Only documents that pass the fixed checks are examples, and only their statistics are collected.
    Null labels are ignored and copies count once. Without examples of both labels there is no rule.
    """
    sample = sample_labelled_docs(
        docs,
        labels,
        label_column,
        max_rows,
        id_column=id_column,
        text_column=text_column,
    )
    counts = col("counts")
    ratios = _ratio_features(counts)
    measured = sample.withColumn("counts", text_statistics("text")).select(
        _fails_base_checks(counts), xxhash64("text"), "label", *ratios.values()
    )
    passing = [
        example for failed, _, *example in sorted(measured.collect()) if not failed
    ]
    is_good, *values = np.array(passing, float).reshape(-1, 1 + len(ratios)).T
    return learn_decision_list(dict(zip(ratios, values)), is_good == 0)


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, *, text_column: str = "text"
) -> DataFrame:
    """Add the :func:`text_statistics`, ``base_failed``, the ``rule`` that rejects, and ``kept``.

    A null, empty or short text fails the fixed checks; learned rules apply only to texts that pass
    them. Texts of any length are read whole. The new columns replace any of the same name; other
    columns and repeated rows pass through, and an empty table stays empty.
    """
    names = (*STATISTICS, "base_failed", "rule", "kept")
    return with_struct_fields(docs, _quality_result(text_column, rules), names)


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, *, text_column: str = "text"
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with their own columns only."""
    return docs.filter(_quality_result(text_column, rules)["kept"])


def _quality_result(text_column: str, rules: DecisionList) -> Column:
    def judged(counts: Column) -> Column:
        base_failed = _fails_base_checks(counts)
        rule = when(~base_failed, rules.first_match(_ratio_features(counts)))
        return (
            counts.withField("base_failed", base_failed)
            .withField("rule", rule)
            .withField("kept", ~base_failed & rule.isNull())
        )

    return evaluate_once(text_statistics(text_column), judged)


def _fails_base_checks(counts: Column) -> Column:
    words = counts["n_words"]
    return (words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words
    )


def _ratio_features(counts: Column) -> dict[str, Column]:
    """What rules may test. None grows with a text, so rules hold for texts longer than any seen."""
    words = counts["n_words"]
    lines = counts["n_lines"]
    return {
        "mean_word_length": try_divide(counts["word_chars"], words),
        "symbols_per_word": try_divide(counts["n_symbols"], words),
        "repeat_word_share": try_divide(counts["n_repeat_words"], words),
        "stutter_share": try_divide(counts["n_stutters"], words),
        "dup_line_share": try_divide(counts["n_dup_lines"], lines),
        "words_per_line": try_divide(words, lines),
    }


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Hashes of half the words of each window prove cheaply that most texts repeat none. In the
    others they single out a few suspects, and only those are compared word for word.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    sketches = transform(
        starts, lambda at: xxhash64(*(get(words, at + n) for n in _PROBE_OFFSETS))
    )

    def count(hashes: Column) -> Column:
        covered = evaluate_once(
            _repeated_window_starts(words, hashes), _count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), covered).otherwise(0)

    return when(size(words) > REPEAT_WINDOW, evaluate_once(sketches, count)).otherwise(
        0
    )


def _repeated_window_starts(words: Column, hashes: Column) -> Column:
    """The ascending starts of the windows that occur twice or more."""

    def spelled_out(suspect: Column) -> Column:
        start = suspect.bitwiseAND(2**_START_BITS - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("start"))

    # A hash and a start in one integer sort much faster than a struct of the two.
    packed = transform(hashes, lambda digest, at: shiftleft(digest, _START_BITS) + at)
    suspects = _entries_with_duplicate_keys(
        packed, lambda entry: shiftright(entry, _START_BITS)
    )
    repeated = _entries_with_duplicate_keys(
        transform(suspects, spelled_out), lambda entry: entry["window"]
    )
    return sort_array(repeated["start"])


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another one has too. They must sort by that key first."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return key(entry).isin(key(get(ordered, at - 1)), key(get(ordered, at + 1)))

        return F.filter(ordered, has_twin)

    return evaluate_once(sort_array(entries), among)


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to the start of the next, and the last one all of them."""
    added = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)
