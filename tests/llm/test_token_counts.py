import random

import pytest
from pyspark.sql.functions import col

from salesprep.llm import queries
from salesprep.llm.token_counts import count_field_tokens, count_section_tokens
from salesprep.sources.inline import inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    by_id,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)

SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name:string,start:int,end:int>>"
)


def brute_force_span_token_counts(encoder, text, spans, rule):
    """Count tokens per span, tokens overlapping several spans, and tokens outside all spans."""
    byte_to_char = iter([i for i, char in enumerate(text) for _ in char.encode()])
    counts, crossing, outside = [0] * len(spans), 0, 0
    for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
        char_offsets = {next(byte_to_char) for _ in token}
        overlaps = [
            sum(start <= i < end for i in char_offsets) for _, start, end in spans
        ]
        span_ids = [i for i, overlap in enumerate(overlaps) if overlap]
        crossing = crossing + (len(span_ids) > 1)
        outside = outside + (not span_ids)
        if span_ids:
            largest = overlaps.index(max(overlaps))
            counts[
                {"first": span_ids[0], "last": span_ids[-1], "largest": largest}[rule]
            ] += 1
    return counts, crossing, outside


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_token_attribution_matches_brute_force(spark, vocabulary, public_encoder, rule):
    rng, data = random.Random(0), []
    for doc_id in range(300):
        text = "".join(
            rng.choices([" information", "the", "🍰", "抹", "\n\n", "é"], k=doc_id % 12)
        )
        bounds = sorted(rng.randint(0, len(text)) for _ in range(rng.randrange(9)))
        spans = [
            ("s", start, end)
            for start, end in zip(bounds, bounds[1:])
            if rng.random() < 0.8
        ]
        data.append((doc_id, text, spans))

    docs_df = inline_table(spark, data, SPANS_SCHEMA)
    rows = by_id(count_section_tokens(docs_df, vocabulary, col("spans"), rule=rule))

    for (_, text, spans), row in zip(data, rows, strict=True):
        actual = (
            [s.n_tokens for s in row.sections],
            row.crossing_tokens,
            row.outside_tokens,
        )
        assert actual == brute_force_span_token_counts(
            public_encoder, text, spans, rule
        )
    assert sum(row.crossing_tokens for row in rows) > 100


def test_spans_are_sorted_clamped_and_made_disjoint(spark, vocabulary):
    spans = [("late", 5, 99), ("early", -3, 7), ("open", 8, None), ("reversed", 99, 2)]
    docs_df = inline_table(
        spark, [(0, "one two three", spans), (1, "four", None)], SPANS_SCHEMA
    )

    first, second = by_id(
        count_section_tokens(docs_df.coalesce(1), vocabulary, col("spans"))
    )

    assert first.sections == [
        ("early", 0, 7, 2),
        ("late", 7, 13, 1),
        ("open", 13, 13, 0),
        ("reversed", 13, 13, 0),
    ]
    assert (second.sections, second.n_tokens, second.outside_tokens) == ([], 1, 1)


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    docs_df = inline_table(
        spark, [("in", None, "formation")], "title string, lead string, body string"
    )

    row = count_field_tokens(docs_df, vocabulary, docs_df.columns, separator="").first()

    assert row.sections == [("title", 0, 2, 0), ("lead", 2, 2, 0), ("body", 2, 11, 1)]
    assert (row.n_tokens, row.crossing_tokens) == (1, 1)


def test_regex_sections_are_named_after_capture_groups(spark, vocabulary):
    docs_df = make_texts_df(spark, ["# Tea\nis hot"])
    row = count_section_tokens(
        docs_df, vocabulary, "(?P<heading>#.*)|(?P<body>.+)"
    ).first()
    assert (row.sections, row.outside_tokens) == (
        [("heading", 0, 5, 2), ("body", 6, 12, 2)],
        1,
    )
    with pytest.raises(ValueError, match="rule must be one of"):
        count_section_tokens(docs_df, vocabulary, rule="random")


def test_line_tokens_sum_to_total_for_edge_case_and_long_texts(
    spark, vocabulary, public_encoder
):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, texts), "sections", "n_tokens"
    )

    for text, row in zip(
        texts, by_id(count_section_tokens(docs_df, vocabulary)), strict=True
    ):
        expected = len(public_encoder.encode_ordinary(text or ""))
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == expected
        )


def test_count_tokens_by_line_covers_every_line_of_every_document(
    spark, sample, public_encoder
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample, "documents")}

    rows = by_id(queries.count_tokens_by_line(spark, str(sample)))

    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert "".join(text[line.start : line.end] for line in row.sections) == text
        expected = len(public_encoder.encode_ordinary(text))
        assert row.n_tokens == sum(line.n_tokens for line in row.sections) == expected
