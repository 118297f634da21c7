"""Corpus pipeline tests. All documents, including the junk and toxic ones, are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from salesprep.llm.tables import CORPUS_SCHEMAS
from salesprep.sources.inline import inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

# The defect injected into a document, selected by doc_id % 10. All other documents are clean.
JUNK = 1
SHORT = 2
TOXIC = 3
COPY = 5
NEAR_COPY = 7


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        text, previous_text = generate_text(rng, 80), texts[-1] if texts else ""
        text_by_defect = {
            JUNK: text.replace(" ", "### "),
            SHORT: text[:30],
            TOXIC: f"snigwit {text} snigwit",
            COPY: previous_text,
            NEAR_COPY: f"{previous_text} and more",
        }
        texts.append(text_by_defect.get(doc_id % 10, text))
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, "xx", "ab"[n // 150], len(text)) for n, text in enumerate(texts)
        ],
        labels=[(n, int(n % 10 != JUNK), int(n % 10 == TOXIC)) for n in range(200)],
    )


def test_pipeline_applies_every_stage(spark, planted, public_encoder):
    docs = read_rows(planted, "documents")

    rows = corpus_pipeline.run(spark, str(planted)).collect()

    counts = Counter(row.doc_id for row in rows)
    clean_ids = {
        n for n in range(300) if n % 10 not in (JUNK, SHORT, TOXIC, COPY, NEAR_COPY)
    }
    assert {n for n in clean_ids if n < 150} <= set(counts) < clean_ids and max(
        counts.values()
    ) == 2
    assert Counter(row.source for row in rows) == {
        "a": round(150 * 5 / 7),
        "b": round(150 * 2 / 7),
    }
    for row in rows:
        assert row.round_trip
        assert row.token_ids == public_encoder.encode_ordinary(docs[row.doc_id]["text"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    data = [
        (n, text, None, None, None)
        for n, text in enumerate([VERY_LONG_TEXT, *EDGE_CASE_TEXTS])
    ]
    data += [data[4], (None, "no id", None, None, None)]
    docs_df = inline_table(spark, data, CORPUS_SCHEMAS["documents"])
    docs_df = with_conflicting_columns(
        docs_df, "size", "copies", "document", "toxicity", "kept", "token_ids", "doc"
    )

    result_df = stage(spark, docs_df, str(planted))

    expected_count = {"quality_rules": 1, "near_duplicates": len(data) - 4}.get(
        name, len(data)
    )
    assert len(result_df.collect()) == expected_count
    assert result_df.columns == docs_df.columns or name == "bpe_tokens"
    assert stage(spark, docs_df.limit(0), str(planted)).collect() == []
