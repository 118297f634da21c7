"""Toxicity classifier tests. The insults in this module are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from salesprep.llm import queries, recipe
from salesprep.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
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

INSULTS = ("blorfhead", "snigwit", "grumpzag")


def generate_labelled_texts(count):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 150)) for _ in range(count)]
    texts[::5] = [
        f"{text} {rng.choice(INSULTS)}! {rng.choice(INSULTS)}" for text in texts[::5]
    ]
    return texts, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]


def make_labels_df(spark, data):
    return inline_table(spark, data, "doc_id long, toxic int")


def generate_random_words(rng, count):
    """Generate random Greek-letter words, which share no subwords with the texts or insults."""
    return ["".join(rng.sample("αβγδεζηθικλμνξοπρστυφχψω", 9)) for _ in range(count)]


def train_with_toxic_texts(spark, toxic_texts):
    texts, labels = generate_labelled_texts(400)
    labels += [(len(texts) + i, 1) for i in range(len(toxic_texts))]
    return train_toxicity_model(
        make_texts_df(spark, texts + toxic_texts), make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(400)
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*texts, None, ""]), "id", "label"
    )
    edge_case_labels = [(400, 0), (401, None), (None, 1), (999, 1), labels[0]]
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels)
    )


def test_detects_unseen_misspellings_via_shared_ngrams(model):
    clean = generate_text(random.Random(1), 50)
    texts = [
        f"{clean} {word} {word}"
        for word in ("SNIGWIT", "blorfheaded", "gruumpzag", "kalo")
    ]
    assert list(model.scores(pa.array(texts)) >= 0.7) == [True, True, True, False]


def test_every_informative_subword_has_embedding_regardless_of_vocabulary_size(spark):
    rng = random.Random(2)
    insults = generate_random_words(rng, 300)

    model = train_with_toxic_texts(
        spark, [" ".join(rng.sample(insults, 300)) for _ in range(8)]
    )

    # A nine-letter word has 35 subwords, and every bag also includes the shared embedding row.
    assert set(model.subwords.bags(pa.array(insults)).lengths) == {36}


def test_near_duplicates_of_long_toxic_text_count_once_in_training(spark):
    rng = random.Random(3)
    words = generate_random_words(rng, 1000)
    variants = [
        " ".join([*words[:i], INSULTS[0], *words[i + 1 :]]) for i in range(0, 1000, 10)
    ]

    model = train_with_toxic_texts(spark, variants)

    toxic_texts = [
        f"{generate_text(rng, 50)} {insult} {insult}" for insult in INSULTS * 10
    ]
    clean_texts = [" ".join(rng.sample(words, 50)) for _ in range(30)]
    assert np.mean(model.scores(pa.array(toxic_texts)) >= 0.7) == 1
    assert np.mean(model.scores(pa.array(clean_texts)) >= 0.7) == 0


def test_scores_match_softmax_of_mean_embeddings_regardless_of_batching(model):
    texts = ["snigwit kalo", "", "kalo, grumpzag grumpzag"]
    hidden = model.subwords.bags(pa.array(texts)).average(model.embeddings)
    exp_clean, exp_toxic = np.exp(hidden @ model.softmax_weights).T

    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]

    assert unbatched_scores == pytest.approx(exp_toxic / (exp_clean + exp_toxic))


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT + " snigwit" * 12_000]
    docs_df = with_conflicting_columns(make_texts_df(spark, texts), "toxicity")

    *edge_case_rows, long_row = by_id(score_toxicity(docs_df, model))

    assert (
        all(0 <= row.toxicity < 0.1 for row in edge_case_rows)
        and long_row.toxicity > 0.7
    )
    assert by_id(drop_toxic(docs_df, model, 0.7)) == by_id(docs_df)[:-1]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_training_handles_single_class_or_no_labels(spark, labels, score):
    docs_df = make_texts_df(spark, ["some text"])
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert model.scores(pa.array(["other"]))[0] == pytest.approx(score, abs=0.1)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = generate_labelled_texts(90)
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    original_dir = corpus.write_corpus(
        tmp_path / "a", documents=documents, labels=[(n, 1, y) for n, y in labels]
    )
    rows = by_id(queries.predict_toxicity(spark, str(original_dir)))

    flipped_labels = [(n, 1, y ^ row.held_out) for (n, y), row in zip(labels, rows)]
    flipped_dir = corpus.write_corpus(
        tmp_path / "b", documents=documents, labels=flipped_labels
    )

    scores = recipe.toxicity_model(spark, str(flipped_dir)).scores(pa.array(texts))
    assert [row.score for row in rows] == pytest.approx(scores)


def test_predict_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_rows(data_root / "sf0.1", "labels")
    }

    rows = queries.predict_toxicity(spark, str(data_root / "sf0.1")).collect()

    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    positive_rates = {
        label: np.mean(
            [r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    }
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
