import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from salesprep.llm import kneser_ney, language_id, queries
from salesprep.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from salesprep.llm.language_id import identify_languages, train_language_identifier
from salesprep.session import BROADCAST_BYTES, session_settings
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
from tests.support import LARGE_SCALE_SETTINGS

# Two synthetic languages, plus a third that no model is trained on.
LANGUAGES = {
    "aa": corpus.SYLLABLES,
    "bb": ("ka", "lo", "sch", "ür", "en", "ich", "te", "ung"),
}
UNSEEN_LANGUAGE_SYLLABLES = ("zy", "qu", "wo", "fj", "xi", "bb")


def points(*ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discount = kneser_ney._estimate_discount(np.array(list(counts.values())))
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    data = [
        (generate_text(rng, rng.randint(5, 80), LANGUAGES[lang]), lang)
        for lang in list(LANGUAGES) * 1500
    ]
    data += [
        (None, "aa"),
        ("12", "digits"),
        (generate_text(rng, 9, UNSEEN_LANGUAGE_SYLLABLES), None),
    ]
    return train_language_identifier(
        inline_table(spark, data, "text string, lang string")
    )


def test_model_probabilities_match_reference_and_sum_to_one():
    text = generate_text(random.Random(0), 60)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.estimate(points(*counts), np.array(list(counts.values())))

    query_ngrams = [*counts, "kaz", "zka", "zzz", "aaa"]
    expected = [-math.log2(probability(counts, ngram)) for ngram in query_ngrams]
    assert model.bits(points(*query_ngrams)) == pytest.approx(expected)
    for context in ("ka", "za", "zz"):
        continuations = np.tile(points(context + " "), (ALPHABET_SIZE, 1))
        continuations[:, -1] = np.arange(ALPHABET_SIZE)
        assert np.sum(2 ** -model.bits(continuations)) == pytest.approx(1)


def test_ngrams_do_not_cross_text_boundaries():
    ngrams, occurrences, lengths = language_id._extract_ngrams(
        pa.array(["Ab,  c", "", "1", "d"]), 3
    )
    decoded_ngrams = ["".join(map(chr, ngram)) for ngram in ngrams[occurrences]]
    assert (decoded_ngrams, list(lengths)) == (
        ["  a", " ab", "ab ", "b c", " c ", "  d", " d "],
        [5, 0, 0, 2],
    )


def test_identifies_known_languages_and_rejects_unseen_language(spark, identifier):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 30, syllables)
        for syllables in [*LANGUAGES.values(), UNSEEN_LANGUAGE_SYLLABLES] * 200
    ]

    rows = by_id(identify_languages(make_texts_df(spark, texts), identifier))

    known_rows = rows[0::3] + rows[1::3]
    assert [row.language for row in known_rows] == ["aa"] * 200 + ["bb"] * 200
    assert all(0.9 < row.confidence <= 1 for row in known_rows)
    assert sum(row.rejected for row in known_rows) <= 16
    assert all(row.rejected for row in rows[2::3])


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, identifier
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 3000, LANGUAGES["bb"]) + " " + VERY_LONG_TEXT,
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts), "language", "rejected")

    rows = by_id(identify_languages(docs, identifier))

    for text, row in zip(texts, rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.language in LANGUAGES and 0.5 <= row.confidence <= 1
        else:
            assert (row.language, row.confidence, row.cross_entropy) == ("und", 0, None)
    assert (rows[-1].language, rows[-1].Fields) == ("aa", "mine")


def test_ties_break_alphabetically_and_empty_training_set_gives_undetermined(spark):
    tied_df = inline_table(
        spark, [("same words", "zz"), ("same words", "aa")], "text string, lang string"
    )
    for training_df, expected in (
        (tied_df, ("aa", 0.5)),
        (tied_df.limit(0), ("und", 0)),
    ):
        row = identify_languages(
            tied_df, train_language_identifier(training_df)
        ).first()
        assert (row.language, row.confidence) == expected


def test_model_with_over_a_million_ngrams_is_not_pruned(spark):
    # Synthetic texts of random ideographs, so nearly every n-gram is unique.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E80, (110, 10_000))
    texts = ["".join(map(chr, row)) for row in code_points]
    padded = [f"   {text} " for text in texts]
    expected = len({text[i : i + 4] for text in padded for i in range(len(text) - 3)})
    docs = inline_table(
        spark, [(text, "aa") for text in texts], "text string, lang string"
    )

    with session_settings(spark, {BROADCAST_BYTES.key: str(1 << 30)}):
        model = train_language_identifier(docs).models["aa"]

    assert len(model.kept[-1].hashes) == expected > 1_000_000


def test_models_too_large_to_broadcast_stay_distributed_with_matching_scores(spark):
    rng = random.Random(3)
    data = [
        (generate_text(rng, rng.randint(1, 30), LANGUAGES[lang]), lang)
        for lang in list(LANGUAGES) * 700
    ]
    training_df = inline_table(
        spark, [*data, ("𐐨𐐩 𐐪𐐨𐐩", "cc")], "text string, lang string"
    )
    texts = [
        generate_text(rng, 9, syllables)
        for syllables in [*LANGUAGES.values(), UNSEEN_LANGUAGE_SYLLABLES] * 10
    ]
    texts += [*EDGE_CASE_TEXTS, VERY_LONG_TEXT, "𐐪𐐨𐐩", *[texts[0]] * 50]
    docs = with_conflicting_columns(
        make_texts_df(spark, texts), "language", "digest", "found", "bundle"
    )
    expected = by_id(identify_languages(docs, train_language_identifier(training_df)))

    with session_settings(spark, LARGE_SCALE_SETTINGS):
        stored_identifier = train_language_identifier(training_df)
        rows = by_id(identify_languages(docs, stored_identifier))
        no_letter_rows = identify_languages(
            make_texts_df(spark, [None, "12"]), stored_identifier
        ).collect()

    assert isinstance(stored_identifier, language_id.StoredIdentifier)
    for row, expected_row in zip(rows, expected, strict=True):
        assert row.asDict() == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.asDict().items()
        }
    assert [row.language for row in no_letter_rows] == ["und", "und"]


def test_calibration_deduplicates_texts(spark, identifier):
    rng = random.Random(4)
    data = [
        (generate_text(rng, rng.randint(5, 80), LANGUAGES[lang]), lang)
        for lang in list(LANGUAGES) * 150
    ]
    unique_df = inline_table(spark, data, "text string, language string")
    lowest_hash_row = tuple(unique_df.orderBy(xxhash64("text")).first())
    duplicated_df = inline_table(
        spark, data + [lowest_hash_row] * 500, "text string, language string"
    )

    baseline, with_duplicates = (
        language_id._calibrate([(identifier, df)], 0.01)
        for df in (unique_df, duplicated_df)
    )

    assert with_duplicates == baseline and set(baseline.usual_entropy) == set(LANGUAGES)


def test_calibration_uses_all_training_texts(spark):
    # Half the synthetic texts are short and half are long, so dropping any one shifts the median length.
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=4)][:12_000]
    texts = words[::2] + [f"{word} {word} {word}" for word in words[1::2]]
    docs = inline_table(
        spark, [(text, "aa") for text in texts], "text string, lang string"
    )

    assert train_language_identifier(docs).calibration.usual_length == (5 + 15) / 2


def test_calibration_matches_reference_across_all_folds(spark, identifier):
    rng = random.Random(5)
    samples = {
        (generate_text(rng, rng.randint(1, 9), LANGUAGES[lang]), lang)
        for lang in list(LANGUAGES) * 7000
    }
    data = sorted(samples)
    schema = "text string, language string"
    folds = [
        (identifier, inline_table(spark, data[fold::2], schema)) for fold in range(2)
    ]

    calibration = language_id._calibrate(folds, 0.01)

    texts, languages = zip(*data)
    entropies, lengths = identifier.cross_entropies(pa.array(texts))
    predictions = np.array(identifier.languages)[entropies.argmin(1)]
    min_entropies = entropies.min(1)
    targets = (np.array(languages)[:, None] == identifier.languages) * len(texts) + 1
    excess_entropies = np.sort(calibration.excess(predictions, min_entropies, lengths))
    assert len(texts) > 10_000 and calibration.usual_length == np.median(lengths)
    assert calibration.usual_entropy == {
        lang: np.median(min_entropies[predictions == lang]) for lang in LANGUAGES
    }
    assert (
        calibration.max_excess
        == excess_entropies[math.ceil((len(texts) + 1) * 0.99) - 1]
    )
    assert calibration.temperature == max(
        language_id._TEMPERATURES,
        key=lambda t: np.sum(
            targets * np.log(language_id._posterior(entropies, lengths, t) + 1e-300)
        ),
    )


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in corpus.read_rows(sample, "documents")
    }

    rows = by_id(queries.predict_languages(spark, str(sample)))

    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.96
    )
