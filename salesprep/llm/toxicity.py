"""Score toxicity with a bag of subword embeddings and a softmax (Joulin et al., 2016).

A text is represented as a weighted average of its words' character n-gram embeddings, so a
misspelling unseen in training still shares most embeddings with the original word. The embeddings
and the softmax layer are trained jointly in NumPy.

Toxic words make up only 1-2% of a text, so a plain average would dilute their signal. Only
subwords that are significantly more frequent in toxic texts get their own embedding and weight;
all others share one out-of-vocabulary (OOV) embedding. Spark counts the subwords and converts the
texts to bags of subwords.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, when, xxhash64

from salesprep.llm import arrays
from salesprep.llm.columns import sample_labelled_docs, unique_column_name
from salesprep.llm.near_copies import (
    SKETCH_SIZE,
    compute_duplicate_weights,
    compute_minhash_sketches,
)
from salesprep.llm.per_text import annotate, sanitize_utf8
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize

# Minimum and maximum character n-gram length, including the word boundary markers "<" and ">".
_SHORTEST, _LONGEST = 3, 7

# Maximum and minimum subword weight, relative to an OOV weight of 1. Subwords that do not exceed
# the minimum are treated as OOV.
_FULL_WEIGHT, _LEAST_WEIGHT = 1000, 10

# The log-likelihood ratio that some of the many non-toxic subwords reach by chance.
_EVIDENCE_THRESHOLD = 8.0

# Number of OOV subwords added to every bag, so that a single n-gram cannot dominate a short text.
_PADDING = 1500

_EPOCHS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class _SubwordBags:
    """Sparse matrix of embedding row indices and their normalized weights, ordered by text."""

    rows: np.ndarray
    shares: np.ndarray
    lengths: np.ndarray

    def average(self, table: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(
            table[self.rows] * self.shares[:, None], self.lengths
        )

    def spread(self, text_grads: np.ndarray, vocab_size: int) -> np.ndarray:
        """Backpropagate per-text gradients to the table (the transpose of :meth:`average`)."""
        weights = (
            np.repeat(column, self.lengths) * self.shares for column in text_grads.T
        )
        return np.column_stack([np.bincount(self.rows, w, vocab_size) for w in weights])


@dataclass(frozen=True)
class SubwordVocabulary:
    """Hashes of the subwords that have their own embedding, and their pooling weights.

    Their embeddings start at row 1 of the embedding table. Row 0 is shared by all OOV subwords.
    """

    hashes: pa.Array
    weights: np.ndarray

    def bags(self, texts: pa.Array) -> _SubwordBags:
        words, token_text_ids, token_word_ids = _tokenize(texts)
        oov_counts = np.zeros(len(words))
        matched_words = []
        matched_rows = []
        for word_ids, hashes in _hash_ngrams(words):
            rows = pc.index_in(hashes, self.hashes).fill_null(-1).to_numpy() + 1
            oov_counts += np.bincount(word_ids[rows == 0], minlength=len(words))
            matched_words.append(word_ids[rows > 0])
            matched_rows.append(rows[rows > 0])
        text_ids, row_ids = _join_word_values(
            token_text_ids,
            token_word_ids,
            np.concatenate(matched_words),
            np.concatenate(matched_rows),
        )

        vocab_size = len(self.hashes) + 1
        all_ids = np.arange(len(texts))
        flat_ids = np.concatenate(
            [all_ids * vocab_size, text_ids.astype(np.int64) * vocab_size + row_ids]
        )
        flat_ids, counts = np.unique(flat_ids, return_counts=True)
        text_ids, row_ids = np.divmod(flat_ids, vocab_size)
        weights = counts * np.append(1.0, self.weights)[row_ids]
        weights[row_ids == 0] = (
            np.bincount(token_text_ids, oov_counts[token_word_ids], len(texts))
            + _PADDING
        )
        return _SubwordBags(
            row_ids,
            weights / np.bincount(text_ids, weights)[text_ids],
            np.bincount(text_ids),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A subword embedding table and a softmax layer over the pooled embeddings."""

    subwords: SubwordVocabulary
    embeddings: np.ndarray
    softmax_weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the toxic class for each text."""
        # Both layers are linear, so projecting before averaging gives the same logits.
        logits = self.subwords.bags(texts).average(
            self.embeddings @ self.softmax_weights
        )
        return arrays.softmax(logits)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 12_000,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_rows`` documents labelled 0 or 1.

    MinHash sketches and subword bags are collected to the driver, but the texts are not. Every
    predictive subword gets its own embedding. Null labels are ignored and null texts are treated
    as empty. Exact and near duplicates with the same label have a combined weight of one. If only
    one class is present, all scores are biased toward it; with no examples, every score is 0.5.
    """
    distribute_library(docs.sparkSession)
    sample = sample_labelled_docs(
        docs,
        labels,
        label_column,
        max_rows,
        id_column=id_column,
        text_column=text_column,
    )
    sample = materialize(
        sample.withColumns(
            {"key": xxhash64("text", "label"), "text": sanitize_utf8("text")}
        )
    )
    keys, is_toxic, weights = _compute_example_weights(sample)
    vocab = _select_predictive_subwords(
        sample, keys, weights, (weights @ is_toxic + 1) / (weights.sum() + 2)
    )

    def build_bag_columns(vocab: SubwordVocabulary, texts: pa.Array) -> list[pa.Array]:
        bags = vocab.bags(texts)
        offsets = arrays.segment_offsets(bags.lengths)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (bags.rows, bags.shares)
        ]

    bags_df = annotate(
        sample,
        vocab,
        build_bag_columns,
        "rows array<long>, shares array<double>",
        "text",
    )
    table = bags_df.select("key", "rows", "shares").toArrow().sort_by("key")
    bags = _SubwordBags(
        *(pc.list_flatten(table[name]).to_numpy() for name in ("rows", "shares")),
        pc.list_value_length(table["rows"]).to_numpy(),
    )
    return ToxicityModel(
        vocab, *_fit(bags, is_toxic, weights, len(vocab.hashes) + 1, dimensions, seed)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    name: str = "toxicity",
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that the whole text is toxic.

    Null and empty texts get the same score as any text with no predictive subwords. An existing
    column with the same name is replaced. Other columns and duplicate rows are preserved, and
    empty input produces empty output.
    """
    return annotate(
        docs,
        model,
        lambda model, texts: [model.scores(texts)],
        f"`{name}` double",
        text_column,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below the threshold. The schema is unchanged."""
    score_column = unique_column_name(docs, "toxicity")
    scored = score_toxicity(docs, model, text_column=text_column, name=score_column)
    return scored.filter(col(score_column) < threshold).drop(score_column)


def _compute_example_weights(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted example keys, their labels, and weights that discount duplicates."""

    def compute_sketches(_: None, texts: pa.Array) -> list[list]:
        return [list(compute_minhash_sketches(texts))]

    sketches_df = annotate(sample, None, compute_sketches, "sketch array<long>", "text")
    table = sketches_df.drop("text").toArrow().sort_by("key")
    sketches = pc.list_flatten(table["sketch"]).to_numpy().reshape(-1, SKETCH_SIZE)
    is_toxic = table["label"].to_numpy()
    return (
        table["key"].to_numpy(),
        is_toxic,
        compute_duplicate_weights(sketches, is_toxic),
    )


def _select_predictive_subwords(
    sample: DataFrame, keys: np.ndarray, example_weights: np.ndarray, base_rate: float
) -> SubwordVocabulary:
    """Build a vocabulary of all subwords whose presence predicts toxicity."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["text"]):
                is_toxic = np.asarray(batch["label"][chunk])
                text_weights = example_weights[
                    np.searchsorted(keys, batch["key"][chunk])
                ]
                words, token_text_ids, token_word_ids = _tokenize(batch["text"][chunk])
                for word_ids, hashes in _hash_ngrams(words):
                    ngram_ids, unique_idx = arrays.factorize(hashes)
                    text_ids, ngram_ids = _join_word_values(
                        token_text_ids, token_word_ids, word_ids, ngram_ids
                    )
                    pairs = arrays.sorted_distinct(
                        ngram_ids.astype(np.int64) * len(is_toxic) + text_ids
                    )
                    ngram_ids, text_ids = np.divmod(pairs, len(is_toxic))
                    bins = 2 * ngram_ids + is_toxic[text_ids]
                    counts = np.bincount(
                        bins, text_weights[text_ids], 2 * len(unique_idx)
                    ).astype(float)
                    columns = [hashes[unique_idx], counts[0::2], counts[1::2]]
                    yield pa.record_batch(columns, ["hash", "clean", "toxic"])

    # Round away floating-point differences caused by summation order.
    counts = (
        sample.mapInArrow(
            count_doc_frequencies, "hash long, clean double, toxic double"
        )
        .groupBy("hash")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("clean", "toxic")))
    )
    weight = _weight(col("toxic"), col("clean"), float(base_rate))
    predictive = counts.select("hash", weight.alias("weight")).filter(
        col("weight") > _LEAST_WEIGHT
    )
    table = predictive.toArrow().sort_by("hash")
    return SubwordVocabulary(table["hash"].combine_chunks(), table["weight"].to_numpy())


def _weight(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Compute a subword's weight from its toxic and clean document frequencies.

    The weight grows with the lift over the base toxicity rate, and decays to zero when the lift
    is not significant under a likelihood-ratio test.
    """
    total = toxic_count + clean_count
    lift = greatest(
        (toxic_count - total * base_rate) / (total + 1) / (1 - base_rate), lit(0.0)
    )
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (total * rate))).otherwise(0.0)
        for observed, rate in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    )
    return (
        _FULL_WEIGHT * lift**2 / (1 + exp(_EVIDENCE_THRESHOLD - log_likelihood_ratio))
    )


def _fit(
    bags: _SubwordBags,
    is_toxic: np.ndarray,
    example_weights: np.ndarray,
    vocab_size: int,
    dimensions: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Jointly train the embeddings and the softmax layer with Adam on cross-entropy loss."""
    embeddings = np.zeros((vocab_size, dimensions))
    softmax_weights = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (dimensions, 2)
    )
    targets = np.column_stack([~is_toxic, is_toxic])
    moments = [np.zeros((2, *params.shape)) for params in (embeddings, softmax_weights)]
    for epoch in range(1, _EPOCHS + 1):
        errors = arrays.softmax(bags.average(embeddings @ softmax_weights)) - targets
        row_grads = bags.spread(errors * example_weights[:, None], vocab_size)
        grads = row_grads @ softmax_weights.T, embeddings.T @ row_grads
        lr = (
            _LEARNING_RATE
            * (1 - epoch / _EPOCHS)
            * np.sqrt(1 - 0.99**epoch)
            / (1 - 0.9**epoch)
        )
        for params, grad, (mean, mean_square) in zip(
            (embeddings, softmax_weights), grads, moments
        ):
            grad += _WEIGHT_DECAY * params
            mean += 0.1 * (grad - mean)
            mean_square += 0.01 * (grad**2 - mean_square)
            params -= lr * mean / (np.sqrt(mean_square) + 1e-8)
    return embeddings, softmax_weights


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, and the text index and word index of every token.

    Words are lowercased and stripped of leading and trailing punctuation.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = pc.ascii_trim(tokens.flatten(), string.punctuation).dictionary_encode()
    token_text_ids = arrays.segment_ids(pc.list_value_length(tokens).to_numpy())
    return encoded.dictionary, token_text_ids, encoded.indices.to_numpy()


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hashes of all character n-grams, one n-gram length at a time."""
    code_points, lengths = arrays.code_points(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    word_ids = arrays.segment_ids(lengths)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, _LONGEST + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * arrays.HASH_MULTIPLIER
        if length >= _SHORTEST:
            is_within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[length - 1 :][is_within_word], hashes[is_within_word].view(
                np.int64
            )


def _join_word_values(
    token_text_ids: np.ndarray,
    token_word_ids: np.ndarray,
    word_ids: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join tokens to per-word values on the word index, returning text indices and values."""
    values_per_word = np.bincount(
        word_ids, minlength=token_word_ids.max(initial=-1) + 1
    )
    counts = values_per_word[token_word_ids]
    indices = arrays.concat_ranges(
        arrays.segment_offsets(values_per_word)[token_word_ids], counts
    )
    return (
        np.repeat(token_text_ids, counts),
        values[np.argsort(word_ids, kind="stable")][indices],
    )
