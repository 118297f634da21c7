"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    left,
    lit,
    log2,
    map_from_entries,
    right,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from salesprep.llm.arrays import hash_rows
from salesprep.sources.scratch import materialize

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 1 << 17

# Memory used per collected count and per model entry (a hash and its value).
_COUNT_BYTES, _ENTRY_BYTES = 32, 16


class _NgramTable(NamedTuple):
    """An n-gram lookup table, stored as sorted 64-bit hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """An in-memory character n-gram model with tables for each order, starting from unigrams.

    ``kept`` holds discounted n-gram probabilities and ``passed_on`` holds context backoff weights.
    """

    kept: tuple[_NgramTable, ...]
    passed_on: tuple[_NgramTable, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model to distinct n-grams (one row of code points each) and their counts."""
        probs, backoffs = [], []
        while ngrams.shape[1]:
            hashes = hash_rows(ngrams)
            contexts, inverse = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            discount = _estimate_discount(counts)
            totals = np.bincount(inverse, counts)
            order = np.argsort(hashes)
            probs.append(
                _NgramTable(
                    hashes[order], ((counts - discount) / totals[inverse])[order]
                )
            )
            backoffs.append(
                _NgramTable(contexts, discount * np.bincount(inverse) / totals)
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffixes = ngrams[:, 1:]
            _, first, counts = np.unique(
                hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[first]
        return cls(tuple(reversed(probs)), tuple(reversed(backoffs)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal (-log2 P) of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (probs, backoffs) in enumerate(zip(self.kept, self.passed_on), 1):
            window = ngrams[:, -order:]
            probability *= backoffs.get(hash_rows(window[:, :-1]), 1.0)
            probability += probs.get(hash_rows(window), 0.0)
        return -np.log2(probability)


@dataclass(frozen=True)
class StoredModels:
    """One :class:`CharacterModel` per language, stored as Spark tables that are never collected.

    Each row holds an n-gram or a context and its value for every language in which it occurs.
    """

    languages: list[str]
    kept: tuple[DataFrame, ...]
    passed_on: tuple[DataFrame, ...]

    @classmethod
    def estimate(cls, counts: DataFrame, order: int) -> "StoredModels":
        """Fit the models to distinct (``language``, ``ngram``) rows and their ``count``."""
        count = col("count")
        discount = col("discount")
        total = col("seen")
        probs, backoffs = [], []
        for length in range(order, 0, -1):
            if length < order:
                suffixes = counts.select(
                    "language", _ngram_suffix(length).alias("ngram")
                )
                counts = materialize(suffixes.groupBy("language", "ngram").count())
            discounts = counts.groupBy("language").agg(
                _leave_one_out_discount(
                    count_if(count == 1), count_if(count == 2)
                ).alias("discount")
            )
            with_context = counts.withColumn("context", _ngram_context(length))
            contexts = materialize(
                with_context.groupBy("language", "context")
                .agg(F.sum(count).alias("seen"), F.count("*").alias("followers"))
                .join(broadcast(discounts), "language")
            )
            ngrams = with_context.join(contexts, ["language", "context"])
            probs.append(
                _store_by_key("ngram", ngrams, kept=(count - discount) / total)
            )
            backoffs.append(
                _store_by_key(
                    "context", contexts, passed_on=discount * col("followers") / total
                )
            )
        languages = sorted(
            row.language for row in counts.select("language").distinct().collect()
        )
        return cls(languages, tuple(reversed(probs)), tuple(reversed(backoffs)))

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``ngram`` with ``bits``, its surprisal (-log2 P) per language.

        Each order is computed on the distinct suffixes of that length, which limits skew: the
        number of rows per join key is bounded by the alphabet size.
        """
        queries = materialize(ngrams.select("ngram").distinct())
        languages = lit(self.languages).cast("array<string>")
        uniform = array_repeat(lit(1 / ALPHABET_SIZE), len(self.languages))
        scored = queries.sparkSession.range(1).select(
            lit("").alias("ngram"), uniform.alias("p")
        )

        def interpolate(language: Column, lower_prob: Column) -> Column:
            backoff = coalesce(try_element_at("passed_on", language), lit(1.0))
            return lower_prob * backoff + coalesce(
                try_element_at("kept", language), lit(0.0)
            )

        for length, (probs, backoffs) in enumerate(zip(self.kept, self.passed_on), 1):
            scored = (
                queries.select(_ngram_suffix(length).alias("ngram"))
                .distinct()
                .withColumns(
                    {
                        "context": _ngram_context(length),
                        "suffix": _ngram_suffix(length - 1),
                    }
                )
                .join(probs, "ngram", "left")
                .join(backoffs, "context", "left")
                .join(scored.toDF("suffix", "shorter").hint("merge"), "suffix")
                .select("ngram", zip_with(languages, "shorter", interpolate).alias("p"))
            )
        return scored.select("ngram", transform("p", lambda p: -log2(p)).alias("bits"))


def estimate_memory_bytes(order: int) -> Column:
    """Build an aggregate over ``language`` and ``ngram`` that estimates count and model memory."""
    entries = sum(
        approx_count_distinct(xxhash64("language", key(length)))
        for length in range(1, order + 1)
        for key in (_ngram_suffix, _ngram_context)
    )
    return F.count("*") * _COUNT_BYTES + entries * _ENTRY_BYTES


def _ngram_suffix(length: int) -> Column:
    return right("ngram", lit(length))


def _ngram_context(length: int) -> Column:
    return left(_ngram_suffix(length), lit(length - 1))


def _store_by_key(key: str, df: DataFrame, **values: Column) -> DataFrame:
    """Materialize one row per key, with a map from language to value."""
    maps = (
        map_from_entries(collect_list(struct("language", value))).alias(name)
        for name, value in values.items()
    )
    # Hint a sort-merge join: these maps are far larger in memory than Spark's file-size estimate.
    return materialize(df.groupBy(key).agg(*maps)).hint("merge")


def _estimate_discount(counts: np.ndarray) -> float:
    return _leave_one_out_discount(
        np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    )


def _leave_one_out_discount[Number: (float, Column)](n1: Number, n2: Number) -> Number:
    """Return the leave-one-out estimate n1 / (n1 + 2 n2), smoothed to stay strictly in (0, 1)."""
    return (n1 + 3) / (n1 + 2 * n2 + 4)
