"""Identify a text's language by picking the character model with the lowest cross-entropy.

Spark counts the n-grams of all training texts, and one Kneser-Ney model per language is estimated
from those counts. Out-of-fold scores of the training texts are used to calibrate the confidence
and the cross-entropy threshold above which a text is rejected as matching no known language.

Small models are broadcast. Larger ones stay in Spark and are joined with the n-grams of the
texts. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial, reduce
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    desc,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesprep.llm import arrays
from salesprep.llm.columns import text_digest, unique_column_name, with_struct_fields
from salesprep.llm.kneser_ney import CharacterModel, StoredModels, estimate_memory_bytes
from salesprep.llm.memory import iter_with_memory_release
from salesprep.llm.per_text import annotate, sanitize_utf8
from salesprep.operators.joins import Lookup
from salesprep.operators.numbering import number_rows
from salesprep.session import BROADCAST_BYTES
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize, materialize_with_totals

# The language code for "undetermined".
UNDETERMINED = "und"

_SPACE = ord(" ")
_TEMPERATURES = np.geomspace(0.05, 20, 60)

# A bundle of texts receives one value per n-gram and language. Bundles are sized to fit this limit.
_MAX_VALUES_PER_BUNDLE = 4 << 20

# Maps the cross-entropies and lengths of a batch of texts to one array or list per output column.
type _Conclude = Callable[[np.ndarray, np.ndarray], list]


@dataclass(frozen=True)
class Calibration:
    """Confidence and rejection parameters fitted on held-out texts."""

    temperature: float = 1.0
    usual_entropy: dict[str, float] = field(default_factory=dict)
    usual_length: float = 1.0
    max_excess: float = math.inf

    def excess(
        self, languages: Sequence, entropies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the bits above the language's median, scaled down for short, noisier texts."""
        medians = np.array(
            [self.usual_entropy.get(name, math.inf) for name in languages]
        )
        return (entropies - medians) / np.sqrt(
            1 + self.usual_length / lengths.clip(min=1)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """In-memory identifier with one character model per language, in code point order."""

    order: int
    models: dict[str, CharacterModel]
    calibration: Calibration = field(default_factory=Calibration)

    @property
    def languages(self) -> list[str]:
        return list(self.models)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's length."""
        ngrams, ngram_ids, lengths = _extract_ngrams(texts, self.order)
        total_bits = [
            arrays.segment_sums(model.bits(ngrams)[ngram_ids], lengths)
            for model in self.models.values()
        ]
        return np.column_stack(total_bits) / lengths.clip(min=1)[:, None], lengths

    def predict(self, texts: pa.Array) -> list:
        """Compute the columns that :func:`identify_languages` adds."""
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        return _predict_languages(
            self.languages, self.calibration, *self.cross_entropies(texts)
        )


@dataclass(frozen=True)
class StoredIdentifier:
    """Identifier whose models are too large to broadcast. Always has at least one language."""

    order: int
    models: StoredModels
    calibration: Calibration = field(default_factory=Calibration)

    @property
    def languages(self) -> list[str]:
        return self.models.languages


type Identifier = LanguageIdentifier | StoredIdentifier


def train_language_identifier(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    order: int = 4,
    folds: int = 3,
    false_rejection_rate: float = 0.01,
) -> Identifier:
    """Train an identifier on all rows with a language label and a text containing a letter.

    The models keep every n-gram and are collected only if they fit the broadcast limit.
    Calibration uses cross-validation: texts are split into ``folds``, and each is scored by models
    trained on the other folds, provided those cover its language. Duplicate rows count once in
    calibration, but every occurrence counts in training. If no row is usable, the returned
    identifier has no languages.
    """
    if folds < 2:
        raise ValueError(f"calibration needs at least 2 folds, not {folds}")
    distribute_library(docs.sparkSession)
    labelled_df = docs.select(
        sanitize_utf8(text_column).alias("text"),
        col(language_column).cast("string").alias("language"),
        pmod(xxhash64(text_column), lit(folds)).alias("fold"),
    ).dropna()

    counts, totals = materialize_with_totals(
        _count_ngrams(labelled_df, order, folds), bytes=estimate_memory_bytes(order)
    )
    if totals["bytes"] <= BROADCAST_BYTES.get(docs.sparkSession):
        estimate = partial(_estimate_in_memory, counts.toArrow(), order)
    else:
        estimate = partial(_estimate_in_spark, counts, order)
    holdouts = (
        (estimate(f"count_without_{fold}"), labelled_df.where(col("fold") == fold))
        for fold in range(folds)
    )
    calibration = _calibrate(holdouts, false_rejection_rate)
    return replace(estimate("count"), calibration=calibration)


def identify_languages(
    docs: DataFrame, identifier: Identifier, *, text_column: str = "text"
) -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1), ``cross_entropy`` and ``rejected`` columns.

    Texts are scored in full, regardless of length. ``language`` is the best match, with ties broken
    by code point order. ``rejected`` is true if even that match exceeds the calibrated threshold.
    Null texts and texts without letters are labelled ``und`` and rejected, with confidence 0 and a
    null cross-entropy, as are all texts if the identifier has no languages. The new columns replace
    any of the same name; other columns and duplicate rows are preserved.
    """
    schema = (
        "language string, confidence double, cross_entropy double, rejected boolean"
    )
    if isinstance(identifier, StoredIdentifier):
        postprocess = partial(
            _predict_languages, identifier.languages, identifier.calibration
        )
        return _annotate_by_join(docs, identifier, postprocess, schema, text_column)
    return annotate(docs, identifier, LanguageIdentifier.predict, schema, text_column)


def _predict_languages(
    names: list[str],
    calibration: Calibration,
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> list:
    languages = np.array(names)[entropies.argmin(1)]
    min_entropies = entropies.min(1)
    is_blank = lengths == 0
    confidence = _posterior(entropies, lengths, calibration.temperature).max(axis=1)
    return [
        np.where(is_blank, UNDETERMINED, languages),
        np.where(is_blank, 0.0, confidence),
        pa.array(min_entropies, mask=is_blank),
        is_blank
        | (
            calibration.excess(languages, min_entropies, lengths)
            > calibration.max_excess
        ),
    ]


def _annotate_by_join(
    docs: DataFrame,
    identifier: StoredIdentifier,
    postprocess: _Conclude,
    schema: str,
    text_column: str,
) -> DataFrame:
    """Score texts via a join and add the ``schema`` columns that ``postprocess`` derives.

    N-grams are looked up per bundle of texts, so a common n-gram is shuffled once per bundle rather
    than once per text.
    """
    distribute_library(docs.sparkSession)
    order = identifier.order
    language_count = len(identifier.languages)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))
    digest_column = unique_column_name(docs, "digest")
    result_column = unique_column_name(docs, "found")

    def extract_bundle_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            bundle_ids = batch["bundle"].to_numpy()
            for start, stop in pairwise([*arrays.run_starts(bundle_ids), len(batch)]):
                ngrams = _decode_ngrams(
                    _extract_ngrams(batch["text"][start:stop], order)[0]
                )
                yield pa.record_batch(
                    {"asker": np.full(len(ngrams), bundle_ids[start]), "ngram": ngrams}
                )

    def score_bundle(bundle: pa.Table, ngram_bits: pa.Table) -> pa.Table:
        ngrams, ngram_ids, lengths = _extract_ngrams(
            bundle["text"].combine_chunks(), order
        )
        indices = pc.index_in(
            _decode_ngrams(ngrams), ngram_bits["ngram"].combine_chunks()
        ).to_numpy()
        bits = (
            pc.list_flatten(ngram_bits["bits"])
            .to_numpy()
            .reshape(-1, language_count)[indices]
        )
        total_bits = [
            arrays.segment_sums(column[ngram_ids], lengths) for column in bits.T
        ]
        results = postprocess(
            np.column_stack(total_bits) / lengths.clip(min=1)[:, None], lengths
        )
        columns = [
            pa.array(values, field.type) for values, field in zip(results, fields)
        ]
        return pa.table(
            {
                digest_column: bundle["digest"],
                result_column: pa.StructArray.from_arrays(columns, fields=fields),
            }
        )

    bundled_df = _bundle_texts(
        docs,
        text_column,
        min(arrays.CHUNK_BYTES, _MAX_VALUES_PER_BUNDLE // language_count),
    )
    ngrams_df = materialize(
        bundled_df.mapInArrow(extract_bundle_ngrams, "asker long, ngram string")
    )
    ngram_bits_df = ngrams_df.join(
        identifier.models.bits(ngrams_df).hint("merge"), "ngram"
    )
    scored_df = (
        bundled_df.groupBy("bundle")
        .cogroup(ngram_bits_df.groupBy("asker"))
        .applyInArrow(
            score_bundle,
            StructType().add(digest_column, "binary").add(result_column, struct),
        )
    )
    joined_df = Lookup.measure(scored_df.dropDuplicates([digest_column])).join(
        docs, {digest_column: text_digest(text_column)}
    )
    return with_struct_fields(joined_df, col(result_column), struct.names).drop(
        result_column
    )


def _bundle_texts(docs: DataFrame, text_column: str, max_bytes: int) -> DataFrame:
    """Materialize each ``text`` with its ``digest`` and a ``bundle`` id shared by adjacent rows."""

    def assign_bundle_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in iter_with_memory_release(batches)
            for row_slice in arrays.chunk_slices(batch["text"], max_bytes)
        )
        for bundle_id, chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            yield chunk.append_column("bundle", pa.repeat(bundle_id, len(chunk)))

    texts_df = docs.select(
        text_digest(text_column).alias("digest"),
        sanitize_utf8(text_column).alias("text"),
    )
    return materialize(
        texts_df.mapInArrow(
            assign_bundle_ids, "digest binary, text string, bundle long"
        )
    )


def _count_ngrams(labelled_df: DataFrame, order: int, folds: int) -> DataFrame:
    """Count n-grams per language, both overall and with each fold held out."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch.drop_columns("text")).append_column(
                "row", [range(len(batch))]
            )
            groups = rows.group_by(["language", "fold"], use_threads=False)
            for group in groups.aggregate([("row", "list")]).to_pylist():
                texts = batch["text"].take(group.pop("row_list"))
                for row_slice in arrays.chunk_slices(texts):
                    ngrams, ngram_ids, _ = _extract_ngrams(texts[row_slice], order)
                    yield pa.record_batch(
                        {
                            name: pa.repeat(value, len(ngrams))
                            for name, value in group.items()
                        }
                        | {"ngram": _decode_ngrams(ngrams), "n": np.bincount(ngram_ids)}
                    )

    out_of_fold_counts = (
        F.sum(when(col("fold") == fold, 0).otherwise(col("n"))).alias(
            f"count_without_{fold}"
        )
        for fold in range(folds)
    )
    return (
        labelled_df.mapInArrow(
            count_partition, "language string, fold long, ngram string, n long"
        )
        .groupBy("language", "ngram")
        .agg(F.sum("n").alias("count"), *out_of_fold_counts)
    )


def _estimate_in_memory(counts: pa.Table, order: int, column: str) -> Identifier:
    observed = counts.filter(pc.field(column) > 0)
    models = {}
    for language in sorted(observed["language"].unique().to_pylist()):
        language_counts = observed.filter(pc.field("language") == language)
        code_points, _ = arrays.code_points(language_counts["ngram"].combine_chunks())
        models[language] = CharacterModel.estimate(
            code_points.reshape(-1, order), language_counts[column].to_numpy()
        )
    return LanguageIdentifier(order, models)


def _estimate_in_spark(counts: DataFrame, order: int, column: str) -> Identifier:
    observed_df = counts.select("language", "ngram", col(column).alias("count")).where(
        "count > 0"
    )
    if observed_df.isEmpty():
        return LanguageIdentifier(order, {})
    return StoredIdentifier(order, StoredModels.estimate(observed_df, order))


def _calibrate(
    holdouts: Iterable[tuple[Identifier, DataFrame]], false_rejection_rate: float
) -> Calibration:
    """Fit the temperature (maximum likelihood) and the rejection threshold (conformal quantile).

    Each holdout pairs an identifier with texts excluded from its training data. The scores stay in
    Spark, which computes their sums, exact medians and exact quantile.
    """
    all_scores_df = reduce(
        DataFrame.union, (_score_holdout(*holdout) for holdout in holdouts)
    )
    scores_df = materialize(
        all_scores_df.dropDuplicates(["digest", "language"])
        .where("length > 0")
        .drop("digest", "language")
    )
    group_sizes = dict(sorted(scores_df.groupBy("best").count().collect()))
    if not group_sizes:
        return Calibration()
    text_count = sum(group_sizes.values())
    medians = dict(
        zip(
            group_sizes,
            _group_medians(scores_df.select("best", "lowest"), group_sizes.values()),
        )
    )
    [median_length] = _group_medians(scores_df.select("length"), [text_count])
    calibration = Calibration(
        _fit_temperature(scores_df, text_count), medians, median_length
    )

    rank = math.ceil((text_count + 1) * (1 - false_rejection_rate))
    if not 1 <= rank <= text_count:
        return calibration
    median_entropy = create_map(*map(lit, chain(*medians.items())))[col("best")]
    excess = (col("lowest") - median_entropy) / sqrt(1 + median_length / col("length"))
    excess_by_rank = _values_at_ranks(scores_df.select(excess.alias("excess")), [rank])
    return replace(calibration, max_excess=excess_by_rank[rank])


def _score_holdout(identifier: Identifier, holdout_df: DataFrame) -> DataFrame:
    """Score held-out texts in supported languages. ``truth`` is the index of the true language."""
    names = identifier.languages
    schema = "entropies array<double>, length long, best string, lowest double"

    def postprocess(entropies: np.ndarray, lengths: np.ndarray) -> list:
        return [
            entropies.tolist(),
            lengths,
            np.array(names)[entropies.argmin(1)],
            entropies.min(1),
        ]

    def score_texts(identifier: LanguageIdentifier, texts: pa.Array) -> list:
        return postprocess(*identifier.cross_entropies(texts))

    label_index = array_position(lit(names).cast("array<string>"), col("language")) - 1
    holdout_df = holdout_df.where(col("language").isin(names)).select(
        "text",
        "language",
        text_digest("text").alias("digest"),
        label_index.alias("truth"),
    )
    if isinstance(identifier, StoredIdentifier):
        return _annotate_by_join(
            holdout_df, identifier, postprocess, schema, "text"
        ).drop("text")
    return annotate(holdout_df, identifier, score_texts, schema, "text").drop("text")


def _fit_temperature(scores_df: DataFrame, text_count: int) -> float:
    """Grid-search the temperature that maximizes the likelihood of the true languages."""

    def sum_log_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            # The number of languages can differ between folds.
            widths = pc.list_value_length(batch["entropies"])
            for width in widths.unique().to_pylist():
                rows = batch.filter(pc.equal(widths, width))
                entropies = rows["entropies"].flatten().to_numpy().reshape(-1, width)
                one_hot = rows["truth"].to_numpy()[:, None] == np.arange(width)
                # Soft targets keep the confidence below 1 even with no errors (Platt, 1999).
                targets = (one_hot * text_count + 1) / (text_count + width)
                for i, temperature in enumerate(_TEMPERATURES):
                    posterior = _posterior(
                        entropies, rows["length"].to_numpy(), temperature
                    )
                    sums[i] += np.sum(targets * np.log(posterior + 1e-300))
        yield pa.record_batch({"temperature": _TEMPERATURES, "likelihood": sums})

    likelihoods_df = (
        scores_df.select("entropies", "length", "truth")
        .mapInArrow(sum_log_likelihoods, "temperature double, likelihood double")
        .groupBy("temperature")
        .agg(F.sum("likelihood").alias("likelihood"))
    )
    return likelihoods_df.orderBy(desc("likelihood"), "temperature").first().temperature


def _group_medians(df: DataFrame, group_sizes: Iterable[int]) -> list[float]:
    """Return the median of the last column per group, given the group sizes in sort order."""
    bounds = pairwise(accumulate(group_sizes, initial=0))
    median_ranks = [
        ((start + end + 1) // 2, (start + end + 2) // 2) for start, end in bounds
    ]
    values = _values_at_ranks(df, list(chain(*median_ranks)))
    return [(values[low] + values[high]) / 2 for low, high in median_ranks]


def _values_at_ranks(df: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Return the last column's value at each 1-based rank, ordering by all columns."""
    selected_df = number_rows(df, df.columns, "place").where(col("place").isin(ranks))
    return dict(selected_df.select("place", df.columns[-1]).collect())


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return the posterior probability of each language for each text.

    Characters are strongly correlated, so evidence is scaled by the square root of the length.
    """
    return arrays.softmax(-entropies * np.sqrt(lengths)[:, None] / temperature)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the n-gram ending at each character, and text lengths.

    Texts are normalized to lowercase words, each followed by a space. A text without letters is
    treated as empty.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL")
    padded = pc.binary_join_element_wise(
        " " * order, pc.if_else(has_letter, texts, ""), " ", ""
    )
    code_points, sizes = arrays.code_points(padded)
    symbols = _normalization_table()[code_points]

    is_scored = symbols != _SPACE
    is_scored[1:] = is_scored[1:] | is_scored[:-1]
    keep_mask = is_scored.copy()
    keep_mask[arrays.segment_offsets(sizes)[:-1, None] + np.arange(order)] = True
    windows = sliding_window_view(symbols[keep_mask], order)
    scored_indices = np.flatnonzero(is_scored[keep_mask][order - 1 :])

    ngram_ids, unique_indices = arrays.factorize(
        arrays.hash_rows(windows)[scored_indices]
    )
    lengths = np.add.reduceat(
        is_scored, arrays.segment_offsets(sizes)[:-1], dtype=np.int64
    )
    return windows[scored_indices[unique_indices]], ngram_ids.astype(np.intp), lengths


def _decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Decode each row of code points into a string."""
    texts = pa.array(ngrams.view(f"U{ngrams.shape[1]}")[:, 0], pa.utf8())
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


@cache
def _normalization_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    characters = arrays.all_characters()
    is_word_char = pc.match_substring_regex(characters, r"[\pL\pM]")
    return arrays.code_points(pc.if_else(is_word_char, pc.utf8_lower(characters), " "))[
        0
    ]
