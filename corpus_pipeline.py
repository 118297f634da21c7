"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
filters are trained on the labelled documents in ``sf_dir``. All stages except the last preserve
their input columns, regardless of name. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from salesprep.llm import recipe
from salesprep.llm.bpe import Vocabulary, encode_texts
from salesprep.llm.columns import word_count
from salesprep.llm.jaccard_join import drop_near_duplicates
from salesprep.llm.mixing import mix_sources, replicate_rows
from salesprep.llm.quality import drop_low_quality
from salesprep.llm.tables import read_corpus
from salesprep.llm.toxicity import drop_toxic
from salesprep.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including null and empty texts."""
    return drop_low_quality(docs, recipe.quality_rules(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(
        docs, recipe.toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no
    words are all kept. Rows are also deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting zero to three copies of each document.

    Copies keep the original id. A null source is its own group, and null text counts as zero words.
    """
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        struct("*").alias("document"),
    )
    return replicate_rows(mix_sources(sized_docs, recipe.source_weights(docs))).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes back to its text. Null text has no tokens."""
    encoded = encode_texts(
        docs, Vocabulary.load(), ("n_tokens", "token_ids", "decoded")
    )
    round_trip_ok = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trip_ok.alias("round_trip")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
