"""Corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2

from salesprep.llm import recipe
from salesprep.llm.bpe import Vocabulary, encode_texts
from salesprep.llm.columns import text_digest, text_of, word_count
from salesprep.llm.extraction import extract_main_text
from salesprep.llm.jaccard_join import ShingleIndex
from salesprep.llm.language_id import identify_languages, train_language_identifier
from salesprep.llm.mixing import mix_sources
from salesprep.llm.neighbours import nearest_neighbours
from salesprep.llm.quality import evaluate_quality
from salesprep.llm.sharding import pack_shards
from salesprep.llm.tables import is_held_out, read_corpus
from salesprep.llm.token_counts import LINE_PATTERN, count_section_tokens
from salesprep.llm.toxicity import score_toxicity
from salesprep.sources.scratch import materialize


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts."""
    text = text_of("text")
    sizes_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_digest(text).alias("digest"),
    )
    sharded_df = pack_shards(sizes_df, "digest", "size", ["doc_id"], shard_count=16)
    # grown_shard is null: size-balanced packing cannot predict a row's shard after one is added.
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and hash both the token IDs and the decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    return encode_texts(
        docs, Vocabulary.load(), ("n_tokens", "packed_ids", "decoded")
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the training split."""
    docs = read_corpus(spark, data_dir, "documents")
    identifier = train_language_identifier(docs.filter(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), identifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted source mix (up to three copies)."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = col("copies") * col("size")
    return mix_sources(sizes_df, recipe.source_weights(sizes_df)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th vector as a query."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, recipe.toxicity_model(spark, data_dir), name="score"
    )
    predicted = (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and evaluate the base checks and learned rules."""
    docs = read_corpus(spark, data_dir, "documents")
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(docs, recipe.quality_rules(spark, data_dir))
    return quality_df.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def count_tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per line."""
    docs = read_corpus(spark, data_dir, "documents")
    counts_df = count_section_tokens(
        docs, Vocabulary.load(), LINE_PATTERN, rule="largest"
    )
    return counts_df.select(
        "doc_id", "n_tokens", "crossing_tokens", "outside_tokens", "sections"
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.85 on four-word shingles)."""
    docs = read_corpus(spark, data_dir, "documents")
    return ShingleIndex.build(docs, shingle_words=4, threshold=0.85).components()
