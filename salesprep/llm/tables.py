"""Read corpus tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from salesprep.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, ignoring any columns that are not in its schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic one-third test split for classifiers."""
    return crc32(col(id_column).cast("string")) % 3 == 1
