"""Column expressions and DataFrame transformations shared by operators. None uses Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def split_words(column: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(text_of(column), lit(WORD_PATTERN), 0)


def word_count(column: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(split_words(column)).cast("long")


def text_digest(column: Column | str) -> Column:
    """Return a 16-byte hash to shuffle instead of the full text. Null is treated as empty."""
    return unhex(substring(sha2(text_of(column), 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is reused or used in a loop.

    An intermediate column is not enough: Spark inlines its expression into filters and lambdas.
    """
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    fields = {name: col(temp_column)[name] for name in names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``text`` and a boolean ``label``.

    Labels are 0 or 1; null labels and labels with no matching document are ignored. Rows are
    deduplicated so that a frequently repeated text cannot dominate a model.
    """
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), (col(label_column) == 1).alias("label")
        )
        .dropna()
        .orderBy(xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
