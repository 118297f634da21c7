"""Read and write tables as RFC 4180 CSV files with headers, for exchange with other tools."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from salesprep.errors import DataQualityError
from salesprep.operators.filters import filter_computed
from salesprep.operators.headers import header_names, normalize_headers
from salesprep.sources.csv_exports import EMPTY_LINE, read_lines, split_by_position
from salesprep.sources.scratch import materialize

_CSV_OPTIONS = {"header": True, "escape": '"'}


def refuse_malformed(lines: DataFrame) -> None:
    """Raise :class:`DataQualityError` if there are any malformed lines."""
    if line := lines.first():
        raise DataQualityError(f"{line.reason} in {line.uri}: {line.line_text[:200]!r}")


def load_csv_as_text(
    spark: SparkSession,
    path: str,
    on_malformed: Callable[[DataFrame], object] = refuse_malformed,
) -> DataFrame:
    """Read a CSV file or directory as strings, with normalized headers and '' for empty fields.

    Lines with invalid quoting or a different field count from the header are excluded and passed
    to ``on_malformed`` as ``uri``, ``reason`` and ``line_text``; the default handler raises an
    error. Mismatched headers across files also raise an error. Empty lines are skipped.
    """
    lines = materialize(read_lines(spark, [path]))
    headers = (
        lines.filter("is_header")
        .select(header_names(col("line_text")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise DataQualityError(
            f"{path} needs one header, but has {[row[0] for row in headers]}"
        )
    column_names = headers[0][0]

    fields = [f"field_{i}" for i in range(len(column_names))]
    parsed = split_by_position(lines.filter(~col("is_header")), fields)
    malformed = filter_computed(parsed, col("reason") != EMPTY_LINE)
    on_malformed(malformed.select("uri", "reason", "line_text"))
    return normalize_headers(
        filter_computed(parsed, isnull("reason")).select(fields).toDF(*column_names)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory, encoding nulls as empty fields and quoting empty strings."""
    df.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output losslessly, failing on a header or type mismatch."""
    # Empty fields are null regardless of nullValue. Its default ('') would also null empty strings.
    reader = spark.read.options(
        multiLine=True, nullValue="\0", mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(folder, schema, enforceSchema=False)
