"""Spark SQL function that replaces missing-value markers with null."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from salesprep.rules import MISSING_VALUE_MARKERS


def register_marker_function(
    spark: SparkSession,
    name: str = "clean",
    markers: Iterable[str] = MISSING_VALUE_MARKERS,
) -> None:
    """Register a temporary function ``name(text)`` that replaces markers with null, ignoring case.

    Spark inlines SQL UDFs into the calling query, so there is no per-row Python overhead.
    """
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    marker_literals = ", ".join(_string_literal(marker.lower()) for marker in markers)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
        f"RETURN if(array_contains(array({marker_literals}), lower(text)), NULL, text)"
    )


def _string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
