"""Normalize CSV headers to standard column names.

Names are lowercased, each run of characters other than ASCII letters and digits becomes one
underscore, and leading and trailing underscores are stripped. This also removes quotes and a
byte-order mark (BOM), including one incorrectly decoded as three Latin-1 characters.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    equal_null,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

_SEPARATORS = "[^a-z0-9]+"

# Matches a comma and captures everything up to the next comma outside double quotes.
_HEADER_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'


def normalize_headers(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize column names, then apply aliases such as ``{"qty": "quantity"}``.

    Empty or duplicate names are suffixed with the column's position.
    """
    names: list[str] = []
    for position, header in enumerate(df.columns, 1):
        name = re.sub(_SEPARATORS, "_", header.lower()).strip("_")
        name = (aliases or {}).get(name, name)
        while not name or name in names:
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return df.toDF(*names)


def header_names(line: Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Parse a header line into normalized or aliased names, which may be empty or duplicated."""

    def normalize_field(field: Column) -> Column:
        name = btrim(regexp_replace(lower(field), _SEPARATORS, "_"), lit("_"))
        return coalesce(
            *(when(name == old, new) for old, new in (aliases or {}).items()), name
        )

    fields = regexp_extract_all(concat(lit(","), line), lit(_HEADER_FIELD))
    return transform(fields, normalize_field)


def check_headers(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return a row per ``line_text`` field with its normalized name and a position check."""
    fields = posexplode(header_names(col("line_text"))).alias("index", "column_name")
    return headers.select("file_name", fields).select(
        "file_name",
        (col("index") + 1).alias("field_no"),
        "column_name",
        equal_null("column_name", get(lit(list(expected)), "index")).alias(
            "as_expected"
        ),
    )
