"""Read the CSV files exported by tills, keeping all values as strings.

An *export* is a file whose first line is its header, even if blank. There are no multiline fields,
so Spark can split large files. An export may also consist of multiple parts, each with the header
and each in a directory named ``export=<digest>~<number>``. :func:`unpack_archive` writes this
layout, along with a hidden lookup table that maps each digest to its original file name.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from salesprep.schema import SALE_COLUMNS
from salesprep.session import session_defaults
from salesprep.sources.files import qualify_path, literally
from salesprep.sources.scratch import checkpoint

EMPTY_LINE = "empty line"
BAD_QUOTE = "unclosed or misplaced quote"
BAD_FIELD_COUNT = "wrong number of fields"

ARCHIVE_LINE_END = "\n"

_NAMES_FOLDER = "_export_names"
_PART_FILE_PATTERN = r"/export=([0-9a-f]{64})~-?\d+/[^/]*\z"

# An RFC 4180 field: either quoted with inner quotes doubled, or containing no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning each file's ``path``, its ``uri`` as in :func:`read_lines`,
    and its export's ``file_name`` and ``folder`` (relative to the input directory)."""
    with _limit_listing_parallelism(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
    listing = files.select(
        "path",
        col("_metadata.file_path").alias("uri"),
        regexp_replace("path", rf"{_PART_FILE_PATTERN}|/[^/]*\z", "").alias("parent"),
        regexp_extract("path", _PART_FILE_PATTERN, 1).alias("digest"),
    )
    file_name = substring_index("path", "/", -1)

    # Collects one row per unpacked archive, not per file.
    archives = listing.filter(col("digest") != "").select("parent").distinct().collect()
    if archives:
        lookup_paths = [
            literally(f"{parent}/{_NAMES_FOLDER}") for (parent,) in archives
        ]
        name_lookup = (
            spark.read.schema("digest string, unpacked string")
            .parquet(*lookup_paths)
            .distinct()
        )
        listing = listing.join(name_lookup, "digest", "left")
        file_name = coalesce("unpacked", file_name)
    relative_dir = substr("parent", lit(len(qualify_path(spark, folder)) + 2))
    return listing.select(
        relative_dir.alias("folder"), file_name.alias("file_name"), "path", "uri"
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read all lines in a single scan, returning the file ``uri``, ``is_header`` and ``line_text``.

    If ``line_end`` is omitted, any standard line separator is accepted.
    """

    # Spark does not expose line numbers, but a task reads its file splits sequentially. A row is
    # therefore a header if it is the first row of a split that starts at byte offset 0.
    @arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = np.zeros(1, np.int64)
        for batch in batches:
            split_ids = np.concatenate([previous_id, batch.to_numpy()])
            previous_id = split_ids[-1:]
            yield pa.array((split_ids[1:] != split_ids[:-1]) & (split_ids[1:] != 0))

    with _limit_listing_parallelism(spark):
        lines = spark.read.text(list(map(literally, paths)), lineSep=line_end)
    uri = col("_metadata.file_path")
    first_split_id = when(
        col("_metadata.file_block_start") == 0, xxhash64(uri)
    ).otherwise(0)
    # The UDF depends on preceding rows, so mark it nondeterministic to prevent filter pushdown.
    is_header = is_first_line.asNondeterministic()(first_split_id)
    return lines.select(uri, is_header, "value").toDF("uri", "is_header", "line_text")


def split_fields(
    lines: DataFrame, positions: Mapping[str, Column | int], field_count: Column | int
) -> DataFrame:
    """Parse ``line_text`` into named columns by zero-based position, and add a ``reason`` column.

    Lines that are empty, badly quoted or do not match ``field_count`` get a reason and null fields.
    """
    line = col("line_text")
    fields = col("_fields")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    parsed_fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )
    reason = (
        when(line == "", EMPTY_LINE)
        .when(fields.isNull(), BAD_QUOTE)
        .when(size(fields) != field_count, BAD_FIELD_COUNT)
    )
    columns = {
        name: when(isnull("reason"), get(fields, i)) for name, i in positions.items()
    }
    validated = lines.withColumn("_fields", parsed_fields).withColumn("reason", reason)
    return validated.withColumns(columns).drop("_fields")


def split_by_position(
    lines: DataFrame, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Apply :func:`split_fields`, expecting exactly ``columns`` in the given order."""
    return split_fields(
        lines, {name: i for i, name in enumerate(columns)}, len(columns)
    )


def read_exports(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read non-header lines, adding the sale columns by position and a rejection ``reason``."""
    return split_by_position(
        read_lines(spark, paths, line_end).filter(~col("is_header"))
    )


def unpack_archive(
    archive: DataFrame, folder: str, lines_per_part: int = 250_000
) -> None:
    """Write ``file_name``, ``line_no`` and ``line_text`` rows as exports in a new directory.

    Lines are LF-terminated. Large files are split into parts to spread the write across tasks.
    Each part starts with line 1 of the file, or with an empty line if line 1 is missing.
    """
    line_no = col("line_no")
    lines = archive.withColumn("part", floor((line_no - 1) / lines_per_part))
    files = checkpoint(
        lines.groupBy("file_name").agg(
            collect_set("part").alias("parts"),
            F.max(when(line_no == 1, col("line_text")).otherwise("")).alias(
                "line_text"
            ),
        )
    )
    headers = files.select(
        "file_name",
        lit(1).alias("line_no"),
        "line_text",
        explode("parts").alias("part"),
    )
    digest = sha2("file_name", 256)
    (
        lines.filter(line_no != 1)
        .select(*headers.columns)
        .union(headers)
        .repartition("file_name", "part")
        .withColumn("export", concat_ws("~", digest, "part"))
        .sortWithinPartitions("export", line_no != 1, line_no)
        .select("export", "line_text")
        .write.partitionBy("export")
        .text(folder, lineSep=ARCHIVE_LINE_END)
    )
    name_lookup = files.select(
        digest.alias("digest"), col("file_name").alias("unpacked")
    )
    name_lookup.write.parquet(f"{folder}/{_NAMES_FOLDER}")


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    # By default Spark launches one listing task per path, which costs more than reading a small file.
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_defaults(
        spark, {conf_key: str(spark.sparkContext.defaultParallelism)}
    )
