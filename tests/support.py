"""Helpers for building test data, comparing results and inspecting query plans."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import MonkeyPatch

from salesprep.session import BROADCAST_BYTES, HOT_KEY_ROWS
from salesprep.sources.tables import TABLE_SCHEMAS, table_path

# Force small inputs through the large-scale code paths: disable broadcast joins, lower the
# hot-key threshold, and prevent AQE from coalescing small partitions.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES.key: "0",
    HOT_KEY_ROWS.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_RAW_SALE_DEFAULTS = {
    "item": "Coffee",
    "quantity": "2",
    "price_per_unit": "2",
    "total_spent": "4",
    "payment_method": "Cash",
    "location": "In-store",
    "transaction_date": "9/8/2023",
}
_SALE_DEFAULTS = _RAW_SALE_DEFAULTS | {
    "quantity": 2,
    "price_per_unit": Decimal(2),
    "total_spent": Decimal(4),
    "transaction_date": date(2023, 9, 8),
}


def raw_sale(transaction_id: str | None, **fields: str | None) -> tuple:
    """Build a raw point-of-sale row for two coffees, with optional field overrides."""
    return (transaction_id, *(_RAW_SALE_DEFAULTS | fields).values())


def sale(transaction_id: str | None, **fields: object) -> tuple:
    """Build the typed equivalent of :func:`raw_sale`."""
    return (transaction_id, *(_SALE_DEFAULTS | fields).values())


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(source: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(
        rows(source) if isinstance(source, DataFrame) else map(tuple, source)
    )


def write_parquet(path: Path, data: Iterable[Sequence], schema: StructType) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def spark_dtypes(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the schema of a DuckDB relation as (column name, Spark type name) pairs."""
    type_map = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    types = (type_map.get(dtype, dtype.lower()) for dtype in map(str, relation.types))
    return list(zip(relation.columns, types))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in an adaptive plan, from the root to the scans."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(list(node.schema().fieldNames()))
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffles


def rows_scanned(df: DataFrame) -> int:
    """Return the scan's output row count. ``df`` must be collected, with one scan and no shuffle."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def rows_read_by(spark: SparkSession, job_group: str) -> int:
    """Return the total rows read from files by a job group, such as one streaming query run."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def record_size_estimates(monkeypatch: MonkeyPatch, module: ModuleType) -> list[int]:
    """Return a list that collects the size estimate of each state ``module`` materializes."""
    estimates = []
    original_materialize = module.materialize_with_totals

    def materialize_and_record(
        df: DataFrame, **aggregates: object
    ) -> tuple[DataFrame, dict]:
        materialized_df, totals = original_materialize(df, **aggregates)
        estimates.append(estimated_bytes(materialized_df))
        return materialized_df, totals

    monkeypatch.setattr(module, "materialize_with_totals", materialize_and_record)
    return estimates


class Stopped(Exception):
    """Raised to simulate a crash at a chosen point in a job."""


def stop(*_args: object, **_kwargs: object) -> None:
    raise Stopped
