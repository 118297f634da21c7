"""Run Spark SQL queries against the stored tables and save the results as tables."""

from pyspark.sql import DataFrame

from salesprep.functions.sql import register_marker_function
from salesprep.plans.reporting import DAILY_SUMMARY, read_daily_summary
from salesprep.plans.republishing import ADDED_SALES, public_sales
from salesprep.sources.store import Snapshot, TableStore
from salesprep.streaming.ingest import LATEST_SALES
from salesprep.streaming.monitors import DUPLICATE_ALERTS

# Tables computed on read, as name -> (required source table, reader function).
_DERIVED_TABLES = {
    LATEST_SALES.name: (LATEST_SALES.stored_as, LATEST_SALES.read),
    DUPLICATE_ALERTS.name: (DUPLICATE_ALERTS.stored_as, DUPLICATE_ALERTS.read),
    DAILY_SUMMARY.name: (DAILY_SUMMARY.stored_as, read_daily_summary),
    "public_sales": (ADDED_SALES, public_sales),
}


def run_query(store: TableStore, query: str) -> DataFrame:
    """Run a query against a snapshot of the store, with the marker function available as clean().

    The query is wrapped as a subquery, so DDL and DML statements fail to parse. Tables are exposed
    as CTEs scoped to this query, so no temporary views are left in the session.
    """
    register_marker_function(store.spark)
    tables = _load_referenced_tables(store.snapshot(), query)
    ctes = ", ".join(f"`{name}` AS (TABLE {{t{i}}})" for i, name in enumerate(tables))
    body = query.strip().rstrip(";")
    if not tables:
        return store.spark.sql(f"(\n{body}\n)")
    escaped = body.replace("{", "{{").replace("}", "}}")
    bindings = {f"t{i}": df for i, df in enumerate(tables.values())}
    return store.spark.sql(f"WITH {ctes} (\n{escaped}\n)", **bindings)


def save_query_result(
    store: TableStore,
    query: str,
    table: str,
    output: TableStore | None = None,
    replace: bool = False,
) -> int:
    """Save the query result as a table in ``output`` (default: ``store``) and return its row count.

    The result is materialized: later queries can read it by name, and changes to its sources do not
    affect it. An existing table is overwritten only if ``replace`` is set and the query completes.
    """
    with (output or store).update() as txn:
        if not replace and table.lower() in map(str.lower, txn):
            raise ValueError(
                f"there is a table {table} already; ask for it to be replaced"
            )
        row_count = txn.replace(table, run_query(store, query))
        txn.records[f"answer:{table}"] = {"question": query, "rows": row_count}
    return row_count


def _load_referenced_tables(snapshot: Snapshot, query: str) -> dict[str, DataFrame]:
    """Load only the tables named in the query text, since each read triggers a file listing."""
    query_lower = query.lower()
    tables = {
        name: snapshot.read(name) for name in snapshot if name.lower() in query_lower
    }
    for name, (source, reader) in _DERIVED_TABLES.items():
        if source in snapshot and name in query_lower:
            tables[name] = reader(snapshot)
    return tables
