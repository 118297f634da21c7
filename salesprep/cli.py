"""Clean, repair, publish and report on point-of-sale records."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, trim

from salesprep.operators.profile import profile_text
from salesprep.plans import extracts, ledger, maintenance, questions, reporting
from salesprep.plans.edits import edit_table, edits_from_json
from salesprep.plans.end_to_end import run_csv_to_dashboard
from salesprep.plans.republishing import republish_sales
from salesprep.queries.catalog import all_queries
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import FEED_SCHEMA, KEY, MENU_SCHEMA
from salesprep.session import build_session
from salesprep.sources.csv_tables import load_csv_as_text, write_csv
from salesprep.sources.store import TableStore
from salesprep.streaming import ingest, monitors
from salesprep.streaming.runner import AVAILABLE_NOW_TRIGGER, read_feed

_STREAMS = ("clean", "upsert", "replays", "revenue", "quality", "alerts")

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Under ``spark-submit`` the master and the settings are taken from there."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesprep", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], **positionals: str) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for positional, meaning in positionals.items():
            added.add_argument(positional, help=meaning)
        return added

    store = "folder of the stored tables"
    feed = "Parquet file or folder of till messages"
    exports = "folder of CSV exports; it may grow"
    ids = "text file with one transaction id per line"
    profile = command(_profile, csv="a headed CSV file, or a folder of them")
    dashboard = command(_dashboard, csv_folder=exports, store=store)
    publish = command(_publish, csv_folder=exports, store=store)
    command(_adopt, sales="Parquet file or folder of typed sales", store=store)
    merge = command(_merge, feed=feed, store=store)
    merge.add_argument(
        "--insert-only", action="store_true", help="never change an existing sale"
    )
    command(_void, ids=ids, store=store)
    close = command(
        _close, feed=feed, ids=ids, menu="Parquet file of the price list", store=store
    )
    edit = command(_edit)
    edit.add_argument(
        "edits", type=_json_file_type(edits_from_json), help="JSON file of edits"
    )
    edit.add_argument("store", help=store)
    edit.add_argument("--dry-run", action="store_true", help="only count the rows")
    export = command(_export, store=store, path="the folder that the dashboard reads")
    export.add_argument("--format", choices=extracts.FILE_FORMATS, default="parquet")
    upkeep = [command(job, store=store) for job in (_backup, _restore, _report)]
    for on_table in (edit, export, *upkeep):
        on_table.add_argument(
            "--table", default=ledger.LEDGER, help="default: %(default)s"
        )
    follow = command(_follow, feed=feed, store=store)
    follow.add_argument("job", choices=_STREAMS)
    follow.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    sql = command(_sql, store=store, statement="a query in Spark SQL")
    sql.add_argument(
        "--save-as", metavar="TABLE", help="keep the answer as a table of the store"
    )
    sql.add_argument("--replace", action="store_true", help="even if that table exists")
    command(_status, store=store)
    command(_list)
    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument("data_dir", help="folder that holds the input tables")

    for answers in (profile, sql, query):
        answers.add_argument("--output", help="new folder to write the whole result to")
        answers.add_argument(
            "--format", choices=extracts.FILE_FORMATS, default="parquet"
        )
    rules = _json_file_type(CleaningRules.from_json)
    for cleans in (dashboard, publish, merge, close, follow):
        cleans.add_argument(
            "--rules", type=rules, default=CAFE_RULES, help="JSON file of rules"
        )
    return parser


def _profile(arguments: Namespace) -> None:
    """Take a first look at any CSV: markers, padding, variety and length of every column."""

    def report(malformed: DataFrame) -> None:
        for reason, lines in malformed.groupBy("reason").count().collect():
            logger.warning("left out %d lines: %s", lines, reason)

    table = load_csv_as_text(build_session(arguments.master), arguments.csv, report)
    _write_or_show(profile_text(table, table.columns).orderBy("column_name"), arguments)


def _dashboard(arguments: Namespace) -> None:
    """Take a folder of CSV exports all the way to the dashboard's tables, resuming after a stop."""
    spark = build_session(arguments.master)
    figures = run_csv_to_dashboard(
        spark, arguments.csv_folder, arguments.store, arguments.rules
    )
    _show(figures.orderBy(desc("sale_month"), desc("revenue")))


def _publish(arguments: Namespace) -> None:
    """Load new CSV exports by their headers, and publish only the sales they add or contradict."""
    spark = build_session(arguments.master)
    counts = republish_sales(
        spark, arguments.csv_folder, arguments.store, arguments.rules
    )
    print(json.dumps(counts))


def _adopt(arguments: Namespace) -> None:
    """Start the store's ledger from existing sales. Their files are checked, but not copied."""
    ledger.bootstrap_ledger(_open_store(arguments), arguments.sales)


def _merge(arguments: Namespace) -> None:
    """Merge the new sales and the corrections of a feed into the ledger."""
    store = _open_store(arguments)
    job = ledger.insert_new_sales if arguments.insert_only else ledger.upsert_sales
    job(
        store,
        store.spark.read.schema(FEED_SCHEMA).parquet(arguments.feed),
        arguments.rules,
    )


def _void(arguments: Namespace) -> None:
    """Delete the listed sales from the ledger, keeping a copy of them."""
    store = _open_store(arguments)
    ledger.delete_sales(store, _read_ids(store, arguments.ids))


def _close(arguments: Namespace) -> None:
    """Merge the feed, delete the listed sales and fill from the menu, in one step."""
    store = _open_store(arguments)
    feed = store.spark.read.schema(FEED_SCHEMA).parquet(arguments.feed)
    menu = store.spark.read.schema(MENU_SCHEMA).parquet(arguments.menu)
    ledger.close_ledger(
        store, feed, _read_ids(store, arguments.ids), menu, arguments.rules
    )


def _edit(arguments: Namespace) -> None:
    """Apply conditional edits to a table, and print how many rows each changed."""
    store = _open_store(arguments)
    edits = arguments.edits
    changed = edit_table(store, arguments.table, edits, dry_run=arguments.dry_run)
    for number, (edit, rows) in enumerate(zip(edits, changed), 1):
        print(f"{number}. {rows} rows where {edit.where}")


def _export(arguments: Namespace) -> None:
    """Replace the extract at a fixed path with a table of sales, if that passes its checks."""
    sales = questions.run_query(_open_store(arguments), f"TABLE `{arguments.table}`")
    extracts.export_for_dashboard(sales, arguments.path, arguments.format)


def _backup(arguments: Namespace) -> None:
    """Copy a table before a risky edit."""
    maintenance.back_up(_open_store(arguments), arguments.table)


def _restore(arguments: Namespace) -> None:
    """Put a table back as it was at its last backup."""
    maintenance.restore(_open_store(arguments), arguments.table)


def _report(arguments: Namespace) -> None:
    """Refresh the pack of reports and the daily summary together from a table of sales."""
    reporting.refresh_reports(_open_store(arguments), arguments.table)


def _follow(arguments: Namespace) -> None:
    """Run a streaming job over the messages of a feed that it has not seen yet."""
    store = _open_store(arguments)
    feed = read_feed(store.spark, arguments.feed)
    rules = arguments.rules
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else AVAILABLE_NOW_TRIGGER
    )
    match arguments.job:
        case "clean":
            stream = ingest.clean_feed(feed, store, rules, trigger)
        case "upsert":
            stream = ingest.upsert_feed(feed, store, rules, trigger)
        case "replays":
            stream = ingest.drop_replays(feed, store, trigger)
        case "revenue":
            stream = monitors.track_daily_revenue(feed, store, rules, trigger)
        case "quality":
            stream = monitors.monitor_quality(feed, store, rules, trigger)
        case "alerts":
            stream = monitors.alert_on_duplicates(
                feed, store.read(ledger.LEDGER), store, trigger
            )
    stream.awaitTermination()


def _sql(arguments: Namespace) -> None:
    """Ask the stored tables a question in Spark SQL, with the marker rule at hand as clean()."""
    store = _open_store(arguments)
    question = arguments.statement
    if arguments.save_as:
        questions.save_query_result(
            store, question, arguments.save_as, replace=arguments.replace
        )
        question = f"TABLE `{arguments.save_as}`"
    _write_or_show(questions.run_query(store, question), arguments)


def _status(arguments: Namespace) -> None:
    """Print a store's tables, the records of its jobs, and the folders that no table needs."""
    state = _open_store(arguments).snapshot()
    tables = {
        name: {"rows": state.row_count(name), "folders": state.folders(name)}
        for name in state
    }
    status = {
        "tables": tables,
        "records": state.records,
        "unused": state.unused_folders(),
    }
    print(json.dumps(status, indent=2))


def _list(_arguments: Namespace) -> None:
    """List the queries and what each is for."""
    for topic, queries in groupby(
        all_queries().items(), key=lambda entry: entry[1].topic
    ):
        print(topic)
        for name, query in queries:
            print(f"  {name:<29}{query.purpose}")


def _query(arguments: Namespace) -> None:
    """Run one query, and show the first rows of its result or write all of them."""
    result = all_queries()[arguments.name].run(
        build_session(arguments.master), arguments.data_dir
    )
    _write_or_show(result, arguments)


def _json_file_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    def read(path: str) -> object:
        try:
            return parse(Path(path).read_text("utf-8"))
        except (OSError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from error

    return read


def _read_ids(store: TableStore, path: str) -> DataFrame:
    return (
        store.spark.read.text(path)
        .select(trim("value").alias(KEY))
        .filter(col(KEY) != "")
    )


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    """Write all of a result where that is asked for, and otherwise show its first rows."""
    if not arguments.output:
        _show(result)
    elif arguments.format == "csv":
        write_csv(result, arguments.output)
    else:
        result.write.parquet(arguments.output)


def _open_store(arguments: Namespace) -> TableStore:
    return TableStore(build_session(arguments.master), arguments.store)


def _show(result: DataFrame) -> None:
    result.show(50, truncate=40)
