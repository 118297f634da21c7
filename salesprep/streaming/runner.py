"""Read the till feed as a stream, and apply each micro-batch to a table store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesprep.errors import CheckpointMismatchError
from salesprep.schema import FEED_SCHEMA
from salesprep.sources.store import TableStore, Update

# Process all available data, then stop. For a long-running job use {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

ApplyBatch = Callable[[Update, DataFrame], object]


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a folder of Parquet files or from a single file.

    By default a batch includes all pending files. Some jobs read their history once per batch, so
    splitting a backlog into many batches would multiply that work.
    """
    # The file source accepts only folders and globs. Wrapping the name in braces makes it a glob.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: ApplyBatch,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``apply_batch`` in one store transaction per batch.

    The batch ID is committed with the batch's changes, which makes writes idempotent when Spark
    replays a batch after a restart. The checkpoint is stored under the store's root so that the
    two are kept or moved together. Without it Spark would reset its batch IDs, so a query that
    has lost its checkpoint fails with ``CheckpointMismatchError``.
    """
    record_key = f"stream:{name}"

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.update() as txn:
            last_commit = txn.records.get(
                record_key, {"stream_id": stream_id, "batch_id": -1}
            )
            if last_commit["stream_id"] != stream_id or batch_id - last_commit[
                "batch_id"
            ] not in (0, 1):
                raise CheckpointMismatchError(
                    f"{store.root} and the checkpoint of {name} disagree"
                )
            if batch_id > last_commit["batch_id"]:
                apply_batch(txn, batch_df)
                txn.records[record_key] = {"stream_id": stream_id, "batch_id": batch_id}
            else:
                # A stateful operator commits its state only when its output is consumed.
                batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
