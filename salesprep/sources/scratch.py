"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses a result.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from salesprep.metrics import observe_metrics


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="salesprep-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path for a job run under the checkpoint folder."""
    return (
        f"{get_checkpoint_folder(spark).rstrip('/')}/salesprep/{job}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return checkpoint(observed_df), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    A checkpoint retains the size estimate of its original plan, so an iterative self-join squares
    that estimate on every iteration. Parquet files report their actual size. They are also smaller
    and support column pruning. Row order and partitioning are not preserved.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return materialize(observed_df), observation.get
