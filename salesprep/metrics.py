"""Collect aggregate metrics during a write, without an extra pass over the data."""

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to a DataFrame; read them from ``observation.get`` after the write.

    Call this immediately before the write. Spark counts the final stage of a job exactly once, but
    rows upstream of a shuffle are double-counted when a lost executor's tasks are recomputed.
    """
    observation = Observation()
    aliased = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *aliased), observation


def has_observed_metrics(observation: Observation) -> bool:
    """Return whether a finished job collected the metrics (false if its plan skipped the rows)."""
    # Observation.get raises in that case, and PySpark has no public API to check beforehand.
    return observation._jo.getRow().length() > 0
