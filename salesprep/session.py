"""SparkSession setup and tuning configuration for this library."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer config option that can be set with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that can be broadcast or otherwise sent to a single process.
BROADCAST_BYTES = Setting("spark.salesprep.broadcastBytes", 64 * 1024 * 1024)

# Minimum row count for a hot key. Smaller keys are not worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.salesprep.hotKeyRows", 100_000)

# Target number of rows held in memory per task when grouping an entire table by key.
TASK_ROWS = Setting("spark.salesprep.taskRows", 250_000)

_CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Long-running streams checkpoint in every batch. Let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Concurrent writers let a task write to multiple tables without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same stages, so share generated code across streams and cache it for longer.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library works with any session.

    ``settings`` take highest precedence, and ``spark-submit --conf`` overrides the SQL defaults.
    """
    overrides = dict(settings or {})
    conf = (
        SparkConf()
        .setAppName("salesprep")
        .setAll(list((_CONTEXT_SETTINGS | overrides).items()))
    )
    context_conf = SparkContext.getOrCreate(
        conf.setMaster(master) if master else conf
    ).getConf()
    defaults = {
        key: value
        for key, value in _SQL_DEFAULTS.items()
        if not context_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults | overrides).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    The overrides are visible to other threads using the session. Use this only for settings that
    Spark reads once, never for ones that must be consistent between planning and execution.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`session_settings`, but do not override values that the user has set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, defaults)
