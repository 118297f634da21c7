"""Make this package importable on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from salesprep.sources.files import create_binary_file
from salesprep.sources.scratch import new_run_folder

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = "salesprep-sources.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute the package to executors, once per application. Call this before using a UDF."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            path = f"{new_run_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            create_binary_file(spark, path, _zip_sources())
            sc.addPyFile(path)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
