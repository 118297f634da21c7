"""Versioned JSON manifests that describe the contents of a table store."""

import json

from pyspark.sql import SparkSession

from salesprep.errors import ConcurrentUpdateError
from salesprep.sources import files


class ManifestFolder:
    """A folder of manifests in which the highest version is the current one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the current manifest's version and content, or ``(0, {})`` if there is none."""
        latest_file = files.find_last_name(self._spark, self._folder, "*.json")
        if latest_file is None:
            return 0, {}
        text = files.read_text(self._spark, f"{self._folder}/{latest_file}")
        return int(latest_file.removesuffix(".json")), json.loads(text)

    def add(self, version: int, manifest: dict) -> None:
        """Write a manifest. Raise ``ConcurrentUpdateError`` if the version already exists."""
        path = f"{self._folder}/{version:010d}.json"
        try:
            files.create_text_file(self._spark, path, json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"another writer has already stored {path}"
            ) from error
