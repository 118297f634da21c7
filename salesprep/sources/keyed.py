"""Merge-on-read tables with one row per key, designed for frequent, small upserts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, struct

from salesprep.operators.duplicates import keep_first
from salesprep.operators.joins import delete_by_keys, build_key_lookup, select_by_keys
from salesprep.sources.store import Snapshot, Update


@dataclass(frozen=True)
class KeyedTable:
    """A table in which the current row for each key is the one with the highest ``version``.

    Rewriting a large table for every micro-batch would cost far more than the batch itself. A
    merge therefore only appends the batch to the backing table ``<name>_versions``. Superseded rows
    are filtered out by :meth:`read` and dropped permanently when their folders are compacted.
    """

    name: str
    keys: tuple[str, ...]
    version: tuple[str, ...]

    @property
    def stored_as(self) -> str:
        return f"{self.name}_versions"

    def newest_first(self) -> list[Column]:
        """Return sort expressions that order rows by descending version."""
        return [desc(name) for name in self.version]

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest version."""
        return keep_first(df, self.keys, self.newest_first())

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key.

        The oldest folder holds most of the rows and has no duplicate keys. Its rows are shuffled
        only if their key also appears in a later folder.
        """
        df = snapshot.read(self.stored_as)
        folders = snapshot.folders(self.stored_as)
        if len(folders) <= 1:
            return df
        reader = df.sparkSession.read.schema(df.schema)
        key = struct(*self.keys)
        base_df, delta_df = (
            reader.parquet(*paths).withColumn("_key", key)
            for paths in (folders[:1], folders[1:])
        )
        delta_keys = build_key_lookup(delta_df, "_key")
        merged_df = self.latest(
            select_by_keys(base_df, delta_keys, "_key").union(delta_df)
        )
        return delete_by_keys(base_df, delta_keys, "_key").union(merged_df).drop("_key")

    def merge(self, txn: Update, df: DataFrame) -> int:
        """Upsert rows that are unique by key. Rows older than the stored version have no effect."""
        row_count = txn.append(self.stored_as, df)
        self.compact(txn)
        return row_count

    def compact(self, txn: Update) -> None:
        """Drop superseded rows from the newest folders once the table exceeds the folder limit."""
        txn.compact(self.stored_as, self.latest)
