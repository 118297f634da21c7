"""Track the latest version of each key in the state store and emit a changelog."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    lpad,
    pmod,
    stack,
    struct,
    substr,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState

_HEX_DIGITS = 16

# Spark calls Python once per state row, and one call costs as much as processing hundreds of keys.
# This value determines each key's bucket, so changing it invalidates existing checkpoints.
_NUM_BUCKETS = 1 << 14
_STATE_SCHEMA = "keys array<string>, entries array<string>"


def build_changelog(
    stream_df: DataFrame,
    key_column: str,
    version: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Emit ``values`` with ``sign`` 1 for each new latest version and -1 for the one it replaces.

    ``version`` is a list of integer columns compared lexicographically. Stale versions emit
    nothing, no matter how late they arrive. The stream must be written in update mode.

    Keys are hashed into buckets, and each bucket is one state row holding any number of keys. A
    batch reads and writes only the buckets that contain its keys.
    """

    def update_bucket_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_entries = dict(zip(*state.get)) if state.exists else {}
        updates = {}
        for pdf in pdf_iter:
            for key, entry in zip(pdf["key"].tolist(), pdf["entry"].tolist()):
                if entry > (updates.get(key) or current_entries.get(key, "")):
                    updates[key] = entry
        if updates:
            superseded = [current_entries.get(key) for key in updates]
            current_entries |= updates
            state.update((list(current_entries), list(current_entries.values())))
            yield pd.DataFrame(
                {"ended": superseded, "begun": list(updates.values())}, dtype=object
            )

    # Encode each entry as a string that sorts by version, so Python need not know the column types.
    encoded_entry = concat(
        *map(_to_sortable_hex, version), to_json(struct(*values))
    ).alias("entry")
    changes_df = (
        stream_df.select(col(key_column).cast("string").alias("key"), encoded_entry)
        .withColumn("bucket", pmod(xxhash64("key"), lit(_NUM_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_bucket_state,
            "ended string, begun string",
            _STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
    )
    signed_entries = stack(lit(2), lit(-1), "ended", lit(1), "begun").alias(
        "sign", "entry"
    )
    values_json = substr("entry", lit(_HEX_DIGITS * len(version) + 1))
    return (
        changes_df.select(signed_entries)
        .dropna()
        .select(
            "sign",
            from_json(values_json, stream_df.select(*values).schema).alias("values"),
        )
        .select("sign", "values.*")
    )


def _to_sortable_hex(number: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving hex string, with nulls first."""
    unsigned = number.cast("long").bitwiseXOR(lit(-(2**63)))
    return lpad(F.hex(zeroifnull(unsigned)), _HEX_DIGITS, "0")
