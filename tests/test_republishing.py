"""Check that incremental publishing matches a full refresh, using synthetic exports."""

from pathlib import Path

import pytest

from salesprep.operators.cleaning import clean_sales
from salesprep.operators.joins import Lookup
from salesprep.plans import republishing
from salesprep.plans.loading import RAW_SALES
from salesprep.plans.publishing import CONFLICT_REASON, SALES, publish_sales
from salesprep.plans.republishing import WITHDRAWN_REASON, public_sales, republish_sales
from salesprep.schema import SALE_COLUMNS
from tests.support import (
    Stopped,
    to_multiset,
    physical_plan,
    raw_sale,
    rows,
    sale,
    stop,
)

FIRST_EXPORT = [
    *map(raw_sale, ["copied", "copied", "changed", "long", "torn"]),
    raw_sale("torn", item="Tea"),
]
SECOND_EXPORT = [
    raw_sale(" copied", total_spent=""),
    raw_sale("changed"),
    raw_sale("changed", item="Tea"),
    raw_sale("long", item="x" * 21),
    raw_sale("torn"),
    raw_sale("new"),
]


@pytest.fixture
def run(spark, store, tmp_path):
    def write_and_publish(folder=None, sales=()):
        if folder:
            (tmp_path / "inbox" / folder).mkdir(parents=True)
            lines = map(",".join, [SALE_COLUMNS, *sales])
            (tmp_path / "inbox" / folder / "sales.csv").write_text("\n".join(lines))
        return republish_sales(spark, str(tmp_path / "inbox"), store.root)

    return write_and_publish


def test_incremental_runs_are_idempotent_and_match_full_refresh(
    store, run, monkeypatch
):
    assert run("1", FIRST_EXPORT) == {
        "run": 1,
        "added": 3,
        "withdrawn": 0,
        "merged": 1,
        "quarantined": 2,
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(republishing, "require_equal", stop)
        run("2", SECOND_EXPORT)
    assert public_sales(store.snapshot()).count() == 3

    assert run() == {
        "run": 2,
        "added": 1,
        "withdrawn": 1,
        "merged": 2,
        "quarantined": 3,
    }
    files_before = set(Path(store.root).rglob("*"))
    assert run() is None and set(Path(store.root).rglob("*")) == files_before

    quarantine_df = store.read(republishing.QUARANTINED_SALES).filter(
        "transaction_id = 'changed'"
    )
    reasons = sorted(rows(quarantine_df.select("item", "reason")))
    assert reasons == [("Coffee", WITHDRAWN_REASON), ("Tea", CONFLICT_REASON)]
    publish_sales(store, clean_sales(store.read(RAW_SALES)))
    expected = to_multiset(map(sale, ["copied", "long", "new"]))
    assert (
        to_multiset(public_sales(store.snapshot()))
        == to_multiset(store.read(SALES))
        == expected
    )


def test_incremental_run_does_not_rewrite_or_shuffle_history(store, run, monkeypatch):
    run("1", FIRST_EXPORT)
    folders = store.snapshot().folders(republishing.ADDED_SALES)
    plans = []
    original_measure = Lookup.measure

    def measure_spy(lookup_df):
        if any("additions" in file for file in lookup_df.inputFiles()):
            plans.append(physical_plan(lookup_df))
        return original_measure(lookup_df)

    monkeypatch.setattr(Lookup, "measure", measure_spy)
    run("2", SECOND_EXPORT)

    assert store.snapshot().folders(republishing.ADDED_SALES)[:1] == folders
    (plan,) = plans
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(semi_joins) == 2 and all(
        "BroadcastHashJoin" in line for line in semi_joins
    )
