from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.model import DIM_CLIENT, DIM_PRODUCT, FACT_TRANSACTION, STG_CLIENT
from ledgerloom.plans.dimension_merge import update_accounts, upsert_clients
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.plans.monthly_summary import MonthlySummary
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse import dimensions
from ledgerloom.warehouse.staging import stage
from tests.builders import (
    batches,
    day,
    enrollment,
    make_extract,
    make_dataframe,
    payment,
)
from tests.comparison import to_multiset, to_tuples
from tests.failures import SimulatedCrash, crash_before_publishing
from tests.measuring import count_scanned_rows, count_shuffled_rows


def test_client_upsert_overwrites_attributes_and_preserves_surrogate_keys(
    spark, warehouse
):
    upsert_clients(
        warehouse,
        make_extract(
            spark, *(payment(client, city="Old") for client in ("C1", "C2", "C3", "C4"))
        ),
    )
    original_rows = to_multiset(warehouse.read(DIM_CLIENT))
    changes_df = make_extract(
        spark,
        payment("C1", city="New"),
        payment("C2", city=None),
        payment("C3", city="Rejected", signup_date="2062-05-14"),
        payment("A0", city="First"),
    )
    with crash_before_publishing("gold/dim_client"), pytest.raises(SimulatedCrash):
        upsert_clients(warehouse, changes_df)
    assert to_multiset(warehouse.read(DIM_CLIENT)) == original_rows

    merged_df = upsert_clients(warehouse, changes_df)
    assert sorted(
        to_tuples(merged_df, "client_key", "city", "previous_key", "merge_action")
    ) == [
        (1, "New", 1, "updated"),
        (2, None, 2, "updated"),
        (3, "Old", 3, "unchanged"),
        (4, "Old", 4, "unchanged"),
        (5, "First", None, "inserted"),
    ]
    assert to_multiset(warehouse.read(DIM_CLIENT)) == to_multiset(
        merged_df, *DIM_CLIENT.columns
    )

    assert to_multiset(upsert_clients(warehouse, changes_df), "merge_action") == {
        ("unchanged",): 5
    }
    assert warehouse.table(DIM_CLIENT).version() == 2
    assert to_tuples(warehouse.quarantine(DIM_CLIENT).read(), "reason") == [
        ("signup_off_calendar",)
    ]


def test_client_upsert_scans_events_once_and_avoids_full_shuffle(
    spark, settings, no_broadcast, warehouse
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    extract_df = make_extract(
        spark,
        payment("C1"),
        payment("C2", signup_date="2062-05-14"),
        payment(" C2", city="Padded"),
    )
    events_df = materialize(
        extract_df.crossJoin(spark.range(10_000)).drop("id"), "repeated-events"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: upsert_clients(warehouse, events_df))
        < 30_000
    )
    assert (
        count_scanned_rows(
            spark, "repeated-events", lambda: upsert_clients(warehouse, events_df)
        )
        == 30_000
    )
    assert to_tuples(warehouse.read(DIM_CLIENT), "client_number") == [("C1",)]
    quarantined_df = warehouse.quarantine(DIM_CLIENT).records(STG_CLIENT.schema)
    assert to_multiset(quarantined_df, "client_number", "city") == {
        ("C2", None): 1,
        (" C2", "Padded"): 1,
    }


@pytest.mark.parametrize("are_few", [True, False], ids=["few", "many"])
def test_staged_rows_are_shuffled_only_when_rejections_exceed_broadcast_limit(
    spark, no_broadcast, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr(dimensions, "BROADCAST_REJECTIONS", 0)
    first_date = day("2025-01-01")
    second_date = day("2025-01-08")
    rows = [
        ("A1", first_date),
        (" A1", first_date),
        ("A1", second_date),
        ("A2", first_date),
        (None, first_date),
    ] * 100
    staged_df = make_dataframe(spark, "account_number string, batch_date date", rows)
    validation_results = [
        ("A1", first_date, "conflict"),
        ("A1", second_date, None),
        ("A2", first_date, None),
    ]
    validated_df = make_dataframe(
        spark,
        "account_number string, batch_date date, reason string",
        validation_results,
    )

    def get_rejected_rows():
        return dimensions.get_rejected_raw_rows(staged_df, validated_df, DIM_PRODUCT)

    assert (count_shuffled_rows(spark, get_rejected_rows) < 100) == are_few
    assert to_multiset(
        get_rejected_rows(), "account_number", "batch_date", "reason"
    ) == {
        ("A1", first_date, "conflict"): 100,
        (" A1", first_date, "conflict"): 100,
    }


def test_older_batch_does_not_overwrite_newer_batch(spark, warehouse):
    newer_batches = {
        "2025-01-08": [enrollment(account_balance="2"), enrollment(account="UNKNOWN")],
        "2025-01-15": [
            enrollment(account_balance="3"),
            enrollment(account_balance=None),
        ],
    }
    older_batches = {
        "2025-01-01": [
            enrollment(account_balance="1"),
            enrollment(account="A2", account_balance="7"),
        ]
    }
    for rows_by_batch in (newer_batches, older_batches, newer_batches):
        merged_df = update_accounts(warehouse, batches(spark, rows_by_batch))
    assert sorted(
        to_tuples(
            merged_df,
            "account_number",
            "account_balance",
            "source_batch",
            "merge_action",
        )
    ) == [
        ("A1", 2, day("2025-01-08"), "unchanged"),
        ("A2", 7, day("2025-01-01"), "unchanged"),
    ]
    quarantined_df = warehouse.quarantine(DIM_PRODUCT).read()
    assert to_multiset(quarantined_df, "batch_date", "reason") == {
        (day("2025-01-15"), "conflicting_enrollments"): 2
    }


def test_refresh_rewrites_only_month_partitions_with_new_facts(spark, warehouse):
    def load_gold(*rows: dict) -> None:
        GoldLoad(warehouse, stage(make_extract(spark, *rows))).run(
            [DIM_CLIENT, FACT_TRANSACTION]
        )

    summary = MonthlySummary(warehouse)
    load_gold(
        payment(event_date="2024-01-31"),
        payment(),
        payment(transaction_type=None, amount=None),
    )
    summary.rebuild()
    load_gold(payment(amount="-2"), payment(event_date="2022-05-05"))
    summary.refresh()
    summary.refresh()

    assert set(to_tuples(summary.read())) == {
        (202205, "Fee", 1, 1, -5),
        (202401, "Fee", 1, 0, -5),
        (202403, "Fee", 2, 1, -7),
        (202403, None, 1, 0, None),
    }
    written_partitions = sorted(
        path.name
        for path in Path(summary.table.version_folder().path).glob("*/month_key=*")
    )
    assert written_partitions == [
        "month_key=202205",
        "month_key=202401",
        "month_key=202403",
        "month_key=202403",
    ]
