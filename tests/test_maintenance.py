import json

import pytest

from ledgerloom import model
from ledgerloom.cli import main
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.plans.maintenance import maintain
from ledgerloom.plans.rebooking import rebook, rebooking_log
from ledgerloom.warehouse.staging import stage
from tests.builders import (
    batches,
    crm_event,
    day,
    enrollment,
    make_extract,
    make_dataframe,
    payment,
)
from tests.comparison import to_multiset, to_tuples
from tests.failures import SimulatedCrash, crash_before_publishing

WEEKLY_BATCHES = {
    "2025-01-01": [payment(city="Old"), payment(), crm_event()],
    "2025-01-08": [enrollment(city="New", account_balance="10"), payment()],
    "2025-01-15": [
        payment(city="x" * 101, amount="1,250.00"),
        payment(event_date=None),
    ],
    "2025-01-22": [enrollment(city="New", account_balance="7"), crm_event("C2")],
}
EXPECTED_JOURNAL = [
    (day("2025-01-01"), True, 0, 1, 0, 0, 0, 2, 1, None, -10),
    (day("2025-01-08"), True, 0, 0, 1, 1, 0, 1, 0, 10, -15),
    (day("2025-01-15"), False, 1, 0, 0, 0, 0, 0, 0, 10, -15),
    (day("2025-01-22"), True, 0, 1, 0, 0, 1, 0, 1, 7, -15),
]


def test_maintenance_and_rebooking_resume_after_crashes(spark, warehouse, tmp_path):
    with crash_before_publishing("gold/fact_crm_interaction"), pytest.raises(
        SimulatedCrash
    ):
        maintain(warehouse, batches(spark, dict(list(WEEKLY_BATCHES.items())[:2])))
    batches(spark, WEEKLY_BATCHES).write.parquet(str(tmp_path / "batches"))
    assert (
        main(
            [
                "maintain",
                "--warehouse",
                warehouse.root,
                "--batches",
                str(tmp_path / "batches"),
            ]
        )
        == 0
    )
    with crash_before_publishing("gold"):
        assert (
            sorted(to_tuples(maintain(warehouse, batches(spark, WEEKLY_BATCHES))))
            == EXPECTED_JOURNAL
        )
    assert sorted(
        to_tuples(warehouse.read(model.DIM_CLIENT), "client_key", "city")
    ) == [(1, "New"), (2, None)]
    rejected_rows = warehouse.quarantine(model.BATCHES).read().collect()
    assert {
        (row.reason, json.loads(row.record)["amount"]) for row in rejected_rows
    } == {("undated_events,overlong_rows", amount) for amount in ("1,250.00", "-5.00")}
    with pytest.raises(ValueError, match="arrived after"):
        maintain(warehouse, batches(spark, {"2024-12-25": [payment()]}))

    # The first week's two payments map to the Unknown member, and one of them was resent in the second week.
    first_key, second_key, resent_key = sorted(
        key
        for (key,) in to_tuples(
            warehouse.read(model.FACT_TRANSACTION), "transaction_key"
        )
    )
    with crash_before_publishing("gold/fact_transaction"), pytest.raises(
        SimulatedCrash
    ):
        rebook(warehouse)
    assert warehouse.read(model.FACT_TRANSACTION).count() == 3
    assert main(["rebook", "--warehouse", warehouse.root]) == 0
    with crash_before_publishing("gold"):
        rebook(warehouse)
    joined_df = warehouse.read(model.FACT_TRANSACTION).join(
        warehouse.read(model.DIM_PRODUCT), "product_key"
    )
    assert sorted(to_tuples(joined_df, "transaction_key", "account_number")) == [
        (first_key, "A1"),
        (second_key, "A1"),
    ]
    assert sorted(
        to_tuples(
            rebooking_log(warehouse).read(), "transaction_key", "action", "copy_of"
        )
    ) == [
        (first_key, "moved", None),
        (second_key, "moved", None),
        (resent_key, "removed", first_key),
    ]


def test_merging_clients_allows_release_of_quarantined_facts(spark, warehouse):
    GoldLoad(warehouse, stage(make_extract(spark, payment(" C1 ")))).run(
        [model.FACT_TRANSACTION]
    )
    warehouse.table(model.LANDING).replace(
        make_dataframe(spark, model.LANDING.schema, [crm_event(city="Bay")])
    )
    assert main(["merge-clients", "--warehouse", warehouse.root]) == 0
    assert main(["release", "--warehouse", warehouse.root]) == 0
    star = warehouse.star()
    released_df = star.dated(star.transactions).join(star.clients, "client_key")
    assert to_multiset(released_df, "city", "full_date") == {
        ("Bay", day("2024-03-05")): 1
    }
