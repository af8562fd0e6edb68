import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from ledgerloom import model
from ledgerloom.model import (
    DIM_CLIENT,
    DIM_PRODUCT,
    FACT_INTERACTION,
    FACT_TRANSACTION,
    GOLD_TABLES,
)
from ledgerloom.plans import gold_load, jobs, sql
from ledgerloom.plans.batch_load import load_batches
from ledgerloom.plans.gold_load import GoldLoad, ensure_unknown_member
from ledgerloom.plans.late_clients import release_quarantined_facts
from ledgerloom.plans.master_load import (
    DeliveryChanged,
    land_files,
    load_extract,
    load_files,
)
from ledgerloom.quality.constraints import ConstraintViolation
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.csv_files import HEADER
from ledgerloom.sources.datasets import read_batches, read_table
from ledgerloom.warehouse.staging import stage
from ledgerloom.warehouse.store import Warehouse
from tests.builders import (
    batches,
    crm_event,
    csv_line,
    day,
    enrollment,
    make_extract,
    payment,
)
from tests.comparison import assert_matches_sql, to_multiset, to_tuples, run_sql
from tests.failures import SimulatedCrash, crash_before_publishing

DELIVERY = [
    enrollment(account_balance="10"),
    enrollment(client="C2", account=" A1", account_balance="10.001"),
    enrollment(account="A2", account_balance="1"),
    enrollment(account="A2", account_balance="2"),
    payment(),
    payment(),
    payment(account="A2", amount="0"),
    payment(
        client="C2", event_date="2021-12-31", amount="1 250.00", product_type=" Savings"
    ),
    payment(client=None),
    payment(client="C3", signup_date="1900-01-01"),
    crm_event(),
    crm_event(resolved_flag="y"),
    crm_event(event_date=None),
    payment(event_type="Statement Request"),
]
EXPECTED_REJECTIONS = {
    model.EXTRACT: {("unknown_event_type",): 1},
    DIM_CLIENT: {("signup_off_calendar",): 1},
    DIM_PRODUCT: {("conflicting_enrollments",): 2},
    FACT_TRANSACTION: {("bad_date",): 1, ("no_client",): 1, ("client_not_stored",): 1},
    FACT_INTERACTION: {("bad_date",): 1},
}


def read_table_contents(warehouse: Warehouse, specs=GOLD_TABLES) -> list[Counter]:
    return [to_multiset(warehouse.read(spec)) for spec in specs]


def rejections(warehouse: Warehouse) -> dict:
    return {
        spec: to_multiset(warehouse.quarantine(spec).read(), "reason")
        for spec in EXPECTED_REJECTIONS
    }


def test_initial_load_stores_valid_rows_and_reload_is_idempotent(spark, warehouse):
    load_extract(warehouse, make_extract(spark, *DELIVERY))
    assert sorted(to_tuples(warehouse.read(DIM_CLIENT), *DIM_CLIENT.unique)) == [
        (1, "C1"),
        (2, "C2"),
    ]
    assert sorted(to_tuples(warehouse.read(DIM_PRODUCT), *DIM_PRODUCT.unique)) == [
        (1, "A1"),
        (2, "UNKNOWN"),
    ]
    assert to_multiset(warehouse.read(FACT_TRANSACTION), "product_key", "amount") == {
        (1, -5): 2,
        (2, 0): 1,
    }
    assert warehouse.read(FACT_INTERACTION).count() == 1
    assert rejections(warehouse) == EXPECTED_REJECTIONS
    bad_date_row = (
        warehouse.quarantine(FACT_TRANSACTION)
        .read()
        .filter("reason = 'bad_date'")
        .first()
    )
    raw_values = {
        "client_number": "C2",
        "event_date": "2021-12-31",
        "amount": "1 250.00",
        "product_type": " Savings",
    }
    assert json.loads(bad_date_row.record).items() >= raw_values.items()
    assert (
        json.loads(warehouse.quarantine(DIM_PRODUCT).read().first().record)[
            "client_number"
        ]
        == "C1"
    )

    initial_contents = read_table_contents(warehouse)
    load_extract(warehouse, make_extract(spark, *reversed(DELIVERY)).repartition(5))
    assert read_table_contents(warehouse) == initial_contents
    assert rejections(warehouse) == EXPECTED_REJECTIONS
    assert warehouse.read(model.STG_TRANSACTION).count() == 6


def test_incremental_load_leaves_existing_rows_unchanged(spark, warehouse):
    first_batch = [enrollment(city="Old", account_balance="10"), payment(amount="0")]
    GoldLoad(warehouse, stage(make_extract(spark, *first_batch))).run()
    second_batch = [
        enrollment(city="Young", account_balance="99"),
        payment(amount=None),
        payment(client="B9"),
    ]
    load = GoldLoad(warehouse, stage(make_extract(spark, *second_batch))).run()

    assert sorted(
        to_tuples(warehouse.read(DIM_CLIENT), "client_key", "client_number", "city")
    ) == [
        (1, "C1", "Old"),
        (2, "B9", None),
    ]
    assert to_tuples(load.added(DIM_PRODUCT)) == []
    assert to_tuples(load.added(FACT_TRANSACTION), "client_key", "product_key") == [
        (2, 1)
    ]


def test_load_resumes_after_crash_between_fact_tables(spark, warehouse):
    with crash_before_publishing("gold/fact_crm_interaction"), pytest.raises(
        SimulatedCrash
    ):
        load_extract(warehouse, make_extract(spark, *DELIVERY), "march")
    contents_at_crash = read_table_contents(warehouse)
    assert not contents_at_crash[-1]

    load_extract(
        Warehouse(spark, warehouse.root), make_extract(spark, *DELIVERY), "march"
    )
    assert read_table_contents(warehouse)[:-1] == contents_at_crash[:-1]
    assert warehouse.read(FACT_INTERACTION).count() == 1
    assert rejections(warehouse) == EXPECTED_REJECTIONS
    assert warehouse.table(model.STG_TRANSACTION).version() == 1


def test_constraint_violation_prevents_publishing(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        gold_load,
        "with_unique_keys",
        lambda df, _, key: df.withColumn(key, lit(1).cast("long")),
    )
    with pytest.raises(
        ConstraintViolation, match=r"unique\(transaction_key\) by 1 rows"
    ):
        GoldLoad(
            warehouse, stage(make_extract(spark, payment(), payment(), crm_event()))
        ).run()
    assert read_table_contents(warehouse, model.FACTS) == [{}, {}]


def test_quarantine_release_for_late_arriving_client_resumes_after_crash(
    spark, warehouse
):
    max_amount = "9999999999999999.99"
    early_facts = [
        payment(amount=max_amount),
        payment(amount=max_amount),
        payment(event_date=None),
        payment("C2"),
        crm_event(),
    ]
    GoldLoad(warehouse, stage(make_extract(spark, *early_facts))).run(model.FACTS)
    GoldLoad(warehouse, stage(make_extract(spark, enrollment()))).run([DIM_CLIENT])
    with crash_before_publishing("gold/fact_crm_interaction"), pytest.raises(
        SimulatedCrash
    ):
        release_quarantined_facts(warehouse)
    release_quarantined_facts(warehouse)

    assert to_multiset(warehouse.read(FACT_TRANSACTION), "amount") == {
        (Decimal(max_amount),): 2
    }
    assert warehouse.read(FACT_INTERACTION).count() == 1
    assert [rejections(warehouse)[spec] for spec in model.FACTS] == [
        {("bad_date",): 1, ("client_not_stored",): 1},
        {},
    ]


def test_ensure_unknown_member_is_idempotent(warehouse):
    ensure_unknown_member(warehouse)
    ensure_unknown_member(warehouse)
    assert to_tuples(warehouse.read(DIM_PRODUCT)) == [
        (1, "UNKNOWN", "Unknown", "Unknown", None, None, None)
    ]


def test_load_files_is_idempotent(warehouse, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        "\n".join([HEADER, *map(csv_line, DELIVERY), "cut,short"])
    )
    (input_dir / "bad.csv").write_text(csv_line(payment()))
    totals = to_multiset(load_files(warehouse, str(input_dir)))
    assert ("bronze", "stg_activity_extract", len(DELIVERY), None) in totals
    assert ("gold", "fact_transaction", 3, Decimal(-10)) in totals
    assert to_multiset(load_files(warehouse, str(input_dir))) == totals
    assert to_multiset(warehouse.quarantine(model.LANDING).read(), "reason") == {
        ("bad_header",): 1,
        ("malformed_record",): 1,
    }


def test_failed_stage_blocks_downstream_stages(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        load_files(warehouse, str(tmp_path / "missing"))
    with crash_before_publishing("silver/stg_dim_product"), pytest.raises(
        SimulatedCrash
    ):
        load_extract(warehouse, make_extract(spark, *DELIVERY))
    assert not (tmp_path / "warehouse" / "gold").exists()


@pytest.mark.parametrize(
    ("job", "spec", "statement"),
    [
        (jobs.load_fact_transaction, FACT_TRANSACTION, sql.ADDED_TRANSACTIONS),
        (jobs.load_fact_crm_interaction, FACT_INTERACTION, sql.ADDED_INTERACTIONS),
    ],
    ids=["transactions", "interactions"],
)
@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_inserted_facts_match_reference_sql_and_get_new_unique_keys(
    spark, request, data, job, spec, statement
):
    data_dir = request.getfixturevalue(data)
    inserted_df = job(spark, data_dir)
    assert_matches_sql(inserted_df.drop(spec.key), statement, data_dir)
    keys = to_multiset(inserted_df, spec.key)
    assert max(keys.values()) == 1 and min(keys) > max(
        to_multiset(read_table(spark, data_dir, spec), spec.key)
    )


def test_resumed_load_matches_uninterrupted_load(spark, small_data):
    expected = [
        (name, before, before if name == FACT_INTERACTION.name else after, after, after)
        for name, before, _, after in run_sql(sql.LOAD_WAREHOUSE, small_data)[1]
    ]
    assert sorted(to_tuples(jobs.resume_interrupted_load(spark, small_data))) == sorted(
        expected
    )


WEEKLY_BATCHES = {
    "2025-01-01": [
        payment(),
        payment(),
        payment(client="C2", signup_date="1900-01-01"),
        crm_event(),
    ],
    "2025-01-08": [payment(), payment(client="C2"), crm_event()],
    "2025-01-15": [payment(), enrollment()],
}
# The first week's payments map to the Unknown member. Once the account is enrolled, the same payment loads as new.
ADDED_BY_WEEK = [
    (day("2025-01-01"), 1, 1, 2, 1),
    (day("2025-01-08"), 1, 0, 1, 0),
    (day("2025-01-15"), 0, 1, 1, 0),
]


def test_batch_load_resumes_after_crash_with_additional_batches(spark, warehouse):
    with crash_before_publishing("gold/fact_crm_interaction"), pytest.raises(
        SimulatedCrash
    ):
        load_batches(warehouse, batches(spark, dict(list(WEEKLY_BATCHES.items())[:2])))
    assert (
        sorted(to_tuples(load_batches(warehouse, batches(spark, WEEKLY_BATCHES))))
        == ADDED_BY_WEEK
    )
    assert to_tuples(
        warehouse.quarantine(FACT_TRANSACTION).read(), "batch_date", "reason"
    ) == [(day("2025-01-01"), "client_not_stored")]

    with crash_before_publishing("gold"):
        assert (
            sorted(to_tuples(load_batches(warehouse, batches(spark, WEEKLY_BATCHES))))
            == ADDED_BY_WEEK
        )


def test_multi_batch_pass_matches_sequential_loads(spark, awkward_data):
    def run_load(batches_per_pass: int) -> list:
        warehouse = Warehouse.scratch(spark, awkward_data)
        journal_df = load_batches(
            warehouse, read_batches(spark, awkward_data), batches_per_pass
        )
        return [
            to_multiset(journal_df),
            *read_table_contents(warehouse, model.DIMENSIONS),
            *(
                to_multiset(warehouse.read(spec), *spec.attributes)
                for spec in model.FACTS
            ),
            *(
                to_multiset(warehouse.quarantine(spec).read())
                for spec in EXPECTED_REJECTIONS
            ),
        ]

    multi_batch_result, sequential_result = run_concurrently(spark, run_load, [4, 1])
    assert multi_batch_result == sequential_result


def test_restart_with_smaller_passes_does_not_leak_accounts_from_later_batches(
    spark, warehouse
):
    batches_df = batches(
        spark,
        {"2025-01-01": [payment()], "2025-01-08": [enrollment(), payment(amount="1")]},
    )
    with crash_before_publishing("gold/fact_transaction"), pytest.raises(
        SimulatedCrash
    ):
        load_batches(warehouse, batches_df)
    load_batches(warehouse, batches_df, batches_per_pass=1)
    joined_df = warehouse.read(FACT_TRANSACTION).join(
        warehouse.read(DIM_PRODUCT), "product_key"
    )
    assert sorted(
        to_tuples(joined_df, "transaction_key", "amount", "account_number")
    ) == [(1, -5, "UNKNOWN"), (2, 1, "A1")]


def test_changed_files_require_new_load_id(warehouse, tmp_path):
    csv_path = tmp_path / "delivery" / "activity.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(csv_line(payment()))
    assert [
        land_files(warehouse, str(csv_path.parent), "june").count() for _ in range(2)
    ] == [0, 0]
    csv_path.write_text(f"{HEADER}\n{csv_line(payment())}")
    with pytest.raises(DeliveryChanged):
        land_files(warehouse, str(csv_path.parent), "june")
    assert land_files(warehouse, str(csv_path.parent), "june-repaired").count() == 1


def test_rejects_overlong_strings_when_width_checks_are_enabled(spark, tmp_path):
    strict_warehouse = Warehouse(spark, tmp_path / "strict", check_widths=True)
    with pytest.raises(ConstraintViolation, match=r"width\(account_status\)"):
        GoldLoad(
            strict_warehouse,
            stage(make_extract(spark, enrollment(account_status="x" * 21))),
        ).run([DIM_PRODUCT])


def test_facts_are_not_published_when_quarantine_write_fails(spark, warehouse):
    with crash_before_publishing("quarantine/fact_transaction"), pytest.raises(
        SimulatedCrash
    ):
        load_extract(warehouse, make_extract(spark, *DELIVERY), "march")
    assert not warehouse.table(model.FACT_TRANSACTION).has_load("march")
