from ledgerloom import model
from ledgerloom.quality import constraints
from ledgerloom.quality.drift import batch_drift
from ledgerloom.quality.findings import split_for_review
from ledgerloom.quality.gate import BatchValidator
from ledgerloom.quality.reconciliation import late_enrollments
from ledgerloom.sources.datasets import read_extract
from tests.builders import (
    account,
    batches,
    client,
    crm_event,
    day,
    enrollment,
    make_extract,
    make_dataframe,
    payment,
    make_star_schema,
)
from tests.comparison import to_multiset, to_tuples


def test_validator_accepts_whole_valid_batches_and_is_idempotent(spark, tmp_path):
    valid_batch = [
        payment(amount="n/a", date_of_birth="junk"),
        payment(client=" ", event_date=None),
        *[enrollment(account=None)] * 2,
    ]
    invalid_batch = [
        *[enrollment()] * 3,
        *[crm_event(event_date="2026-02-30")] * 2,
        payment(event_date="2027-01-01"),
        payment("C2", signup_date="2062-05-14"),
        payment("C2 ", signup_date="2024-01-01"),
        payment("C3", signup_date="1900-01-01"),
        payment("C3", signup_date="2024-01-01"),
    ]
    batches_df = batches(
        spark, {"2025-01-01": valid_batch, "2025-01-08": invalid_batch}
    )
    validator = BatchValidator(spark, str(tmp_path))
    validator.admit(batches_df)
    assert sorted(to_tuples(validator.admit(batches_df))) == [
        (day("2025-01-01"), 4, 0, 0, 0, 0, True),
        (day("2025-01-08"), 10, 1, 2, 1, 1, False),
    ]
    assert to_multiset(validator.ready.read()) == to_multiset(
        batches(spark, {"2025-01-01": valid_batch})
    )
    assert to_multiset(validator.refusals.read(), "reason") == {
        ("repeated_accounts",): 3,
        ("undated_events",): 2,
        ("events_off_calendar",): 1,
        ("signups_off_calendar",): 1,
    }


def test_drift_is_flagged_only_for_large_and_significant_changes(spark):
    invalid_counts = {"2025-01-01": 1, "2025-01-08": 3, "2025-01-15": 60}
    rows_by_batch = {
        date: [payment(amount="1,50")] * count + [payment()] * (200 - count)
        for date, count in invalid_counts.items()
    }
    assert to_tuples(batch_drift(batches(spark, rows_by_batch)).filter("drifted")) == [
        (day("2025-01-15"), "invalid_amount", 200, 60, 30, 1, True)
    ]


def test_flagged_row_lists_all_findings(spark, tmp_path):
    invalid_rows = [
        payment(None, "A9", event_date="soon", amount="1e3"),
        crm_event(signup_date="2025-01-01"),
    ]
    rows = [enrollment(), payment(), *invalid_rows]
    review_df, passed_df = split_for_review(make_extract(spark, *rows), str(tmp_path))
    assert sorted(to_tuples(review_df, "findings")) == [
        ("before_signup",),
        ("no_client,bad_event_date,bad_money,orphan_account",),
    ]
    assert to_multiset(passed_df) == to_multiset(make_extract(spark, *rows[:2]))


def test_split_for_review_preserves_all_rows(
    spark, no_broadcast, awkward_data, tmp_path
):
    extract_df = read_extract(spark, awkward_data)
    review_df, passed_df = split_for_review(extract_df, str(tmp_path))
    assert to_multiset(review_df.drop("findings")) + to_multiset(
        passed_df
    ) == to_multiset(extract_df)


def test_constraints_validate_new_rows_together_with_existing_rows(spark):
    star = make_star_schema(spark, clients=[client(1), client(2), client(2)])
    conflicting_rows = [
        client(1, client_number="new"),
        client(5, "2031-01-01"),
        client(6, client_number="C005"),
    ]
    new_df = make_dataframe(
        spark,
        model.DIM_CLIENT.schema,
        [*conflicting_rows, client(7, client_number=None)],
    )
    violations_df = constraints.violations(
        model.DIM_CLIENT, new_df, star.read, star.clients
    )
    assert sorted(to_tuples(violations_df, "rule", "column_name", "violations")) == [
        ("not_null", "client_key", 0),
        ("not_null", "client_number", 1),
        ("reference", "signup_date_key", 1),
        ("unique", "client_key", 1),
        ("unique", "client_number", 1),
    ]


def test_audit_fails_only_columns_with_violations(spark):
    star = make_star_schema(
        spark, clients=[client(1, "2031-01-01"), client(1, client_number=None)]
    )
    failed_df = constraints.audit_columns(model.DIM_CLIENT, star.read).filter(
        "NOT passed"
    )
    assert sorted(to_tuples(failed_df, "column_name")) == [
        ("client_key",),
        ("client_number",),
        ("signup_date_key",),
    ]


def test_enrollment_in_same_batch_is_not_late(spark):
    rows_by_batch = {
        "2025-01-01": [
            payment(account=number) for number in ("A1", "late", "late", "never", None)
        ],
        "2025-01-15": [
            make_event(account=number)
            for number in ("late", "prompt")
            for make_event in (payment, enrollment)
        ],
    }
    late_df = late_enrollments(
        batches(spark, rows_by_batch),
        make_star_schema(spark, accounts=[account(1)]).accounts,
    )
    assert sorted(to_tuples(late_df)) == [
        ("late", day("2025-01-01"), day("2025-01-15"), 14, 2),
        ("never", day("2025-01-01"), None, None, 1),
    ]
