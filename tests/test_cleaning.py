from decimal import Decimal

import pytest

from ledgerloom import model
from ledgerloom.warehouse import cleaning, staging
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from tests.builders import crm_event, day, enrollment, make_extract, payment
from tests.comparison import to_multiset, to_tuples


def test_survivorship_takes_max_raw_value_per_column(spark):
    extract_df = make_extract(
        spark,
        payment(gender="F", city="B", first_name="Zoe"),
        crm_event(gender="U", city="A", first_name="adam"),
        payment(client=" C1", city="Z"),
        payment(client="  "),
    )
    deduplicated_df = staging.deduplicate_clients(extract_df)
    assert sorted(
        to_tuples(deduplicated_df, "client_number", "gender", "city", "first_name")
    ) == [
        (" C1", None, "Z", None),
        ("C1", "U", "B", "adam"),
    ]
    assert to_tuples(cleaning.clean_clients(deduplicated_df)) == to_tuples(
        cleaning.clean_clients(extract_df)
    )
    assert to_tuples(cleaning.clean_clients(extract_df), "client_number", "city") == [
        ("C1", "Z")
    ]


def test_every_row_is_routed_or_counted_as_unloadable(spark):
    missing_key_rows = [
        enrollment(account=" "),
        payment(client=None, event_type=" TRANSACTION"),
    ]
    unknown_type_rows = [payment(event_type="Txn"), payment(event_type=None)]
    extract_df = make_extract(
        spark, *missing_key_rows, crm_event(), crm_event(), *unknown_type_rows
    )
    assert [staging.route(extract_df, spec).count() for spec in staging.ROUTES] == [
        1,
        1,
        2,
    ]
    assert to_tuples(staging.count_unloadable_rows(extract_df)) == [(2, 1, 1)]


def test_client_values_are_normalised_and_cast(spark):
    # Synthetic contact details.
    row = payment(
        email=" A@X.Test ",
        mobile_number=" 099 555-01 ",
        gender="x",
        date_of_birth="1970-02-30",
    )
    cleaned_df = cleaning.clean_clients(
        make_extract(spark, row | {"signup_date": " 2023-04-05", "city": "  "})
    )
    assert to_tuples(cleaned_df) == [
        ("C1", None, None, "a@x.test", "099555-01", None, "U", None, None, 20230405)
    ]


def test_deduplicates_interactions_but_not_transactions(spark):
    payments = [
        payment(amount="1.005"),
        payment(amount="1.005"),
        payment(amount="1,000"),
    ]
    extract_df = make_extract(
        spark, *payments, crm_event(), crm_event(resolved_flag="y ")
    )
    transactions_df = cleaning.clean_transactions(
        staging.route(extract_df, model.STG_TRANSACTION)
    )
    assert to_multiset(transactions_df, "amount") == {(Decimal("1.01"),): 2, (None,): 1}
    assert to_tuples(
        cleaning.clean_interactions(staging.route(extract_df, model.STG_INTERACTION)),
        "resolved_flag",
    ) == [("Y",)]


def test_calendar_range_is_inclusive_and_weeks_start_on_sunday(spark):
    assert DEFAULT_CALENDAR.days(spark).count() == 1_826
    assert to_tuples(Calendar(day("2023-12-31"), day("2024-01-01")).days(spark)) == [
        (20231231, day("2023-12-31"), 31, 12, "December", 4, 2023, 1, "Sunday"),
        (20240101, day("2024-01-01"), 1, 1, "January", 1, 2024, 2, "Monday"),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(day("2024-01-02"), day("2024-01-01"))
