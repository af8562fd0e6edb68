"""Check that each profiling query detects the data quality issue injected into its input."""

from decimal import Decimal

from ledgerloom.profiling import consistency, counts, values
from tests.builders import crm_event, enrollment, make_extract, payment
from tests.comparison import to_tuples


def test_blank_values_are_missing_but_not_invalid(spark):
    rows = [
        payment(amount="1,000", date_of_birth="1970-02-30"),
        payment(client=" ", amount=" ", signup_date="2024-03-06"),
        payment(client="c1", signup_date="2024-03-05"),
    ]
    issue_counts = {
        metric: count
        for metric, count in to_tuples(counts.scorecard(make_extract(spark, *rows)))
        if 0 < count < 3
    }
    assert issue_counts == {
        "missing_client_number": 1,
        "missing_date_of_birth": 2,
        "missing_signup_date": 1,
        "invalid_date_of_birth": 1,
        "invalid_amount": 1,
        "events_before_signup": 1,
    }


def test_amount_signs_are_computed_after_rounding_to_cents(spark):
    extract_df = make_extract(
        spark, *(payment(amount=amount) for amount in ("-0.004", "0.005", "-3", "n/a"))
    )
    assert to_tuples(values.amount_signs(extract_df)) == [
        ("Fee", 4, 1, 1, 1, -3, Decimal("0.01"))
    ]


def test_orphan_check_joins_on_trimmed_keys_and_reports_raw_values(spark):
    account_numbers = [" A1", "a1", "A2 ", "A2 ", None]
    extract_df = make_extract(
        spark,
        enrollment(),
        enrollment(account=None),
        *(payment(account=number) for number in account_numbers)
    )
    assert to_tuples(consistency.orphan_accounts(extract_df)) == [
        (None, 1),
        ("A2 ", 2),
        ("a1", 1),
    ]


def test_duplicate_enrollments_multiply_product_mismatches_but_not_owner_mismatches(
    spark,
):
    mismatched_payment = payment(client="C2", product_type="Credit Card")
    extract_df = make_extract(
        spark,
        enrollment(),
        enrollment(account="A1 "),
        mismatched_payment,
        mismatched_payment,
        payment(product_type=" SAVINGS"),
    )
    assert to_tuples(consistency.owner_mismatches(extract_df)) == [("A1", "C2", "C1")]
    assert to_tuples(consistency.product_mismatches(extract_df)) == [
        ("A1", "Credit Card", "Savings", 4)
    ]


def test_attribute_conflicts_ignore_case_padding_and_nulls_but_not_empty_strings(spark):
    consistent_rows = [
        payment(city="Évora"),
        payment(city=" ÉVORA"),
        payment(city=None),
    ]
    conflicting_rows = [crm_event("C2", city="A"), crm_event("C2", city="")]
    conflicts_df = consistency.attribute_conflicts(
        make_extract(spark, *consistent_rows, *conflicting_rows)
    )
    assert to_tuples(
        conflicts_df, "client_number", "city_versions", "email_versions"
    ) == [("C2", 2, 0)]


def test_duplicates_are_sorted_by_count_descending(spark):
    extract_df = make_extract(
        spark,
        *[enrollment()] * 2,
        *[enrollment(account="A2")] * 3,
        enrollment(account="A2", city="")
    )
    assert to_tuples(
        consistency.exact_duplicates(extract_df), "account_number", "duplicate_count"
    ) == [("A2", 3), ("A1", 2)]
    assert to_tuples(consistency.duplicate_accounts(extract_df)) == [
        ("A2", 4),
        ("A1", 2),
    ]
