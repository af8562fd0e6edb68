"""Boundary tests for the business rules, using datasets small enough to verify by hand."""

import datetime
from decimal import Decimal

import pytest

from ledgerloom.analytics import (
    customer_value,
    customers,
    lifecycle,
    products,
    report,
    retention,
    service,
    spikes,
    transactions,
)
from ledgerloom.warehouse.star import Star
from tests.builders import (
    UNKNOWN_KEY,
    account,
    client,
    day,
    interaction_fact,
    make_star_schema,
    transaction,
)
from tests.comparison import to_multiset, to_tuples

TODAY = day("2025-02-28")


def days_ago(days: int) -> datetime.date:
    return TODAY - datetime.timedelta(days)


def test_age_bands_and_unknown_ages(spark):
    birth_dates = [day("2000-02-29"), day("2000-03-01"), day("1960-02-28"), None]
    clients = [
        client(key, date_of_birth=birth_date)
        for key, birth_date in enumerate(birth_dates)
    ]
    star = make_star_schema(spark, clients, transactions=[transaction(date=TODAY)])
    assert to_tuples(customers.age_distribution(star)) == [
        ("Under 25", 1),
        ("25-34", 1),
        ("65+", 2),
    ]
    assert to_tuples(customers.age_distribution(star, [30], "Unknown")) == [
        ("Under 30", 2),
        ("30+", 1),
        ("Unknown", 1),
    ]


def test_two_year_signup_window_includes_start_date(spark):
    star = make_star_schema(
        spark,
        [
            client(1, "2025-03-10"),
            client(2, "2023-03-10"),
            client(3, "2023-03-09"),
            client(4),
        ],
    )
    assert to_tuples(customers.monthly_signups(star)) == [
        (2023, 3, "March", 1),
        (2025, 3, "March", 1),
    ]


@pytest.mark.parametrize(
    ("signups", "trend"),
    [
        (["2024-12-31"] * 100, (24, Decimal("4.1667"), Decimal(1), "up")),
        (
            ["2023-01-01"] * 100 + ["2025-01-01"],
            (24, Decimal("4.1667"), Decimal(-1), "down"),
        ),
        (["2024-12-15"], (23, 0, 0, "flat")),
    ],
)
def test_signup_trend_counts_complete_months_even_if_empty(spark, signups, trend):
    star = make_star_schema(
        spark, [client(key, signup) for key, signup in enumerate(signups)]
    )
    assert to_tuples(customers.compute_signup_trend(star)) == [trend]


def test_product_holding_requires_transaction_on_known_account(spark):
    accounts = [
        account(1),
        account(2, "Credit Card"),
        account(3, None),
        account(4, "Personal Loan"),
    ]
    client_account_keys = [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 3),
        (2, UNKNOWN_KEY),
        (3, UNKNOWN_KEY),
    ]
    star = make_star_schema(
        spark,
        map(client, [1, 2, 3]),
        accounts,
        [transaction(*keys) for keys in client_account_keys],
    )
    assert to_tuples(products.customers_per_product(star)) == [
        ("Savings", 2),
        (None, 1),
        ("Credit Card", 1),
    ]
    assert to_tuples(products.multi_product_customers(star)) == [(1,)]
    assert to_tuples(products.cross_sell_list(star), "client_number") == [("C002",)]
    assert to_tuples(
        products.cross_sell_count(star, has="Savings", lacks="Personal Loan")
    ) == [(2,)]


def test_credit_utilisation_threshold_is_inclusive(spark):
    cards = [(100, "89.99"), (100, "90"), (100, "120"), (100, None), (0, "5")]
    accounts = [
        account(
            key,
            "Credit Card",
            credit_limit=Decimal(limit),
            account_balance=balance and Decimal(balance),
        )
        for key, (limit, balance) in enumerate(cards)
    ]
    assert to_tuples(
        products.credit_utilisation(make_star_schema(spark, accounts=accounts))
    ) == [(4, 2, 50)]


def test_top_customers_excludes_window_start_and_breaks_ties_by_client_number(spark):
    txns = [
        (1, "2024-02-28", 900),
        (3, "2024-02-29", 5),
        (2, TODAY, 5),
        (4, TODAY, None),
        (5, TODAY, -1),
    ]
    star = make_star_schema(
        spark,
        map(client, range(6)),
        transactions=[transaction(key, 1, *rest) for key, *rest in txns],
    )
    assert to_tuples(
        transactions.top_customers(star), "value_rank", "client_number"
    ) == [
        (1, "C002"),
        (2, "C003"),
        (3, "C005"),
        (4, "C004"),
    ]


def test_null_resolved_flag_counts_as_unresolved(spark):
    star = make_star_schema(
        spark,
        interactions=[
            interaction_fact(channel="Call", resolved_flag=flag)
            for flag in ("Y", "N", None)
        ],
    )
    assert to_tuples(service.resolution_rates(star)) == [
        ("Call", 3, 1, *map(Decimal, ("33.33", "6.15", "79.23")))
    ]


def test_channel_resolution_is_adjusted_for_case_mix(spark):
    cases = {
        ("Call", "Complaint"): "YNNN" * 3,
        ("Chat", "Complaint"): "YNNN",
        ("Chat", "Query"): "Y" * 8,
    }
    interactions = [
        interaction_fact(
            channel=channel, interaction_type=interaction_type, resolved_flag=flag
        )
        for (channel, interaction_type), flags in cases.items()
        for flag in flags
    ]
    adjusted_df = service.compute_resolution_by_case_mix(
        make_star_schema(spark, interactions=interactions)
    )
    assert sorted(to_tuples(adjusted_df)) == [
        ("Call", 12, 3, 3.0, 1.0),
        ("Chat", 12, 9, 9.0, 1.0),
    ]


def test_lifecycle_bounds_are_inclusive(spark):
    clients = [
        *(client(key, "2022-01-01") for key in range(6)),
        client(6, days_ago(90)),
        client(7, days_ago(-5)),
        client(8),
    ]
    txns = [
        transaction(key, date=days_ago(days))
        for key, days in enumerate([0, 90, 91, 180, 181])
    ]
    star = make_star_schema(spark, clients, transactions=txns)
    assert to_tuples(lifecycle.lifecycle_segments(star)) == [
        ("New", 2),
        ("Active", 2),
        ("At risk", 2),
        ("Dormant", 3),
    ]
    assert dict(to_tuples(lifecycle.active_customers(star))) == {
        "Active": 2,
        "Not Active": 7,
    }


def test_as_of_date_excludes_later_facts(spark):
    txns = [transaction(1, date=days_ago(400)), transaction(2, date=TODAY)]
    star = make_star_schema(
        spark, [client(1), client(2)], transactions=txns, as_of=days_ago(395)
    )
    assert to_tuples(lifecycle.lifecycle_segments(star)) == [
        ("Active", 1),
        ("Dormant", 1),
    ]
    assert to_tuples(transactions.top_customers(star), "client_number") == [("C001",)]


def test_value_tiers_assigns_remainder_to_first_tiers(spark):
    star = make_star_schema(
        spark,
        map(client, range(6)),
        transactions=[transaction(key, amount=-key) for key in range(1, 6)],
    )
    assert to_tuples(customer_value.value_tiers(star), "customers", "gross_value") == [
        (2, 1),
        (2, 5),
        (1, 4),
        (1, 5),
    ]


def test_interaction_join_does_not_fan_out_transactions(spark):
    star = make_star_schema(
        spark,
        [client(1), client(2)],
        transactions=[transaction()] * 2,
        interactions=[interaction_fact()] * 3,
    )
    assert to_tuples(customer_value.crm_vs_value(star)) == [
        ("0 interactions", 1, 0, 0),
        ("3-5 interactions", 1, 20, 20),
    ]


def test_retention_requires_activity_in_consecutive_months(spark):
    star = make_star_schema(
        spark,
        transactions=[
            transaction(date=date)
            for date in ("2023-12-31", "2024-01-01", "2024-03-01")
        ],
    )
    assert to_tuples(
        retention.monthly_retention(star), "activity_month", "retention_pct"
    ) == [
        (day("2023-12-01"), 100),
        (day("2024-01-01"), 0),
        (day("2024-03-01"), 0),
    ]


def test_spike_detection_uses_unrounded_mean(spark):
    amounts = {1: [0, 0, -2], 2: [1, 100], 3: [0, 0, None], UNKNOWN_KEY: [0, 0, 0, 50]}
    txns = [
        transaction(1, key, amount=amount)
        for key, values in amounts.items()
        for amount in values
    ]
    spikes_df = spikes.transaction_spikes(
        make_star_schema(spark, accounts=map(account, [1, 2, 3]), transactions=txns)
    )
    assert to_multiset(spikes_df, "account_number", "account_mean", "times_mean") == {
        ("A1", Decimal("0.67"), 3): 1,
        ("A3", 0, None): 2,
    }


def test_trailing_spikes_use_90_day_lookback_and_7_day_lookahead(spark):
    days_and_amounts = [(91, 500), (90, 10), (2, 10), (1, 10), (0, 29), (0, 30)]
    txns = [
        transaction(date=days_ago(days), amount=amount)
        for days, amount in days_and_amounts
    ]
    fraud_reports = [
        interaction_fact(date=days_ago(days), interaction_type="Fraud Report")
        for days in (1, 0, -7, -8)
    ]
    spikes_df = spikes.trailing_spikes_with_reports(
        make_star_schema(spark, [], [account(1)], txns, fraud_reports)
    )
    assert to_tuples(spikes_df) == [(6, 1, "A1", TODAY, 30, 3, 10, 2)]


def test_report_totals_reconcile_and_rerun_overwrites_output(
    spark, small_data, empty_data, tmp_path
):
    report.write_business_report(Star.open(spark, empty_data), str(tmp_path))
    star = Star.open(spark, small_data)
    report_tables = report.write_business_report(star, str(tmp_path))

    def sum_column(table: str, column: str):
        return sum(value or 0 for (value,) in to_tuples(report_tables[table], column))

    assert len(report_tables) == len(list(tmp_path.iterdir())) == 22
    breakdowns = [
        "customers_by_province",
        "age_distribution",
        "active_customers",
        "value_tiers",
        "lifecycle_segments",
    ]
    assert {sum_column(table, "customers") for table in breakdowns} == {
        star.clients.count()
    }
    assert sum_column("monthly_transaction_value", "net_value") == sum_column(
        "channel_usage", "net_value"
    )
    assert sum_column("value_tiers", "gross_value") == sum_column(
        "crm_vs_value", "gross_value"
    )
    assert sum_column("resolution_rates", "interactions") == sum_column(
        "interaction_channels", "interactions"
    )
