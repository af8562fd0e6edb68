"""Check that each approximate result is within its error bound of the exact result."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from ledgerloom.analytics import jobs as analytics
from ledgerloom.analytics.sql import CLIENTS, DATED_TRANSACTIONS
from ledgerloom.profiling import jobs as profiling
from ledgerloom.profiling.estimates import find_heavy_hitters
from tests.comparison import to_tuples, run_sql


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinality(spark, data_dir):
    columns, [non_null_counts] = run_sql(
        "SELECT count(COLUMNS(*)) FROM activity_extract", data_dir
    )
    _, [distinct_counts] = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM activity_extract", data_dir
    )
    estimates = to_tuples(profiling.approx_column_cardinality(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, count) for (name, _), count in zip(columns, non_null_counts)
    ]
    assert all(
        is_close(row[2], exact) for row, exact in zip(estimates, distinct_counts)
    )


def test_heavy_keys(spark, data_dir):
    expected = set()
    for column in ("client_number", "account_number"):
        _, rows = run_sql(
            f"SELECT trim({column}, ' ') AS key FROM activity_extract WHERE key <> ''",
            data_dir,
        )
        expected |= {
            (column, key, n, len(rows))
            for (key,), n in Counter(rows).items()
            if 100 * n >= len(rows)
        }
    assert set(to_tuples(profiling.approx_heavy_keys(spark, data_dir))) == expected


def test_finds_heavy_hitter_at_exact_threshold_among_rare_keys(spark):
    key = when(col("id") % 100 == 0, "heavy").otherwise(col("id").cast("string"))
    df = spark.range(0, 50_000, numPartitions=16).select(key.alias("key"))
    assert to_tuples(find_heavy_hitters(df, ["key"])) == [("key", "heavy", 500, 50_000)]


def test_amount_quantiles(spark, data_dir):
    query = """
        SELECT transaction_type, list_sort(list(abs(amount))) FROM fact_transaction WHERE amount NOT NULL GROUP BY 1
    """
    amounts = dict(run_sql(query, data_dir)[1])
    estimates = defaultdict(list)
    quantiles_df = analytics.approx_amount_quantiles(spark, data_dir).orderBy(
        "percentile"
    )
    for txn_type, percentile, n, estimate in to_tuples(quantiles_df):
        low = max(1, math.floor((percentile / 100 - 0.005) * n))
        high = min(n, math.ceil((percentile / 100 + 0.005) * n) + 1)
        assert (
            n == len(amounts[txn_type])
            and amounts[txn_type][low - 1] <= estimate <= amounts[txn_type][high - 1]
        )
        estimates[txn_type].append(estimate)
    assert estimates.keys() == amounts.keys()
    assert all(
        len(quantiles) == 5 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_value_tiers(spark, data_dir):
    tiered_rows = to_tuples(analytics.approx_value_tiers(spark, data_dir))
    _, exact_values = run_sql(f"SELECT client_number, gross FROM {CLIENTS}", data_dir)
    assert sorted(row[:2] for row in tiered_rows) == sorted(exact_values)
    tier_by_value = {
        value: tier for _, value, tier in sorted(tiered_rows, key=lambda row: row[1])
    }
    assert list(tier_by_value.values()) == sorted(tier_by_value.values())
    assert all(tier_by_value[value] == tier for _, value, tier in tiered_rows)
    values = [value for _, value, _ in tiered_rows]
    for k in (1, 2, 3) if values else ():
        cutoff = max(value for value, tier in tier_by_value.items() if tier <= k)
        assert (
            sum(value <= cutoff for value in values) >= (k / 4 - 0.01) * len(values) - 1
        )
        assert (
            sum(value < cutoff for value in values) <= (k / 4 + 0.01) * len(values) + 1
        )


def test_active_customers(spark, data_dir):
    query = f"""
        SELECT kind, date_trunc(kind, full_date)::DATE, channel, count(*), count(DISTINCT client_key)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM {DATED_TRANSACTIONS}) GROUP BY ALL
    """
    exact = {row[:4]: row[4] for row in run_sql(query, data_dir)[1]}
    estimates = {
        row[:4]: row[4]
        for row in to_tuples(analytics.approx_active_customers(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[group] >= 1 and is_close(estimates[group], exact[group])
        for group in exact
    )
