"""Evaluate models on held-out outcomes against simple baselines."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerloom import catalog, model
from ledgerloom.analytics.sql import DATED_TRANSACTIONS
from ledgerloom.learning.anomalies import transaction_anomaly_scores
from ledgerloom.learning.clusters import cluster_by_behaviour
from ledgerloom.learning.cross_sell import score_cross_sell_propensity
from ledgerloom.learning.dormancy import score_dormancy_risk, predict_dormancy
from ledgerloom.learning.forecast import forecast_transaction_volume
from ledgerloom.learning.resolution import predict_resolution
from ledgerloom.sources.datasets import read_table
from ledgerloom.warehouse.star import Star
from tests.builders import (
    account,
    client,
    day,
    interaction_fact,
    make_star_schema,
    transaction,
)
from tests.comparison import to_tuples, run_sql


@pytest.fixture(params=["medium_data", "large_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def columns(rows: list[tuple]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*rows)]


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)


def mean_squared_error(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return np.mean((probabilities - labels) ** 2)


def test_dormancy_auc_is_comparable_to_recency_and_mse_beats_constant_baseline(
    spark, data_dir
):
    query = f"""
        SELECT client_number, min(age) FILTER (age >= 0) AS silence, min(age) >= 0
        FROM (SELECT client_key, max(full_date) OVER () - 90 - full_date AS age FROM {DATED_TRANSACTIONS})
        JOIN dim_client USING (client_key) GROUP BY 1 HAVING silence <= 180
    """
    client_numbers, recency, is_dormant, probability = columns(
        to_tuples(predict_dormancy(Star.open(spark, data_dir)))
    )
    assert sorted(zip(client_numbers, recency, is_dormant)) == sorted(
        run_sql(query, data_dir)[1]
    )
    assert (
        area_under_curve(probability, is_dormant)
        >= area_under_curve(recency, is_dormant) - 0.05
    )
    assert mean_squared_error(probability, is_dormant) < is_dormant.var()


def test_dormancy_backtest_matches_point_in_time_prediction(spark, small_data):
    star = Star.open(spark, small_data)
    snapshot = Star.open(
        spark, small_data, as_of=star.reference_day() - datetime.timedelta(90)
    )
    backtest = dict(
        to_tuples(predict_dormancy(star), "client_number", "quiet_probability")
    )
    assert dict(
        to_tuples(score_dormancy_risk(snapshot), "client_number", "quiet_probability")
    ) == pytest.approx(backtest)


def test_card_propensity_auc_is_comparable_to_savings_amount_baseline(spark, data_dir):
    query = """
        SELECT client_number, coalesce(avg(abs(amount)) FILTER (product_type = 'Savings'), 0),
               bool_or(product_type = 'Credit Card')
        FROM fact_transaction JOIN dim_product USING (product_key) JOIN dim_client USING (client_key)
        GROUP BY 1 HAVING bool_or(product_type = 'Savings')
    """
    savings_clients = run_sql(query, data_dir)[1]
    avg_amounts = {number: avg_amount for number, avg_amount, _ in savings_clients}
    client_numbers, has_card, probability = columns(
        to_tuples(score_cross_sell_propensity(Star.open(spark, data_dir)))
    )
    assert sorted(zip(client_numbers, has_card)) == sorted(
        (number, label) for number, _, label in savings_clients
    )
    baseline = np.array([avg_amounts[number] for number in client_numbers])
    assert (
        area_under_curve(probability, has_card)
        >= area_under_curve(baseline, has_card) - 0.03
    )


def test_clients_own_card_does_not_leak_into_propensity_score(spark):
    def score_first_client(card_holders) -> float:
        txns = [transaction(key, 1, amount=key) for key in range(40)] + [
            transaction(key, 2) for key in card_holders
        ]
        star = make_star_schema(
            spark, map(client, range(40)), [account(1), account(2, "Credit Card")], txns
        )
        return dict(
            to_tuples(
                score_cross_sell_propensity(star), "client_number", "card_probability"
            )
        )["C000"]

    assert score_first_client(range(25, 40)) == pytest.approx(
        score_first_client([0, *range(25, 40)])
    )


def test_clusters_converge_and_are_no_worse_than_dominant_type_baseline(
    spark, data_dir
):
    count_sql = ", ".join(
        f"count(*) FILTER (transaction_type = '{txn_type}')"
        for txn_type in model.TRANSACTION_TYPES
    )
    query = f"SELECT client_number, [{count_sql}] FROM fact_transaction JOIN dim_client USING (client_key) GROUP BY 1"
    type_counts = {
        number: counts for number, counts in run_sql(query, data_dir)[1] if sum(counts)
    }
    client_numbers, totals, clusters = columns(
        to_tuples(cluster_by_behaviour(Star.open(spark, data_dir)))
    )
    assert dict(zip(client_numbers, totals)) == {
        number: sum(counts) for number, counts in type_counts.items()
    }
    features = (
        np.array([type_counts[number] for number in client_numbers]) / totals[:, None]
    )

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(labels: np.ndarray) -> float:
        return squared_distances(labels)[np.arange(len(labels)), labels].sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert np.mean(squared_distances(clusters).argmin(axis=1) == clusters) >= 0.97
    assert inertia(clusters) <= inertia(
        np.column_stack([features[:, :3], features[:, 3:].sum(axis=1)]).argmax(axis=1)
    )


def test_all_clusters_are_used_when_clients_share_dominant_transaction_type(spark):
    txns = [
        transaction(key, transaction_type=txn_type)
        for key in range(8)
        for txn_type in ["Deposit"] * 9 + ["Fee"] * key
    ]
    clusters_df = cluster_by_behaviour(
        make_star_schema(spark, map(client, range(8)), transactions=txns)
    )
    assert set(to_tuples(clusters_df, "cluster_id")) == {(0,), (1,), (2,), (3,)}


def test_forecast_error_is_bounded_relative_to_recent_mean_baseline(spark, data_dir):
    query = f"""
        SELECT channel, count(*) FILTER (age < 56) / 28
        FROM (SELECT channel, max(full_date) OVER () - full_date AS age FROM {DATED_TRANSACTIONS}) WHERE age >= 28 GROUP BY 1
    """
    baseline = dict(run_sql(query, data_dir)[1])
    channels, dates, actual, forecast = columns(
        to_tuples(forecast_transaction_volume(Star.open(spark, data_dir)))
    )
    daily_counts = Counter(
        run_sql(f"SELECT channel, full_date FROM {DATED_TRANSACTIONS}", data_dir)[1]
    )
    assert actual.tolist() == [daily_counts[pair] for pair in zip(channels, dates)]
    assert len(channels) == 28 * len(baseline) and forecast.min() >= 0
    baseline_error = np.abs(actual - [baseline[channel] for channel in channels]).sum()
    assert (
        np.abs(actual - forecast).sum()
        <= (0.9 if actual.sum() >= 3_000 else 1.25) * baseline_error
    )


def test_forecast_learns_weekly_seasonality_and_ignores_holdout_period(spark):
    dates = [day("2024-01-01") + datetime.timedelta(offset) for offset in range(168)]
    normal_txns = [
        transaction(date=date)
        for date in dates
        for _ in range(20 if date.weekday() == 4 else 5)
    ]
    spike_txns = [transaction(date=dates[-3])] * 300 + [
        transaction(date=dates[-3], channel="New")
    ]
    forecasts = [
        dict(
            to_tuples(
                forecast_transaction_volume(star),
                "forecast_date",
                "forecast_transactions",
            )
        )
        for star in (
            make_star_schema(spark, transactions=normal_txns),
            make_star_schema(spark, transactions=normal_txns + spike_txns),
        )
    ]
    assert forecasts[1] == pytest.approx(forecasts[0])
    assert forecasts[0] == pytest.approx(
        {date: 20 if date.weekday() == 4 else 5 for date in dates[-28:]}, rel=0.15
    )


def test_forecast_uses_full_history(spark):
    recent_txns = [
        transaction(date=day("2026-12-31") - datetime.timedelta(days_ago))
        for days_ago in range(90)
    ]

    def forecast_inactive_channel(txn_count: int) -> float:
        star = make_star_schema(
            spark,
            transactions=recent_txns
            + [transaction(date="2022-01-01", channel="Old")] * txn_count,
        )
        return (
            forecast_transaction_volume(star)
            .filter("channel = 'Old'")
            .agg(F.sum("forecast_transactions"))
            .first()[0]
        )

    assert 0 < 2 * forecast_inactive_channel(1) < forecast_inactive_channel(5)


def test_every_dated_transaction_gets_an_anomaly_score(spark, awkward_data):
    scored_keys = to_tuples(
        transaction_anomaly_scores(Star.open(spark, awkward_data)), "transaction_key"
    )
    assert sorted(scored_keys) == sorted(
        run_sql(f"SELECT transaction_key FROM {DATED_TRANSACTIONS}", awkward_data)[1]
    )


def test_anomaly_scores_rank_confirmed_fraud_above_genuine_transactions(
    spark, large_data
):
    reviews_df = read_table(spark, large_data, model.FRAUD_REVIEWS).dropna(
        subset="confirmed_fraud"
    )
    scores_df = transaction_anomaly_scores(Star.open(spark, large_data)).join(
        reviews_df, "transaction_key"
    )
    assert (
        area_under_curve(
            *columns(to_tuples(scores_df, "anomaly_score", "confirmed_fraud"))
        )
        > 0.6
    )


def test_resolution_mse_is_comparable_to_per_type_rate_baseline(spark, data_dir):
    query = """
        WITH cases AS (
            SELECT *, full_date > max(full_date) OVER () - 180 AS is_test,
                   coalesce(resolved_flag = 'Y', false)::INTEGER AS resolved
            FROM fact_crm_interaction JOIN dim_date USING (date_key)
        )
        SELECT interaction_key, avg(resolved) FILTER (NOT is_test) OVER (PARTITION BY interaction_type), resolved
        FROM cases QUALIFY is_test
    """
    holdout_rows = run_sql(query, data_dir)[1]
    resolution_rates = {key: rate for key, rate, _ in holdout_rows}
    keys, resolved, probability = columns(
        to_tuples(predict_resolution(Star.open(spark, data_dir)))
    )
    assert sorted(zip(keys, resolved)) == sorted(
        (key, label) for key, _, label in holdout_rows
    )
    baseline = np.array([resolution_rates[key] for key in keys])
    assert mean_squared_error(probability, resolved) <= 1.05 * mean_squared_error(
        baseline, resolved
    )


def test_resolution_ignores_holdout_labels_and_scores_unseen_categories(spark):
    def make_interactions(date: str, flags: dict) -> list[dict]:
        return [
            interaction_fact(date=date, interaction_type=kind, resolved_flag=flag)
            for kind, flag in flags.items()
        ]

    train_rows = make_interactions("2023-01-01", {"Easy": "Y", None: "N"})
    holdout_rows = make_interactions("2024-03-05", {"Easy": "N", None: "Y", "New": "Y"})
    predictions_df = predict_resolution(
        make_star_schema(spark, interactions=holdout_rows * 99 + train_rows * 60)
    )
    scores = dict(to_tuples(predictions_df, "interaction_key", "resolve_probability"))
    assert [scores[key] for key in (1, 2, 3)] == pytest.approx([1, 0, 0.5], abs=0.1)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    # A synthetic year of regular spending on a low-value and a high-value account, with three injected anomalies.
    rng = random.Random(2)
    weeks = [day("2024-01-01") + datetime.timedelta(weeks=week) for week in range(52)]
    normal_txns = [
        transaction(
            key, key, date, round(base_amount * rng.uniform(0.7, 1.3)), channel=channel
        )
        for key, base_amount, channel in [(1, 50, "POS"), (2, 5_000, "EFT")]
        for date in weeks
    ]
    anomalous_txns = [
        transaction(1, 1, "2024-06-05", 5_000, channel="POS"),
        transaction(2, 2, "2024-06-05", None, channel="ATM"),
        *[transaction(2, 2, "2024-07-03", 5_000, channel="EFT")] * 6,
    ]
    star = make_star_schema(
        spark,
        accounts=[account(1), account(2)],
        transactions=anomalous_txns + normal_txns,
    )
    scores_df = transaction_anomaly_scores(star)
    ranked = to_tuples(
        scores_df.orderBy(desc("anomaly_score")), "transaction_key", "main_reason"
    )
    assert len(ranked) == len(anomalous_txns + normal_txns)
    assert dict(ranked[:8]) == {1: "amount", 2: "channel"} | dict.fromkeys(
        range(3, 9), "rhythm"
    )


@pytest.mark.parametrize("name", catalog.get_package_jobs("learning"))
def test_jobs_return_finite_scores_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_data, empty_data, name
):
    job = catalog.get_all_jobs()[name]
    result_df = job(spark, awkward_data)
    score_cols = [
        column
        for column, dtype in result_df.dtypes
        if dtype == "double" or column == "cluster_id"
    ]
    values = np.array(to_tuples(result_df, *score_cols), dtype=float)
    assert values.size and np.isfinite(values).all() and values.min() >= 0
    empty_df = job(spark, empty_data)
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
