"""Machine learning jobs that run on the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import (
    anomalies,
    clusters,
    cross_sell,
    dormancy,
    forecast,
    resolution,
)
from ledgerloom.warehouse.star import Star


def predict_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest dormancy predictions for recently active customers on the last 90 days of data."""
    return dormancy.predict_dormancy(Star.open(spark, data_dir))


def dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active customer's probability of making no transactions in the next 90 days."""
    return dormancy.score_dormancy_risk(Star.open(spark, data_dir))


def cross_sell_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each Savings customer's propensity to also hold a Credit Card."""
    return cross_sell.score_cross_sell_propensity(Star.open(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by transaction type mix."""
    return clusters.cluster_by_behaviour(Star.open(spark, data_dir))


def forecast_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily transaction forecasts per channel on the last four weeks of data."""
    return forecast.forecast_transaction_volume(Star.open(spark, data_dir))


def predict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution probability of each CRM interaction in the last 180 days."""
    return resolution.predict_resolution(Star.open(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction for anomalies against its account's amounts, channels and daily frequency."""
    return anomalies.transaction_anomaly_scores(Star.open(spark, data_dir))
