"""Predict which recently active customers will become dormant."""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from ledgerloom import model
from ledgerloom.analytics.service import is_resolved
from ledgerloom.learning.classifier import fit_classifier
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star

# Trailing windows for transaction counts, in days before the snapshot.
_WINDOWS = (30, 90, 180, 365)
FEATURES = (
    "days_since_last",
    "log_days_since_last",
    "log_missed_transactions",
    "log_days_observed",
    *(f"log_transactions_{days}" for days in _WINDOWS),
    "log_open_complaints",
)


def predict_dormancy(
    star: Star, horizon: int = 90, lookback: int = 180, training_snapshots: int = 4
) -> DataFrame:
    """Backtest dormancy `horizon` days before the reference date, returning probabilities and actual outcomes.

    Covers customers who transacted in the `lookback` days up to that cutoff. The model is trained on earlier
    snapshots whose labels were known by the cutoff, so no future data leaks into the predictions.

    `training_snapshots` limits the training set to one labelled row per active customer at each of that many
    snapshots, spaced `horizon` days apart. Features cover the 365 days before each snapshot, or `lookback`
    days if that is longer. All active customers are scored.
    """
    return _predict(star, horizon, horizon, lookback, training_snapshots)


def score_dormancy_risk(
    star: Star, horizon: int = 90, lookback: int = 180, training_snapshots: int = 4
) -> DataFrame:
    """Predict each active customer's probability of not transacting for `horizon` days after the reference date."""
    return _predict(star, 0, horizon, lookback, training_snapshots).drop("went_quiet")


def _predict(
    star: Star,
    cutoff_offset_days: int,
    horizon: int,
    lookback: int,
    training_snapshots: int,
) -> DataFrame:
    cutoff = star.reference_day() - datetime.timedelta(cutoff_offset_days)
    snapshots = [
        cutoff - datetime.timedelta(horizon * step)
        for step in range(training_snapshots + 1)
    ]
    examples = materialize(
        _build_examples(star, snapshots, horizon, lookback), "dormancy-examples"
    )
    featurizer = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = fit_classifier(
        examples.filter(col("snapshot") < cutoff),
        "went_quiet",
        featurizer,
        prior_rows=3,
    )
    scored = classifier.score(
        examples.filter(col("snapshot") == cutoff), "quiet_probability"
    )
    return scored.select(
        "client_number", "days_since_last", "went_quiet", "quiet_probability"
    )


def _build_examples(
    star: Star, snapshots: list[datetime.date], horizon: int, lookback: int
) -> DataFrame:
    """Build one row per snapshot and recently active client, with point-in-time features and the dormancy label."""
    age_days = col("age")
    max_age_days = max(lookback, *_WINDOWS)

    def group_by_client_snapshot(facts: DataFrame, min_age_days: int) -> GroupedData:
        return (
            star.dated(facts)
            .withColumn("snapshot", explode(lit(snapshots)))
            .withColumn("age", datediff("snapshot", "full_date"))
            .filter(age_days.between(min_age_days, max_age_days))
            .groupBy("client_key", "snapshot")
        )

    activity = group_by_client_snapshot(star.transactions, -horizon).agg(
        F.min(when(age_days >= 0, age_days)).alias("days_since_last"),
        F.max(age_days).alias("days_observed"),
        count_if(age_days >= 0).alias("transactions"),
        *(
            log1p(count_if(age_days.between(0, days))).alias(f"log_transactions_{days}")
            for days in _WINDOWS
        ),
        (F.min(age_days) >= 0).alias("went_quiet"),
    )
    open_complaints = star.interactions.filter(
        (col("interaction_type") == model.COMPLAINT) & ~is_resolved()
    )
    complaint_stats = group_by_client_snapshot(open_complaints, 0).agg(
        log1p(count("*")).alias("log_open_complaints")
    )

    days_inactive = col("days_since_last")
    daily_rate = col("transactions") / (
        col("days_observed") - days_inactive + _WINDOWS[0]
    )
    return (
        activity.filter(days_inactive <= lookback)
        .join(complaint_stats, ["client_key", "snapshot"], "left")
        .join(star.clients.select("client_key", "client_number"), "client_key")
        .fillna(0, "log_open_complaints")
        .withColumns(
            {
                "log_days_since_last": log1p(days_inactive),
                "log_missed_transactions": log1p(days_inactive * daily_rate),
                "log_days_observed": log1p("days_observed"),
            }
        )
        .select("client_number", "snapshot", "went_quiet", *FEATURES)
    )
