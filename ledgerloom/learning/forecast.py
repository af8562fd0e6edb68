"""Forecast daily transaction counts per channel from trend and seasonality."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    lit,
    posexplode,
    sequence,
    transform,
)

from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.calendar import Calendar
from ledgerloom.warehouse.star import Star

# Half-lives for exponential time decay. Seasonality changes slowly, while a channel's level changes quickly.
SHAPE_HALF_LIFE_DAYS = 2 * 365
LEVEL_HALF_LIFE_DAYS = 21
# L2 penalty strength, in transactions. Shrinks coefficients towards 0 when there is little data.
PRIOR_TRANSACTIONS = 25


def forecast_transaction_volume(star: Star, test_days: int = 28) -> DataFrame:
    """Backtest the last `test_days` days, returning actual and forecast daily transaction counts per channel.

    A Poisson regression on earlier bank-wide daily totals estimates the trend and the day-of-week, day-of-month
    (payday) and month effects. All channels share these, which keeps low-volume forecasts stable, and each
    scales them to its own level. Effects and levels both use the full history with exponential time decay.
    """
    test_end = star.reference_day()
    test_start = test_end - datetime.timedelta(test_days - 1)
    date_col = col("full_date")
    daily_counts = materialize(
        frequencies(star.dated(star.transactions), ["channel", "full_date"], "actual"),
        "daily",
    )
    history = daily_counts.filter(date_col < test_start)

    relative_volumes = _forecast_relative_volumes(history, test_start, test_end)
    weighted_volume = F.sum(
        col("actual") * _decay_weight(test_start, LEVEL_HALF_LIFE_DAYS)
    )
    forecasts = (
        history.groupBy("channel")
        .agg(weighted_volume.alias("recent"))
        .select("*", posexplode(lit(relative_volumes)).alias("offset", "relative"))
        .select(
            "channel",
            date_add(lit(test_start), "offset").alias("full_date"),
            (col("recent") * col("relative")).alias("forecast"),
        )
    )
    return (
        union_by_name([forecasts, daily_counts.filter(date_col >= test_start)])
        .groupBy("channel", date_col.alias("forecast_date"))
        .agg(
            coalesce(F.sum("actual"), lit(0)).alias("actual_transactions"),
            F.sum("forecast").alias("forecast_transactions"),
        )
        .dropna(subset="forecast_transactions")
    )


def _forecast_relative_volumes(
    history: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> list[float]:
    """Return daily forecasts in date order, divided by the decay-weighted sum of fitted historical volumes."""
    date_col = col("full_date")
    days_before = datediff(lit(start_date), date_col)
    weight = _decay_weight(start_date, SHAPE_HALF_LIFE_DAYS)
    totals = history.groupBy("full_date").agg(F.sum("actual").alias("label"))
    history_start, weighted_total = totals.agg(
        F.min(date_col), F.sum(col("label") * weight)
    ).first()
    if not weighted_total:
        return [0.0] * ((end_date - start_date).days + 1)

    years = days_before / 365
    seasonal_features = [
        _one_hot("day_of_week", 7),
        _one_hot("day_number", 31),
        _one_hot("month_number", 12),
    ]
    features = array_to_vector(concat(array(years, years**2), *seasonal_features))
    calendar_df = (
        Calendar(history_start, end_date)
        .days(history.sparkSession)
        .withColumn("features", features)
    )
    train_df = (
        calendar_df.filter(days_before > 0)
        .join(totals, "full_date", "left")
        .fillna(0, "label")
    )
    estimator = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=PRIOR_TRANSACTIONS / weighted_total,
        tol=1e-4,
    )
    predictions = estimator.fit(train_df.withColumn("weight", weight)).transform(
        calendar_df
    )

    expected = sorted(
        predictions.select(
            date_col, "prediction", _decay_weight(start_date, LEVEL_HALF_LIFE_DAYS)
        ).collect()
    )
    level = sum(volume * decay for date, volume, decay in expected if date < start_date)
    return [volume / level for date, volume, _ in expected if date >= start_date]


def _decay_weight(as_of: datetime.date, half_life_days: int) -> Column:
    return F.pow(0.5, datediff(lit(as_of), "full_date") / half_life_days)


def _one_hot(col_name: str, size: int) -> Column:
    return transform(
        sequence(lit(1), lit(size)),
        lambda value: (value == col(col_name)).cast("double"),
    )
