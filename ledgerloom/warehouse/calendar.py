"""The warehouse's valid date range and the corresponding date dimension."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    year,
)

from ledgerloom.functions.dates import date_key


@dataclass(frozen=True)
class Calendar:
    """The date range from `start` to `end`, inclusive."""

    start: datetime.date = datetime.date(2022, 1, 1)
    end: datetime.date = datetime.date(2026, 12, 31)

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before it starts on {self.start}"
            )

    def covers(self, key: Column) -> Column:
        """Return whether a date key is within the calendar's range, or null for a null key."""
        return key.between(date_key(lit(self.start)), date_key(lit(self.end)))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with English day and month names and Sunday as weekday 1."""
        day = date_add(lit(self.start), col("id").cast("int"))
        return spark.range((self.end - self.start).days + 1, numPartitions=1).select(
            date_key(day).alias("date_key"),
            day.alias("full_date"),
            dayofmonth(day).alias("day_number"),
            month(day).alias("month_number"),
            date_format(day, "MMMM").alias("month_name"),
            quarter(day).alias("quarter_number"),
            year(day).alias("year_number"),
            dayofweek(day).alias("day_of_week"),
            date_format(day, "EEEE").alias("day_name"),
        )

    def missing_days(self, dim_date_df: DataFrame) -> DataFrame:
        """Return the date dimension rows missing from `dim_date_df`."""
        return self.days(dim_date_df.sparkSession).join(
            dim_date_df, "date_key", "left_anti"
        )


DEFAULT_CALENDAR = Calendar()
