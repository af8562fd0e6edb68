"""Customer demographics, signup trends and record completeness."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    lit,
    trunc,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerloom.functions.dates import completed_years, month_index, month_labels
from ledgerloom.functions.labels import any_of, first_matching_label
from ledgerloom.functions.money import percentage, ratio
from ledgerloom.operators.frames import unpivot_columns, count_where, frequencies
from ledgerloom.warehouse.star import Star

# Attributes required for a customer record to be complete.
EXPECTED_ATTRIBUTES = (
    "email",
    "mobile_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "province",
    "city",
)


def customers_by_province(star: Star) -> DataFrame:
    """Return the customer count and share of total per province, largest first."""
    total_customers = star.clients.agg(count("*")).scalar()
    return (
        frequencies(star.clients, ["province"], "customers")
        .withColumn("share_pct", percentage(col("customers"), total_customers))
        .orderBy(desc("customers"), "province")
    )


def age_distribution(
    star: Star,
    edges: Sequence[int] = (25, 35, 45, 55, 65),
    unknown_label: str | None = None,
) -> DataFrame:
    """Count customers per age band at the reference date, youngest first. Each edge is an inclusive lower bound.

    Customers with a null age fall into the oldest band unless `unknown_label` names a separate band for them.
    """
    age = col("age")
    bands = {
        f"Under {edges[0]}": age < edges[0],
        **{f"{low}-{high - 1}": age < high for low, high in pairwise(edges)},
        **({unknown_label: age.isNull()} if unknown_label else {}),
    }
    return (
        star.clients.select(completed_years("date_of_birth", star.as_of).alias("age"))
        .groupBy(first_matching_label(bands, f"{edges[-1]}+").alias("age_band"))
        .agg(count("*").alias("customers"), F.min(age).alias("youngest"))
        .orderBy(asc_nulls_last("youngest"))
        .drop("youngest")
    )


def monthly_signups(star: Star, years: int = 2) -> DataFrame:
    """Count signups per month over the `years` up to the latest signup. The first and last months may be partial."""
    signups = frequencies(
        _get_recent_signups(star, years),
        [trunc("signup_date", "month").alias("month")],
        "signups",
    )
    return signups.orderBy("month").select(*month_labels("month"), "signups")


def compute_signup_trend(
    star: Star, years: int = 2, flat_threshold_pct: int = 1
) -> DataFrame:
    """Fit a least-squares trend to signups over the complete months in the `years` up to the latest signup.

    The trend is flat if the absolute slope is at most `flat_threshold_pct` percent of the monthly mean. With months
    numbered 0 to n - 1, the slope is (12 Sxy - 6 (n - 1) Sy) / (n (n^2 - 1)). Months without signups contribute
    nothing to Sxy or Sy, so the slope can be computed exactly from those two integer sums.
    """
    first_month = month_index(date_sub("window_start", 1)) + 1
    last_month = month_index(date_add("window_end", 1)) - 1
    month = month_index("signup_date")
    x = when(month.between(first_month, last_month), month - first_month)
    sums = _get_recent_signups(star, years).agg(
        coalesce(F.max(last_month - first_month + 1), lit(0)).alias("n"),
        count(x).alias("sy"),
        coalesce(F.sum(x), lit(0)).alias("sxy"),
    )
    n, sy = col("n"), col("sy")
    slope_numerator = 12 * col("sxy") - 6 * (n - 1) * sy
    is_flat = 100 * F.abs(slope_numerator) <= flat_threshold_pct * sy * (n * n - 1)
    result_type = DecimalType(18, 4)
    return sums.select(
        n.alias("complete_months"),
        ratio(sy, n, result_type).alias("mean_signups"),
        ratio(slope_numerator, n * (n * n - 1), result_type).alias("slope"),
        when(
            n > 0,
            first_matching_label({"flat": is_flat, "up": slope_numerator > 0}, "down"),
        ).alias("direction"),
    )


def quality_problems(star: Star) -> DataFrame:
    """Count customers per data quality problem. The any_problem row counts those with at least one."""
    problems = {f"missing_{name}": col(name).isNull() for name in EXPECTED_ATTRIBUTES}
    problems["unknown_gender"] = col("gender") == "U"
    counts = count_where(
        star.clients, {**problems, "any_problem": any_of(problems.values())}
    )
    return unpivot_columns(counts, "problem", "customers")


def _get_recent_signups(star: Star, years: int) -> DataFrame:
    """Return signups in the `years` up to the latest signup, with the window's start and end dates on each row."""
    signups = star.clients_with_signup.select("signup_date")
    return (
        signups.withColumn("window_end", signups.agg(F.max("signup_date")).scalar())
        .withColumn("window_start", add_months("window_end", -12 * years))
        .filter(col("signup_date") >= col("window_start"))
    )
