"""Counts of missing and unparseable values across the extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from ledgerloom import model
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import parse_money
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.frames import unpivot_columns
from ledgerloom.profiling.tallies import Measure, count_measure, totals


def missing(columns: Sequence[str]) -> dict[str, Column]:
    """Build checks for values that are null, empty or only spaces."""
    return {f"missing_{name}": is_blank(name) for name in columns}


def invalid_dates(columns: Sequence[str] = model.DATE_COLUMNS) -> dict[str, Column]:
    """Build checks for non-blank values that are not valid yyyy-MM-dd dates."""
    return {
        f"invalid_{name}": ~is_blank(name) & parse_date(name).isNull()
        for name in columns
    }


def invalid_numbers(columns: Sequence[str] = model.MONEY_COLUMNS) -> dict[str, Column]:
    """Build checks for non-blank monetary values that cannot be parsed."""
    return {
        f"invalid_{name}": ~is_blank(name) & parse_money(name).isNull()
        for name in columns
    }


def events_before_signup() -> dict[str, Column]:
    """Build the check for rows whose event date precedes their signup date."""
    return {
        "events_before_signup": parse_date("event_date") < parse_date("signup_date")
    }


def all_checks() -> dict[str, Column]:
    """Return all row-level checks by name, as predicates that are true for failing rows."""
    return {
        **missing(["client_number", *model.CLIENT_ATTRIBUTES]),
        **invalid_dates(),
        **invalid_numbers(),
        **events_before_signup(),
    }


def row_count(extract: DataFrame) -> DataFrame:
    return extract.agg(count("*").alias("total_rows"))


def distinct_clients(extract: DataFrame) -> DataFrame:
    """Return the exact distinct count of raw client numbers (case- and whitespace-sensitive)."""
    return extract.agg(count_distinct("client_number").alias("distinct_clients"))


def scorecard_measures() -> dict[str, Measure]:
    return {
        "total_rows": count_measure(),
        **{name: count_measure(check) for name, check in all_checks().items()},
    }


def scorecard(checked: DataFrame, by_client: DataFrame | None = None) -> DataFrame:
    """Return all counts as (measure, row_count) rows. Each input may be the raw or pre-aggregated extract.

    The distinct client count is computed separately, because a single aggregation would shuffle every counter once
    per client. Pass `by_client` as its source if `checked` has no client numbers.
    """
    counts_df = checked.agg(*totals(checked, scorecard_measures()))
    return unpivot_columns(counts_df, "measure", "row_count").unionByName(
        unpivot_columns(
            distinct_clients(checked if by_client is None else by_client),
            "measure",
            "row_count",
        )
    )
