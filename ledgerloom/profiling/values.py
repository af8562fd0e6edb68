"""Profile value distributions, ranges and formats of the extract's columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    length,
    lit,
    struct,
    trim,
)

from ledgerloom import model
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.events import event_kind, is_event
from ledgerloom.functions.money import parse_money, percentage
from ledgerloom.functions.text import shape_of
from ledgerloom.operators.frames import frequencies
from ledgerloom.profiling.tallies import (
    Measure,
    row_frequencies,
    row_total,
    count_measure,
    totals,
)

FORMATTED_COLUMNS = (
    "client_number",
    "account_number",
    "mobile_number",
    *model.DATE_COLUMNS,
    "amount",
)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count for each raw value of a column, most frequent first."""
    return frequencies(df, [column], "row_count").orderBy(desc("row_count"), column)


def value_frequencies(extract: DataFrame) -> DataFrame:
    """Compute frequencies of event types, genders, provinces and transaction channels in a single pass."""
    columns = ["event_type", "gender", "province", "channel"]
    combinations = row_frequencies(extract, columns, "rows").withColumn(
        "is_transaction", is_event(model.TRANSACTION)
    )
    return (
        combinations.unpivot(
            ["rows", "is_transaction"], columns, "column_name", "raw_value"
        )
        .filter((col("column_name") != "channel") | col("is_transaction"))
        .groupBy("column_name", "raw_value")
        .agg(F.sum("rows").alias("row_count"))
    )


def date_measures(columns: Sequence[str] = model.DATE_COLUMNS) -> dict[str, Measure]:
    bounds = {"earliest": F.min, "latest": F.max}
    return {
        f"{bound}_{name}": Measure(parse_date(name), agg)
        for name in columns
        for bound, agg in bounds.items()
    }


def amount_measures() -> dict[str, Measure]:
    amount = parse_money("amount")
    return {
        "positive_amounts": count_measure(amount > 0),
        "negative_amounts": count_measure(amount < 0),
        "zero_amounts": count_measure(amount == 0),
        "minimum_amount": Measure(amount, F.min),
        "maximum_amount": Measure(amount, F.max),
    }


def event_summary(extract: DataFrame) -> DataFrame:
    """Return the row count, distinct key counts and valid date range for each raw event type."""
    min_date, max_date = totals(extract, date_measures(["event_date"]))
    return (
        extract.groupBy("event_type")
        .agg(
            row_total(extract).alias("total_rows"),
            count_distinct("client_number").alias("distinct_clients"),
            count_distinct("account_number").alias("distinct_accounts"),
            min_date.alias("first_event_date"),
            max_date.alias("last_event_date"),
        )
        .orderBy("event_type")
    )


def date_ranges(
    extract: DataFrame, columns: Sequence[str] = model.DATE_COLUMNS
) -> DataFrame:
    """Return one row with the earliest and latest valid value of each date column, including outliers."""
    return extract.agg(*totals(extract, date_measures(columns)))


def enrollment_mix(extract: DataFrame) -> DataFrame:
    """Count enrollments by product type and account status."""
    columns = ["product_type", "account_status"]
    return row_frequencies(
        extract.filter(is_event(model.ENROLLMENT)), columns, "enrollment_count"
    ).orderBy(columns)


def interaction_mix(extract: DataFrame) -> DataFrame:
    """Count CRM interactions by channel, type and resolved flag."""
    columns = ["channel", "interaction_type", "resolved_flag"]
    interactions = extract.filter(is_event(model.CRM_INTERACTION))
    return row_frequencies(interactions, columns, "interaction_count").orderBy(columns)


def amount_signs(extract: DataFrame) -> DataFrame:
    """Summarize amount signs and range per transaction type. Unparseable amounts count only toward the total."""
    return (
        extract.filter(is_event(model.TRANSACTION))
        .groupBy("transaction_type")
        .agg(
            row_total(extract).alias("transaction_count"),
            *totals(extract, amount_measures()),
        )
        .orderBy("transaction_type")
    )


def missing_by_event(extract: DataFrame) -> DataFrame:
    """Return the missing-value rate and maximum length of every column, per event kind."""

    def column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_rows"),
            count_if(trim(name) == "").alias("empty_rows"),
            F.max(length(name)).alias("max_length"),
        )

    stats_by_kind = extract.groupBy(event_kind().alias("event_kind")).agg(
        count("*").alias("total_rows"),
        array(*map(column_stats, model.EXTRACT_COLUMNS)).alias("columns"),
    )
    missing_pct = percentage(
        col("null_rows") + col("empty_rows"), col("total_rows")
    ).alias("missing_pct")
    return stats_by_kind.select("event_kind", "total_rows", inline("columns")).select(
        "event_kind",
        "column_name",
        "total_rows",
        "null_rows",
        "empty_rows",
        missing_pct,
        "max_length",
    )


def value_formats(
    extract: DataFrame, columns: Sequence[str] = FORMATTED_COLUMNS
) -> DataFrame:
    """Return each column's format patterns, with their frequency and minimum value as an example.

    Values are pre-aggregated because min() on strings forces a sort, which is cheaper on fewer rows.
    """
    values = extract.unpivot([], list(columns), "column_name", "value").dropna()
    return (
        frequencies(values, ["column_name", "value"], "rows")
        .groupBy("column_name", shape_of("value").alias("shape"))
        .agg(F.sum("rows").alias("row_count"), F.min("value").alias("example_value"))
    )
