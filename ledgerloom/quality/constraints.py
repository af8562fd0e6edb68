"""Validate the unique, foreign key and not-null constraints declared in the model."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    when,
)

from ledgerloom import model
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import (
    unpivot_columns,
    count_where,
    frequencies,
    union_by_name,
)

Reader = Callable[[TableSpec], DataFrame]


class ConstraintViolation(Exception):
    """Raised before a write when rows would violate the target table's constraints."""


def violations(
    spec: TableSpec, df: DataFrame, reader: Reader, existing: DataFrame | None = None
) -> DataFrame:
    """Return one row per table constraint: table_name, rule, column_name and the violation count.

    `reader` loads the referenced tables. If `existing` is given, `df` is validated as an append to it.
    """
    checks = []
    if spec.required:
        null_counts = count_where(
            df, {name: col(name).isNull() for name in spec.required}
        )
        checks.append(
            unpivot_columns(null_counts, "column_name", "violations").withColumn(
                "rule", lit("not_null")
            )
        )
    checks += [
        _sum_violations(_count_duplicates(df, existing, name), "unique", name)
        for name in spec.unique
    ]
    checks += [
        _sum_violations(_count_orphans(df, name, spec, reader), "reference", name)
        for name in spec.references
    ]
    return union_by_name(checks).select(
        lit(spec.name).alias("table_name"), "rule", "column_name", "violations"
    )


def require_valid(
    spec: TableSpec,
    df: DataFrame,
    reader: Reader,
    existing: DataFrame | None = None,
    check_widths: bool = False,
) -> None:
    """Raise ConstraintViolation if `df` violates a constraint, including column widths if `check_widths` is set."""
    report = violations(spec, df, reader, existing)
    if check_widths and spec is not model.DIM_DATE:
        report = report.unionByName(width_violations(spec, df))
    failures = report.filter(col("violations") > 0).collect()
    if failures:
        details = ", ".join(
            f"{row.rule}({row.column_name}) by {row.violations} rows"
            for row in failures
        )
        raise ConstraintViolation(f"{spec.name} would break {details}")


def width_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Like `violations`, for strings exceeding their declared width. Parquet accepts them, but an export may not."""
    too_long = {
        field.name: length(field.name) > model.EXTRACT_WIDTHS[field.name]
        for field in spec.schema
        if field.dataType == model.TEXT and field.name in model.EXTRACT_WIDTHS
    }
    counts = unpivot_columns(count_where(df, too_long), "column_name", "violations")
    return counts.select(
        lit(spec.name).alias("table_name"), lit("width").alias("rule"), "*"
    )


def constraint_report(specs: Iterable[TableSpec], reader: Reader) -> DataFrame:
    """Return the violation count for every constraint and column width of the given tables."""
    reports = []
    for spec in specs:
        if spec.key:
            reports.append(violations(spec, reader(spec), reader))
        if spec is not model.DIM_DATE:
            reports.append(width_violations(spec, reader(spec)))
    return union_by_name(reports)


def audit_warehouse(reader: Reader) -> DataFrame:
    """Audit the columns of all five Gold tables."""
    return union_by_name(audit_columns(spec, reader) for spec in model.GOLD_TABLES)


def audit_columns(spec: TableSpec, reader: Reader) -> DataFrame:
    """Return one row per table column, with its metrics and whether it satisfies its constraints."""
    column_name = col("column_name")
    null_count = col("null_count")
    duplicate_count = when(
        column_name.isin(spec.unique),
        col("row_count") - null_count - col("distinct_count"),
    )
    null_violations = when(column_name.isin(*spec.required), null_count)
    df = reader(spec)
    measures = union_by_name(
        _column_measures(df, name, spec, reader) for name in spec.columns
    )
    return measures.select(
        *measures.drop("dangling_rows").columns,
        duplicate_count.alias("repeated_values"),
        "dangling_rows",
    ).withColumn(
        "passed",
        greatest("repeated_values", "dangling_rows", null_violations, lit(0)) == 0,
    )


def _column_measures(
    df: DataFrame, name: str, spec: TableSpec, reader: Reader
) -> DataFrame:
    """Compute a column's metrics from its value counts, so it is scanned once and no rows are replicated."""
    value = col("value")
    value_counts = frequencies(df, [col(name).alias("value")], "rows")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    orphan_count = lit(None).cast(model.LONG)
    if parent := spec.references.get(name):
        parent_keys = (
            reader(parent)
            .select(col(parent.key).alias("value"), lit(True).alias("found"))
            .distinct()
        )
        value_counts = value_counts.join(parent_keys, "value", "left")
        orphan_count = count_rows_where(value.isNotNull() & col("found").isNull())
    is_text = spec.schema[name].dataType == model.TEXT
    return value_counts.agg(
        lit(spec.name).alias("table_name"),
        lit(name).alias("column_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        (F.max(length(value)) if is_text else lit(None).cast(model.INT)).alias(
            "max_length"
        ),
        orphan_count.alias("dangling_rows"),
    )


def _count_duplicates(
    df: DataFrame, existing: DataFrame | None, name: str
) -> DataFrame:
    """Count, per value, the rows in `df` that duplicate another row in `df` or `existing`."""
    values = df.select(name, lit(1).alias("added"))
    if existing is not None:
        # New surrogate keys are greater than existing ones, so this filter lets Parquet skip the whole table.
        candidates = existing.filter(col(name) >= df.agg(F.min(name)).scalar())
        values = values.unionByName(candidates.select(name, lit(0).alias("added")))
    return (
        values.dropna()
        .groupBy(name)
        .agg(least(F.sum("added"), count("*") - 1).alias("offending"))
    )


def _count_orphans(
    df: DataFrame, name: str, spec: TableSpec, reader: Reader
) -> DataFrame:
    """Count the rows for each foreign key value that is missing from the referenced table."""
    parent = spec.references[name]
    parent_keys = reader(parent).select(col(parent.key).alias(name))
    return frequencies(df.select(name).dropna(), [name], "offending").join(
        parent_keys, name, "left_anti"
    )


def _sum_violations(violation_counts: DataFrame, rule: str, name: str) -> DataFrame:
    return violation_counts.agg(
        lit(rule).alias("rule"),
        lit(name).alias("column_name"),
        coalesce(F.sum("offending"), lit(0)).alias("violations"),
    )
