"""DuckDB SQL equivalents of the data quality jobs."""

from ledgerloom import model
from ledgerloom.functions.sql import (
    IS_ENROLLMENT,
    IS_INTERACTION,
    IS_TRANSACTION,
    NET_VALUE,
    expand_template,
    parse_money,
    month_of,
    in_calendar_range,
    percentage,
    trim_to_null,
    parse_date,
)
from ledgerloom.model import TableSpec
from ledgerloom.profiling.sql import ALL_CHECK_COUNTS
from ledgerloom.warehouse import sql as warehouse

GATE_BATCH_LOAD = f"""
    WITH delivered AS (
        SELECT *, {trim_to_null("client_number")} AS client, {parse_date("event_date")} AS event_day,
               if({IS_ENROLLMENT}, {trim_to_null("account_number")}, NULL) AS enrolled,
               ({IS_TRANSACTION} OR {IS_INTERACTION}) AND client IS NOT NULL AS needs_date,
               count(enrolled) OVER (PARTITION BY batch_date, enrolled) AS enrollments,
               max(signup_date) OVER (PARTITION BY batch_date, client) AS signup
        FROM activity_batches
    )
    SELECT batch_date, count(*) AS row_count,
           count(DISTINCT enrolled) FILTER (enrollments > 1) AS repeated_accounts,
           count(*) FILTER (needs_date AND event_day IS NULL) AS undated_events,
           count(*) FILTER (needs_date AND NOT {in_calendar_range("event_day")}) AS events_off_calendar,
           count(DISTINCT client) FILTER (NOT {in_calendar_range(parse_date("signup"))}) AS signups_off_calendar,
           repeated_accounts + undated_events + events_off_calendar + signups_off_calendar = 0 AS accepted
    FROM delivered GROUP BY 1
"""

BATCH_DRIFT = f"""
    WITH tallies AS (UNPIVOT (
        SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS place, count(*) AS n, {ALL_CHECK_COUNTS},
               count(*) FILTER (NOT ({IS_ENROLLMENT} OR {IS_TRANSACTION} OR {IS_INTERACTION})) AS unknown_event_type
        FROM activity_batches GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (batch_date, place, n)) INTO NAME measure VALUE x),
    compared AS (
        SELECT t.batch_date, t.measure, t.n, t.x, sum(e.n) AS m, sum(e.x) AS y
        FROM tallies t LEFT JOIN tallies e ON e.measure = t.measure AND t.place - e.place BETWEEN 1 AND 8 GROUP BY ALL
    )
    SELECT batch_date, measure, n AS total_rows, x AS failing_rows,
           {percentage("x", "n")} AS failing_pct, {percentage("y", "m")} AS usual_pct,
           coalesce((x * m - y * n) ** 2 * (n + m) > 16 * n * m * (x + y) * (n + m - x - y)
                    AND greatest(x * m, y * n) >= 2 * least(x * m, y * n), false) AS drifted
    FROM compared
"""


def _duplicate_count(name: str) -> str:
    return f"count({name}) - count(DISTINCT {name})"


def _orphan_count(name: str, parent: TableSpec) -> str:
    return f"count({name}) FILTER ({name} NOT IN (SELECT p.{parent.key} FROM {parent.name} p))"


def _column_audit(spec: TableSpec, name: str) -> str:
    max_length = (
        f"max(length({name}))" if spec.schema[name].dataType == model.TEXT else "NULL"
    )
    duplicate_count = _duplicate_count(name) if name in spec.unique else "NULL"
    orphan_count = (
        _orphan_count(name, spec.references[name])
        if name in spec.references
        else "NULL"
    )
    return f"""
        SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               CAST({max_length} AS INTEGER) AS max_length, CAST({duplicate_count} AS BIGINT) AS repeated_values,
               CAST({orphan_count} AS BIGINT) AS dangling_rows
        FROM {spec.name}
    """


VERIFY_WAREHOUSE = f"""
    SELECT *, coalesce(repeated_values, 0) = 0 AND coalesce(dangling_rows, 0) = 0 AND NOT (
                  null_count > 0 AND (table_name = 'dim_date' OR column_name IN ('client_number', 'account_number')
                                      OR suffix(column_name, '_key') AND column_name <> 'signup_date_key')
              ) AS passed
    FROM ({" UNION ALL ".join(_column_audit(spec, name) for spec in model.GOLD_TABLES for name in spec.columns)})
"""


def _constraint_counts(spec: TableSpec, source: str) -> str:
    text_columns = [field.name for field in spec.schema if field.dataType == model.TEXT]
    counts = [
        *(("not_null", name, f"count(*) - count({name})") for name in spec.required),
        *(("unique", name, _duplicate_count(name)) for name in spec.unique),
        *(
            ("reference", name, _orphan_count(name, parent))
            for name, parent in spec.references.items()
        ),
        *(
            ("width", name, f"count(*) FILTER (length({name}) > {width})")
            for name, width in model.EXTRACT_WIDTHS.items()
            if name in text_columns
        ),
    ]
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{name}' AS column_name, {count} AS violations "
        f"FROM {source}"
        for rule, name, count in counts
    )


CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        _constraint_counts(model.STG_CLIENT, f"({warehouse.CLIENT_SURVIVORSHIP})"),
        _constraint_counts(model.STG_PRODUCT, f"({warehouse.ROUTE_ENROLLMENTS})"),
        _constraint_counts(model.STG_TRANSACTION, f"({warehouse.ROUTE_TRANSACTIONS})"),
        _constraint_counts(
            model.STG_INTERACTION, f"({warehouse.ROUTE_CRM_INTERACTIONS})"
        ),
        *(_constraint_counts(spec, spec.name) for spec in model.GOLD_TABLES),
    ]
)

_HAS_INVALID_MONEY = expand_template(
    f"{trim_to_null('@')} IS NOT NULL AND {parse_money('@')} IS NULL",
    model.MONEY_COLUMNS,
    " OR ",
)
FLAG_EXTRACT_ROWS = f"""
    WITH counted AS (
        SELECT *, count({trim_to_null("account_number")}) FILTER ({IS_ENROLLMENT})
                      OVER (PARTITION BY {trim_to_null("account_number")}) AS enrollments
        FROM activity_extract
    )
    SELECT * EXCLUDE (enrollments), concat_ws(',',
        if({trim_to_null("client_number")} IS NULL, 'no_client', NULL),
        if({IS_ENROLLMENT} OR {IS_TRANSACTION} OR {IS_INTERACTION}, NULL, 'unknown_event'),
        if({parse_date("event_date")} IS NULL, 'bad_event_date', NULL),
        if({parse_date("event_date")} < {parse_date("signup_date")}, 'before_signup', NULL),
        if({_HAS_INVALID_MONEY}, 'bad_money', NULL),
        if({IS_ENROLLMENT} AND enrollments > 1, 'repeated_account', NULL),
        if({IS_TRANSACTION} AND enrollments = 0, 'orphan_account', NULL)
    ) AS findings
    FROM counted WHERE findings <> ''
"""

RECONCILE_TRANSACTIONS = f"""
    SELECT CASE WHEN client_number IS NULL THEN 'no_client'
                WHEN {in_calendar_range("event_day")} IS NOT TRUE THEN 'bad_date'
                WHEN client_key IS NULL THEN 'client_not_stored'
                WHEN is_stored THEN 'already_stored'
                WHEN is_orphan THEN 'new_on_unknown_account' ELSE 'new' END AS outcome,
           if({in_calendar_range("event_day")}, {month_of("event_day")}, NULL) AS month_start,
           count(*) AS row_count, {NET_VALUE} AS net_value
    FROM ({warehouse.keyed_transactions("activity_extract")}) GROUP BY 1, 2
"""

LATE_ENROLLMENTS = f"""
    WITH delivered AS (
        SELECT {trim_to_null("account_number")} AS account, batch_date, event_type,
               min(batch_date) FILTER ({IS_ENROLLMENT}) OVER (PARTITION BY account) AS enrolled_batch
        FROM activity_batches
    )
    SELECT account AS account_number, min(batch_date) AS first_seen_batch, enrolled_batch,
           CAST(enrolled_batch - first_seen_batch AS INTEGER) AS days_waited, count(*) AS early_rows
    FROM delivered ANTI JOIN dim_product ON account = dim_product.account_number
    WHERE account IS NOT NULL AND {IS_TRANSACTION} AND (enrolled_batch IS NULL OR batch_date < enrolled_batch)
    GROUP BY account, enrolled_batch
"""
