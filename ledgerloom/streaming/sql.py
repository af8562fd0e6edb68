"""DuckDB reference queries for each streaming job's expected output after all batches are processed."""

from ledgerloom.analytics.sql import CLIENTS, KNOWN_ACCOUNTS, segment_at
from ledgerloom.functions.sql import (
    IS_ENROLLMENT,
    IS_INTERACTION,
    IS_TRANSACTION,
    NET_VALUE,
    parse_money,
    month_of,
    in_calendar_range,
    ratio,
    trimmed,
    parse_date,
)
from ledgerloom.warehouse import sql as warehouse

_TRANSACTIONS = f"({warehouse.transactions('activity_batches', 'batch_date,')})"
_TRIMMED_TRANSACTIONS = f"""(
    SELECT {trimmed("client_number")} AS client_number, {trimmed("account_number")} AS account_number,
           {parse_date("event_date")} AS event_day, {parse_money("amount")} AS amount
    FROM activity_batches WHERE {IS_TRANSACTION}
)"""

STREAM_ROUTE_EVENTS = f"""
    SELECT batch_date,
           CASE WHEN {IS_ENROLLMENT} THEN 'stg_dim_product' WHEN {IS_TRANSACTION} THEN 'stg_fact_transaction'
                WHEN {IS_INTERACTION} THEN 'stg_fact_crm_interaction' ELSE 'unrouted' END AS staging_table,
           count(*) AS row_count, min({parse_date("event_date")}) AS first_event_date,
           max({parse_date("event_date")}) AS last_event_date
    FROM activity_batches GROUP BY 1, 2
"""

STREAM_CLIENT_UPSERT = f"""
    SELECT client_number, first_name, last_name, email, mobile_number, province, city,
           min(batch_date) OVER (PARTITION BY client_number) AS first_batch, batch_date AS last_batch
    FROM ({warehouse.clients("activity_batches", "batch_date,")})
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY client_number)
"""

STREAM_CRM_DEDUP = f"""
    SELECT client_number, event_day AS interaction_date, channel, interaction_type, resolved_flag
    FROM ({warehouse.interactions("activity_batches")})
    WHERE client_number IS NOT NULL AND {in_calendar_range("event_day")}
"""

STREAM_LOAD_TRANSACTIONS = f"""
    SELECT batch_date, client_key, product_key, date_key, transaction_type, channel, amount
    FROM ({warehouse.keyed_transactions("activity_batches", "batch_date,")}) WHERE is_loadable AND NOT is_stored
    QUALIFY batch_date = min(batch_date) OVER (
        PARTITION BY client_key, product_key, date_key, transaction_type, channel, coalesce(amount, 0)
    )
"""

STREAM_MONTHLY_VALUE = f"""
    WITH counted AS (
        SELECT * FROM {_TRANSACTIONS} WHERE client_number IS NOT NULL AND {in_calendar_range("event_day")}
        QUALIFY batch_date = min(batch_date) OVER (
            PARTITION BY client_number, account_number, event_day, transaction_type, channel, coalesce(amount, 0)
        )
    )
    SELECT {month_of("event_day")} AS month_start, transaction_type, count(*) AS transactions,
           {NET_VALUE} AS net_value
    FROM counted GROUP BY 1, 2
"""

STREAM_SPIKE_ALERTS = f"""
    WITH baselines AS (
        SELECT account_number, count(amount) AS n, sum(abs(amount)) AS total
        FROM fact_transaction JOIN {KNOWN_ACCOUNTS} USING (product_key) GROUP BY 1 HAVING total > 0
    )
    SELECT DISTINCT account_number, event_day AS transaction_date, amount, {ratio("total", "n")} AS account_mean,
           {ratio("abs(amount)::DECIMAL(30, 2) * n", "total", precision=28)} AS times_mean
    FROM {_TRIMMED_TRANSACTIONS} JOIN baselines USING (account_number)
    WHERE event_day IS NOT NULL AND abs(amount)::DECIMAL(30, 2) * n >= 3 * total
"""

STREAM_LIFECYCLE_STATE = f"""
    WITH streamed AS (
        SELECT client_number, max(event_day) AS latest FROM {_TRIMMED_TRANSACTIONS}
        WHERE {in_calendar_range("event_day")} GROUP BY 1
    ),
    recency AS (
        SELECT client_number, signup_date, greatest(last_transaction_date, latest) AS last_transaction_date
        FROM {CLIENTS} LEFT JOIN streamed USING (client_number)
    )
    SELECT client_number, last_transaction_date,
           {segment_at("(SELECT max(last_transaction_date) FROM recency)")} AS lifecycle_segment
    FROM recency
"""
