"""DuckDB reference queries for the expected results of the load plans."""

from ledgerloom import model
from ledgerloom.functions.sql import (
    IS_ENROLLMENT,
    IS_INTERACTION,
    IS_TRANSACTION,
    NET_VALUE,
    date_key,
    expand_template,
    in_calendar_range,
    trim_to_null,
)
from ledgerloom.quality.sql import GATE_BATCH_LOAD
from ledgerloom.warehouse import sql as warehouse

_CLIENT_ATTRIBUTES = model.DIM_CLIENT.columns[2:]
_CALENDAR_DAYS = (
    "(SELECT DATE '2022-01-01' + CAST(range AS INTEGER) AS full_date FROM range(1826))"
)


def _valid_clients(source: str, partition_columns: str = "") -> str:
    return f"""(
        SELECT * FROM ({warehouse.clients(source, partition_columns)})
        WHERE signup_date_key IS NULL OR signup_date_key BETWEEN 20220101 AND 20261231
    )"""


def _valid_accounts(source: str, partition_columns: str = "") -> str:
    return f"""(
        SELECT * FROM ({warehouse.enrollments(source, partition_columns)})
        QUALIFY count(*) OVER (PARTITION BY {partition_columns} account_number) = 1
    )"""


def _next_key(spec: model.TableSpec, partition_clause: str = "") -> str:
    max_key = f"(SELECT coalesce(max({spec.key}), 0) FROM {spec.name})"
    return f"{max_key} + row_number() OVER ({partition_clause} ORDER BY {spec.business_key})"


_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
LAND_ACTIVITY_CSV = rf"""
    WITH pieces AS (
        SELECT file_name, line_no, unnest(parts) AS line, generate_subscripts(parts, 1) AS piece
        FROM (SELECT *, regexp_split_to_array(line_text, '[\r\n]') AS parts FROM extract_file_lines)
    ),
    under_header AS (
        SELECT file_name, line FROM pieces WHERE line <> ''
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no, piece)
        QUALIFY row_number() OVER file > 1
            AND regexp_replace(first(line) OVER file, '^\x{{FEFF}}', '') = '{",".join(model.EXTRACT_COLUMNS)}'
    ),
    split AS (
        SELECT file_name, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                           FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM under_header WHERE regexp_full_match(line || ',', '({_FIELD_PATTERN},){{23}}')
    ),
    records AS (
        SELECT file_name, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(model.EXTRACT_COLUMNS, 1))}
        FROM split
    )
    SELECT * FROM records
    WHERE {" AND ".join(f"length(concat({name})) <= {width}" for name, width in model.EXTRACT_WIDTHS.items())}
"""

LOAD_STAGING_LAYER = f"""
    SELECT staging_table, {expand_template("@", (name for name in model.EXTRACT_COLUMNS if name != "event_type"))} FROM (
        SELECT 'stg_dim_client' AS staging_table, * FROM ({warehouse.CLIENT_SURVIVORSHIP})
        UNION ALL BY NAME SELECT 'stg_dim_product' AS staging_table, * FROM ({warehouse.ROUTE_ENROLLMENTS})
        UNION ALL BY NAME SELECT 'stg_fact_transaction' AS staging_table, * FROM ({warehouse.ROUTE_TRANSACTIONS})
        UNION ALL BY NAME
        SELECT 'stg_fact_crm_interaction' AS staging_table, * FROM ({warehouse.ROUTE_CRM_INTERACTIONS})
    )
"""

LOAD_DIM_DATE = f"""
    SELECT {date_key("full_date")} AS date_key, full_date, day(full_date)::INTEGER AS day_number,
           month(full_date)::INTEGER AS month_number, monthname(full_date) AS month_name,
           quarter(full_date)::INTEGER AS quarter_number, year(full_date)::INTEGER AS year_number,
           (dayofweek(full_date) + 1)::INTEGER AS day_of_week, dayname(full_date) AS day_name
    FROM {_CALENDAR_DAYS} WHERE full_date NOT IN (SELECT full_date FROM dim_date)
"""

LOAD_DIM_CLIENT = f"""
    SELECT {_next_key(model.DIM_CLIENT)} AS client_key, *
    FROM {_valid_clients("activity_extract")} ANTI JOIN dim_client USING (client_number)
"""

LOAD_DIM_PRODUCT = f"""
    SELECT {_next_key(model.DIM_PRODUCT)} AS product_key, *
    FROM {_valid_accounts("activity_extract")} ANTI JOIN dim_product USING (account_number)
"""

ENSURE_UNKNOWN_MEMBER = """
    SELECT * FROM dim_product
    UNION ALL SELECT coalesce(max(product_key), 0) + 1, 'UNKNOWN', 'Unknown', 'Unknown', NULL, NULL, NULL
    FROM dim_product HAVING count(*) FILTER (account_number = 'UNKNOWN') = 0
"""

# Fact rows inserted by a load. Their surrogate keys are omitted because they only need to be new and unique.
ADDED_TRANSACTIONS = f"""
    SELECT client_key, product_key, date_key, transaction_type, channel, amount
    FROM ({warehouse.keyed_transactions("activity_extract")}) WHERE is_loadable AND NOT is_stored
"""

ADDED_INTERACTIONS = f"""
    SELECT client_key, date_key, channel, interaction_type, resolved_flag
    FROM ({warehouse.interactions("activity_extract")}) JOIN dim_client USING (client_number)
    WHERE {in_calendar_range("event_day")}
    EXCEPT SELECT client_key, date_key, {expand_template("nullif(@, '')", ["channel", "interaction_type", "resolved_flag"])}
    FROM fact_crm_interaction
"""

RELEASE_WAITING_TRANSACTIONS = f"""
    SELECT client_key,
           coalesce(product_key, (SELECT product_key FROM dim_product WHERE account_number = 'UNKNOWN')) AS product_key,
           date_key, transaction_type, channel, amount
    FROM ({warehouse.transactions("activity_extract")}) JOIN ({LOAD_DIM_CLIENT}) USING (client_number)
    LEFT JOIN (SELECT * FROM dim_product UNION ALL {LOAD_DIM_PRODUCT}) USING (account_number)
    WHERE {in_calendar_range("event_day")}
"""


def _additions_by_batch(source: str, extra_columns: str = "") -> str:
    """Build a query that counts inserts per batch, based on the first load date of each business key."""
    transaction_dedup_key = "client_number, account, date_key, concat(transaction_type), concat(channel), coalesce(amount, 0)"
    interaction_dedup_key = "client_number, date_key, concat(channel), concat(interaction_type), concat(resolved_flag)"
    return f"""
        WITH clients AS (
            SELECT client_number, min(batch_date) AS since FROM (
                SELECT client_number, batch_date FROM {_valid_clients(source, "batch_date,")}
                UNION ALL SELECT client_number, DATE '-infinity' FROM dim_client
            ) GROUP BY 1
        ),
        accounts AS (
            SELECT account_number, min(batch_date) AS since FROM (
                SELECT account_number, batch_date FROM {_valid_accounts(source, "batch_date,")}
                UNION ALL SELECT account_number, DATE '-infinity' FROM dim_product
            ) GROUP BY 1
        ),
        payments AS (
            SELECT batch_date AS since, amount FROM (
                SELECT t.*, if(a.since <= batch_date, account_number, 'UNKNOWN') AS account
                FROM ({warehouse.transactions(source, "batch_date,")}) t
                JOIN clients c USING (client_number) LEFT JOIN accounts a USING (account_number)
                WHERE c.since <= batch_date AND {in_calendar_range("event_day")}
                UNION ALL BY NAME
                SELECT f.*, client_number, account_number AS account, DATE '-infinity' AS batch_date
                FROM fact_transaction f JOIN dim_client USING (client_key) JOIN dim_product USING (product_key)
            ) QUALIFY batch_date = min(batch_date) OVER (PARTITION BY {transaction_dedup_key})
        ),
        contacts AS (
            SELECT min(batch_date) AS since FROM (
                SELECT i.* FROM ({warehouse.interactions(source, "batch_date,")}) i
                JOIN clients USING (client_number) WHERE since <= batch_date AND {in_calendar_range("event_day")}
                UNION ALL BY NAME
                SELECT f.*, client_number, DATE '-infinity' AS batch_date
                FROM fact_crm_interaction f JOIN dim_client USING (client_key)
            ) GROUP BY {interaction_dedup_key}
        )
        SELECT batch_date,
               (SELECT count(*) FROM clients WHERE since = batch_date) AS clients_added,
               (SELECT count(*) FROM accounts WHERE since = batch_date) AS accounts_added,
               (SELECT count(*) FROM payments WHERE since = batch_date) AS transactions_added,
               (SELECT count(*) FROM contacts WHERE since = batch_date) AS interactions_added{extra_columns}
        FROM (SELECT DISTINCT batch_date FROM {source})
    """


LOAD_BATCHES_IN_ORDER = _additions_by_batch("activity_batches")

LOAD_WAREHOUSE = f"""
    WITH added AS ({_additions_by_batch("(SELECT DATE 'epoch' AS batch_date, * FROM activity_extract)")}),
    counts(table_name, rows_before, more) AS (
        SELECT 'dim_date', count(*), (SELECT count(*) FROM ({LOAD_DIM_DATE})) FROM dim_date
        UNION ALL SELECT 'dim_client', count(*), (SELECT clients_added FROM added) FROM dim_client
        UNION ALL SELECT 'dim_product', count(*), (SELECT accounts_added FROM added) FROM dim_product
        UNION ALL SELECT 'fact_transaction', count(*), (SELECT transactions_added FROM added) FROM fact_transaction
        UNION ALL SELECT 'fact_crm_interaction', count(*), (SELECT interactions_added FROM added)
        FROM fact_crm_interaction
    )
    SELECT table_name, rows_before, coalesce(more, 0) AS rows_added, rows_before + rows_added AS rows_after
    FROM counts
"""


def _initial_load_facts(events_sql: str, source: str) -> str:
    """Build a subquery for the cleaned events loaded from `source` into an empty warehouse."""
    return f"""(
        SELECT * FROM ({events_sql}) SEMI JOIN {_valid_clients(source)} USING (client_number)
        WHERE {in_calendar_range("event_day")}
    )"""


def _silver_totals(source: str) -> str:
    return f"""
        SELECT 'silver' AS layer, 'stg_dim_client' AS table_name, count(*) AS row_count,
               CAST(NULL AS DECIMAL(28, 2)) AS net_value
        FROM ({warehouse.staged_clients(source)})
        UNION ALL SELECT 'silver', 'stg_dim_product', count(*), NULL FROM {source} WHERE {IS_ENROLLMENT}
        UNION ALL SELECT 'silver', 'stg_fact_transaction', count(*), NULL FROM {source} WHERE {IS_TRANSACTION}
        UNION ALL SELECT 'silver', 'stg_fact_crm_interaction', count(*), NULL FROM {source} WHERE {IS_INTERACTION}
    """


def _initial_load_totals(source: str) -> str:
    return f"""
        {_silver_totals(source)}
        UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM {_CALENDAR_DAYS}
        UNION ALL SELECT 'gold', 'dim_client', count(*), NULL FROM {_valid_clients(source)}
        UNION ALL SELECT 'gold', 'dim_product', count(*) + 1, NULL
        FROM {_valid_accounts(source)} WHERE account_number <> 'UNKNOWN'
        UNION ALL SELECT 'gold', 'fact_transaction', count(*), {NET_VALUE}
        FROM {_initial_load_facts(warehouse.transactions(source), source)}
        UNION ALL SELECT 'gold', 'fact_crm_interaction', count(*), NULL
        FROM {_initial_load_facts(warehouse.interactions(source), source)}
    """


RUN_MEDALLION_LOAD = _initial_load_totals("activity_extract")

RUN_MASTER_LOAD = f"""
    WITH landed AS ({LAND_ACTIVITY_CSV})
    {_initial_load_totals("landed")}
    UNION ALL SELECT 'bronze', 'stg_activity_extract', count(*), NULL FROM landed
"""

VERIFY_LAYERS = f"""
    {_silver_totals("activity_extract")}
    UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'gold', 'dim_client', count(*), NULL FROM dim_client
    UNION ALL SELECT 'gold', 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'gold', 'fact_transaction', count(*), {NET_VALUE} FROM fact_transaction
    UNION ALL SELECT 'gold', 'fact_crm_interaction', count(*), NULL FROM fact_crm_interaction
"""

WRITE_LAYER = "SELECT * FROM fact_transaction"

EXTRACT_TO_MONTHLY_VALUE = f"""
    SELECT year(event_day)::INTEGER AS year_number, month(event_day)::INTEGER AS month_number,
           monthname(event_day) AS month_name, transaction_type, count(*) AS transactions, {NET_VALUE} AS net_value
    FROM {_initial_load_facts(warehouse.transactions("activity_extract"), "activity_extract")} GROUP BY ALL
"""

SCD1_UPSERT_CLIENTS = f"""
    SELECT coalesce(s.client_key, {_next_key(model.DIM_CLIENT, "PARTITION BY s.client_key")}) AS client_key,
           client_number, {expand_template("if(delivered, i.@, s.@) AS @", _CLIENT_ATTRIBUTES)}, s.client_key AS previous_key,
           CASE WHEN s.client_key IS NULL THEN 'inserted'
                WHEN delivered AND ({expand_template("i.@ IS DISTINCT FROM s.@", _CLIENT_ATTRIBUTES, " OR ")}) THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM dim_client s
    FULL JOIN (SELECT *, true AS delivered FROM {_valid_clients("activity_extract")}) i USING (client_number)
"""

MERGE_ACCOUNT_UPDATES = f"""
    WITH latest AS (
        SELECT * FROM {_valid_accounts("activity_batches", "batch_date,")} WHERE account_number <> 'UNKNOWN'
        QUALIFY batch_date = max(batch_date) OVER (PARTITION BY account_number)
    )
    SELECT coalesce(s.product_key, {_next_key(model.DIM_PRODUCT, "PARTITION BY s.product_key")}) AS product_key,
           account_number, {expand_template("if(batch_date IS NULL, s.@, i.@) AS @", model.ACCOUNT_ATTRIBUTES)},
           batch_date AS source_batch, s.product_key AS previous_key
    FROM dim_product s FULL JOIN latest i USING (account_number)
"""

REFRESH_MONTHLY_VALUE = f"""
    SELECT date_key // 100 AS month_key, transaction_type, count(*) AS transactions,
           count(*) - count(transaction_key) AS added_transactions, {NET_VALUE} AS net_value
    FROM (SELECT * FROM fact_transaction UNION ALL BY NAME ({ADDED_TRANSACTIONS})) GROUP BY 1, 2
"""


def _member_changes(source: str, spec: model.TableSpec) -> str:
    """Build a subquery that counts, per batch, dimension members that are new or differ from their previous version."""
    attributes_struct = f"struct_pack({expand_template('@', spec.columns[2:])})"
    return f"""(
        SELECT batch_date, count(*) FILTER (place = 1) AS inserted,
               count(*) FILTER (place > 1 AND details IS DISTINCT FROM earlier) AS updated
        FROM (
            SELECT batch_date, {attributes_struct} AS details, lag({attributes_struct}) OVER member AS earlier,
                   row_number() OVER member AS place
            FROM (SELECT * FROM {source} UNION ALL BY NAME SELECT * FROM {spec.name})
            WINDOW member AS (PARTITION BY {spec.business_key} ORDER BY batch_date NULLS FIRST)
        ) GROUP BY 1
    )"""


_IS_OVERLONG = " OR ".join(
    f"length({name}) > {width}" for name, width in model.EXTRACT_WIDTHS.items()
)
_VALUE_ADDED = (
    ", (SELECT sum(amount) FROM payments WHERE since = batch_date) AS value_added"
)
MAINTAIN_WAREHOUSE = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT batch_date, accepted AND overlong_rows = 0 AS accepted, overlong_rows FROM ({GATE_BATCH_LOAD})
        JOIN (SELECT batch_date, count(*) FILTER ({_IS_OVERLONG}) AS overlong_rows FROM activity_batches GROUP BY 1)
        USING (batch_date)
    ),
    taken AS MATERIALIZED (
        SELECT * FROM activity_batches WHERE batch_date IN (SELECT batch_date FROM verdicts WHERE accepted)
    ),
    restated AS MATERIALIZED (SELECT * FROM {_valid_accounts("taken", "batch_date,")} WHERE account_number <> 'UNKNOWN'),
    added AS MATERIALIZED ({_additions_by_batch("taken", _VALUE_ADDED)}),
    balances AS (
        SELECT batch_date, sum(account_balance) AS total FROM (
            SELECT v.batch_date, account_balance
            FROM verdicts v JOIN (SELECT * FROM restated UNION ALL BY NAME SELECT * FROM dim_product) a
            ON coalesce(a.batch_date <= v.batch_date, true)
            QUALIFY row_number() OVER (PARTITION BY v.batch_date, account_number ORDER BY a.batch_date DESC) = 1
        ) GROUP BY 1
    )
    SELECT batch_date, accepted, overlong_rows,
           {expand_template("coalesce(c.@, 0) AS clients_@", ["inserted", "updated"])},
           {expand_template("coalesce(a.@, 0) AS accounts_@", ["inserted", "updated"])},
           {expand_template("coalesce(@, 0) AS @", ["transactions_added", "interactions_added"])},
           CAST(total AS DECIMAL(28, 2)) AS total_balance,
           (SELECT {NET_VALUE} FROM (
                SELECT amount FROM fact_transaction
                UNION ALL SELECT value_added FROM added earlier WHERE earlier.batch_date <= verdicts.batch_date
           )) AS net_value
    FROM verdicts LEFT JOIN added USING (batch_date) LEFT JOIN balances USING (batch_date)
    LEFT JOIN {_member_changes(_valid_clients("taken", "batch_date,"), model.DIM_CLIENT)} c USING (batch_date)
    LEFT JOIN {_member_changes("restated", model.DIM_PRODUCT)} a USING (batch_date)
"""

_SAME_PAYMENT = """
    a.client_key = b.client_key AND a.product_key = b.product_key AND a.date_key = b.date_key
    AND concat(a.transaction_type) = concat(b.transaction_type) AND concat(a.channel) = concat(b.channel)
    AND coalesce(a.amount, 0) = coalesce(b.amount, 0)
"""
REBOOK_UNKNOWN_TRANSACTIONS = f"""
    WITH accounts AS MATERIALIZED (SELECT * FROM dim_product UNION ALL {LOAD_DIM_PRODUCT}),
    orphans AS MATERIALIZED (
        SELECT f.* EXCLUDE (product_key), accounts.product_key FROM (
            SELECT f.*, nullif({trim_to_null("notes.account_number")}, 'UNKNOWN') AS delivered_account
            FROM fact_transaction f JOIN dim_product p USING (product_key)
            LEFT JOIN unmatched_accounts notes USING (transaction_key) WHERE p.account_number = 'UNKNOWN'
        ) f LEFT JOIN accounts ON account_number = delivered_account
    ),
    delivered AS MATERIALIZED (
        SELECT row_number() OVER () AS line, * FROM ({warehouse.transactions("activity_extract")})
        JOIN (SELECT * FROM dim_client UNION ALL {LOAD_DIM_CLIENT}) USING (client_number)
        JOIN accounts USING (account_number) WHERE {in_calendar_range("event_day")}
    ),
    copies AS (
        SELECT min(b.transaction_key) AS copy_of
        FROM (SELECT * FROM delivered a ANTI JOIN fact_transaction b ON {_SAME_PAYMENT}) a
        JOIN orphans b ON {_SAME_PAYMENT} GROUP BY line
    )
    SELECT transaction_key, delivered_account,
           CASE WHEN delivered_account IS NULL THEN 'no_account' WHEN product_key IS NULL THEN 'waiting'
                ELSE 'rebooked' END AS outcome,
           if(product_key IS NULL, 'UNKNOWN', delivered_account) AS booked_account,
           (SELECT count(*) FROM copies WHERE copy_of = transaction_key) AS copies_removed
    FROM orphans
"""
