"""DuckDB SQL equivalents of the warehouse transformations.

Each function builds the query for one step over a `source` of extract rows. `extra_columns` lists additional
columns to select, each followed by a comma.
"""

from ledgerloom import model
from ledgerloom.functions.sql import (
    IS_ENROLLMENT,
    IS_INTERACTION,
    IS_TRANSACTION,
    date_key,
    expand_template,
    parse_money,
    in_calendar_range,
    trim_to_null,
    parse_date,
)

_TIDY_COLUMN_TEMPLATE = f"{trim_to_null('@')} AS @"
_MAX_CLIENT_ATTRIBUTES = expand_template("max(@) AS @", model.CLIENT_ATTRIBUTES)


def staged_clients(source: str) -> str:
    return f"""
        SELECT client_number, {_MAX_CLIENT_ATTRIBUTES}
        FROM {source} WHERE {trim_to_null("client_number")} IS NOT NULL GROUP BY 1
    """


def clients(source: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {extra_columns} client AS client_number, {expand_template(_TIDY_COLUMN_TEMPLATE, ["first_name", "last_name"])},
               lower({trim_to_null("email")}) AS email, replace({trim_to_null("mobile_number")}, ' ', '') AS mobile_number,
               {parse_date("date_of_birth")} AS date_of_birth,
               if(upper({trim_to_null("gender")}) IN ('M', 'F'), upper({trim_to_null("gender")}), 'U') AS gender,
               {expand_template(_TIDY_COLUMN_TEMPLATE, ["province", "city"])}, {date_key(parse_date("signup_date"))} AS signup_date_key
        FROM (SELECT {extra_columns} {trim_to_null("client_number")} AS client, {_MAX_CLIENT_ATTRIBUTES} FROM {source} GROUP BY ALL)
        WHERE client IS NOT NULL
    """


def enrollments(source: str, extra_columns: str = "") -> str:
    return f"""
        SELECT DISTINCT {extra_columns} {expand_template(_TIDY_COLUMN_TEMPLATE, ["account_number", "product_type", "account_status"])},
               {expand_template(parse_money("@") + " AS @", model.ACCOUNT_MONEY)}
        FROM {source} WHERE {IS_ENROLLMENT} AND {trim_to_null("account_number")} IS NOT NULL
    """


def transactions(source: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {extra_columns} {expand_template(_TIDY_COLUMN_TEMPLATE, ["client_number", "account_number", "event_date"])},
               {parse_date("event_date")} AS event_day, {date_key("event_day")} AS date_key,
               {expand_template(_TIDY_COLUMN_TEMPLATE, ["transaction_type", "channel"])}, {parse_money("amount")} AS amount
        FROM {source} WHERE {IS_TRANSACTION}
    """


def interactions(source: str, extra_columns: str = "") -> str:
    flag = f"upper({trim_to_null('resolved_flag')})"
    return f"""
        SELECT DISTINCT {extra_columns} {expand_template(_TIDY_COLUMN_TEMPLATE, ["client_number", "event_date"])},
               {parse_date("event_date")} AS event_day, {date_key("event_day")} AS date_key,
               {expand_template(_TIDY_COLUMN_TEMPLATE, ["channel", "interaction_type"])},
               if({flag} IN ('Y', 'N'), {flag}, NULL) AS resolved_flag
        FROM {source} WHERE {IS_INTERACTION}
    """


def keyed_transactions(source: str, extra_columns: str = "") -> str:
    """Build a query that resolves surrogate keys for all transactions and flags those matching a stored fact."""
    return f"""
        SELECT *, client_key IS NOT NULL AND coalesce({in_calendar_range("event_day")}, false) AS is_loadable,
               EXISTS (
                   SELECT 1 FROM fact_transaction f
                   WHERE {expand_template("f.@ = t.@", ["client_key", "product_key", "date_key"], " AND ")}
                     AND {expand_template("concat(f.@) = concat(t.@)", ["transaction_type", "channel"], " AND ")}
                     AND coalesce(f.amount, 0) = coalesce(t.amount, 0)
               ) AS is_stored
        FROM (
            SELECT e.*, client_key, p.product_key IS NULL AS is_orphan,
                   coalesce(p.product_key, (SELECT product_key FROM dim_product WHERE account_number = 'UNKNOWN'))
                       AS product_key
            FROM ({transactions(source, extra_columns)}) e
            LEFT JOIN dim_client USING (client_number) LEFT JOIN dim_product p USING (account_number)
        ) t
    """


CLIENT_SURVIVORSHIP = staged_clients("activity_extract")

ROUTE_ENROLLMENTS = f"""
    SELECT {expand_template("@", model.STG_PRODUCT.columns)} FROM activity_extract WHERE {IS_ENROLLMENT}
"""

ROUTE_TRANSACTIONS = f"""
    SELECT {expand_template("@", model.STG_TRANSACTION.columns)} FROM activity_extract WHERE {IS_TRANSACTION}
"""

ROUTE_CRM_INTERACTIONS = f"""
    SELECT {expand_template("@", model.STG_INTERACTION.columns)} FROM activity_extract WHERE {IS_INTERACTION}
"""

CLEAN_CLIENTS = clients("activity_extract")

CLEAN_PRODUCTS = enrollments("activity_extract")

CLEAN_TRANSACTIONS = (
    f"SELECT * EXCLUDE (event_day) FROM ({transactions('activity_extract')})"
)

CLEAN_CRM_INTERACTIONS = f"SELECT DISTINCT * EXCLUDE (event_date, event_day) FROM ({interactions('activity_extract')})"

RESOLVE_FACT_KEYS = f"""
    SELECT client_key, product_key, date_key, transaction_type, channel, amount
    FROM ({keyed_transactions("activity_extract")}) WHERE is_loadable
"""

ASSIGN_SURROGATE_KEYS = f"""
    WITH known(entity, business_key, surrogate_key) AS (
        SELECT 'client', client_number, client_key FROM dim_client
        UNION ALL SELECT 'account', account_number, product_key FROM dim_product
    ),
    incoming(entity, business_key) AS (
        SELECT 'client', client_number FROM ({CLEAN_CLIENTS})
        UNION SELECT 'account', account_number FROM ({CLEAN_PRODUCTS})
    )
    SELECT *, false AS is_new FROM known
    UNION ALL
    SELECT entity, business_key,
           (SELECT coalesce(max(surrogate_key), 0) FROM known k WHERE k.entity = incoming.entity)
               + row_number() OVER (PARTITION BY entity ORDER BY business_key),
           true
    FROM incoming ANTI JOIN known USING (entity, business_key)
"""
