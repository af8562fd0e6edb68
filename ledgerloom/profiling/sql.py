"""DuckDB reference queries for the expected results of the profiling jobs."""

from ledgerloom.functions.sql import (
    IS_ENROLLMENT,
    IS_INTERACTION,
    IS_TRANSACTION,
    count_where,
    expand_template,
    parse_money,
    percentage,
    trim_to_null,
    trimmed,
    parse_date,
)
from ledgerloom.model import (
    CLIENT_ATTRIBUTES,
    DATE_COLUMNS,
    EXTRACT_COLUMNS,
    MONEY_COLUMNS,
)

_MISSING = count_where(f"{trim_to_null('@')} IS NULL") + " AS missing_@"
_INVALID_DATE = (
    count_where(f"{trim_to_null('@')} IS NOT NULL AND {parse_date('@')} IS NULL")
    + " AS invalid_@"
)
_INVALID_NUMBER = (
    count_where(f"{trim_to_null('@')} IS NOT NULL AND {parse_money('@')} IS NULL")
    + " AS invalid_@"
)
ALL_CHECK_COUNTS = f"""
    {expand_template(_MISSING, ["client_number", *CLIENT_ATTRIBUTES])},
    {expand_template(_INVALID_DATE, DATE_COLUMNS)}, {expand_template(_INVALID_NUMBER, MONEY_COLUMNS)},
    count(*) FILTER ({parse_date("event_date")} < {parse_date("signup_date")}) AS events_before_signup
"""
_TRANSACTION_ENROLLMENT_JOIN = f"""
    (SELECT * FROM activity_extract WHERE {IS_TRANSACTION}) t
    JOIN (SELECT * FROM activity_extract WHERE {IS_ENROLLMENT}) e
      ON {trimmed("t.account_number")} = {trimmed("e.account_number")}
"""

PROFILE_ROW_COUNT = "SELECT count(*) AS total_rows FROM activity_extract"

PROFILE_DISTINCT_CLIENTS = (
    "SELECT count(DISTINCT client_number) AS distinct_clients FROM activity_extract"
)

PROFILE_MISSING_KEYS = (
    f"SELECT {expand_template(_MISSING, ['client_number'])} FROM activity_extract"
)

PROFILE_MISSING_VALUES = (
    f"SELECT {expand_template(_MISSING, CLIENT_ATTRIBUTES)} FROM activity_extract"
)

PROFILE_INVALID_DATES = (
    f"SELECT {expand_template(_INVALID_DATE, DATE_COLUMNS)} FROM activity_extract"
)

PROFILE_INVALID_NUMBERS = (
    f"SELECT {expand_template(_INVALID_NUMBER, MONEY_COLUMNS)} FROM activity_extract"
)

PROFILE_EVENTS_BEFORE_SIGNUP = f"""
    SELECT count(*) AS events_before_signup
    FROM activity_extract WHERE {parse_date("event_date")} < {parse_date("signup_date")}
"""

PROFILE_EXTRACT = f"""
    SELECT * FROM (UNPIVOT (
        SELECT count(*) AS total_rows, count(DISTINCT client_number) AS distinct_clients, {ALL_CHECK_COUNTS}
        FROM activity_extract
    ) ON COLUMNS(*) INTO NAME measure VALUE row_count)
"""

PROFILE_EVENT_TYPES = (
    "SELECT event_type, count(*) AS row_count FROM activity_extract GROUP BY 1"
)

PROFILE_GENDER_VALUES = (
    "SELECT gender, count(*) AS row_count FROM activity_extract GROUP BY 1"
)

PROFILE_PROVINCE_VALUES = (
    "SELECT province, count(*) AS row_count FROM activity_extract GROUP BY 1"
)

PROFILE_TRANSACTION_CHANNELS = f"""
    SELECT channel, count(*) AS row_count FROM activity_extract WHERE {IS_TRANSACTION} GROUP BY 1
"""

PROFILE_VALUE_FREQUENCIES = f"""
    SELECT 'event_type' AS column_name, event_type AS raw_value, row_count FROM ({PROFILE_EVENT_TYPES})
    UNION ALL SELECT 'gender', * FROM ({PROFILE_GENDER_VALUES})
    UNION ALL SELECT 'province', * FROM ({PROFILE_PROVINCE_VALUES})
    UNION ALL SELECT 'channel', * FROM ({PROFILE_TRANSACTION_CHANNELS})
"""

PROFILE_EVENT_SUMMARY = f"""
    SELECT event_type, count(*) AS total_rows,
           count(DISTINCT client_number) AS distinct_clients,
           count(DISTINCT account_number) AS distinct_accounts,
           min({parse_date("event_date")}) AS first_event_date,
           max({parse_date("event_date")}) AS last_event_date
    FROM activity_extract GROUP BY 1
"""

_DATE_RANGE = (
    f"min({parse_date('@')}) AS earliest_@, max({parse_date('@')}) AS latest_@"
)
PROFILE_DATE_RANGES = (
    f"SELECT {expand_template(_DATE_RANGE, DATE_COLUMNS)} FROM activity_extract"
)

PROFILE_ENROLLMENTS = f"""
    SELECT product_type, account_status, count(*) AS enrollment_count
    FROM activity_extract WHERE {IS_ENROLLMENT} GROUP BY ALL
"""

PROFILE_AMOUNT_SIGNS = f"""
    SELECT transaction_type, count(*) AS transaction_count,
           count(*) FILTER (parsed > 0) AS positive_amounts,
           count(*) FILTER (parsed < 0) AS negative_amounts,
           count(*) FILTER (parsed = 0) AS zero_amounts,
           min(parsed) AS minimum_amount, max(parsed) AS maximum_amount
    FROM (SELECT *, {parse_money("amount")} AS parsed FROM activity_extract WHERE {IS_TRANSACTION}) GROUP BY 1
"""

PROFILE_CRM_INTERACTIONS = f"""
    SELECT channel, interaction_type, resolved_flag, count(*) AS interaction_count
    FROM activity_extract WHERE {IS_INTERACTION} GROUP BY ALL
"""

_UNPIVOTED_VALUES = expand_template(
    "SELECT event_type, '@' AS column_name, @ AS raw FROM activity_extract",
    EXTRACT_COLUMNS,
    " UNION ALL ",
)

PROFILE_MISSING_BY_EVENT = f"""
    SELECT CASE WHEN {IS_ENROLLMENT} THEN 'Product Enrollment' WHEN {IS_TRANSACTION} THEN 'Transaction'
                WHEN {IS_INTERACTION} THEN 'CRM Interaction' ELSE 'Other' END AS event_kind,
           column_name, count(*) AS total_rows,
           count(*) FILTER (raw IS NULL) AS null_rows,
           count(*) FILTER ({trimmed("raw")} = '') AS empty_rows,
           {percentage("(null_rows + empty_rows)", "total_rows")} AS missing_pct,
           CAST(max(length(raw)) AS INTEGER) AS max_length
    FROM ({_UNPIVOTED_VALUES}) GROUP BY 1, 2
"""

PROFILE_VALUE_FORMATS = f"""
    SELECT column_name,
           raw.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
              .regexp_replace('[a-z]', 'a', 'g') AS shape,
           count(*) AS row_count, min(raw) AS example_value
    FROM ({_UNPIVOTED_VALUES})
    WHERE raw IS NOT NULL AND column_name IN ('client_number', 'account_number', 'mobile_number',
                                              'date_of_birth', 'signup_date', 'event_date', 'amount')
    GROUP BY 1, 2
"""

PROFILE_DUPLICATE_ACCOUNTS = f"""
    SELECT account_number, count(*) AS enrollment_rows
    FROM activity_extract WHERE {IS_ENROLLMENT} GROUP BY 1 HAVING count(*) > 1
"""

PROFILE_ORPHAN_ACCOUNTS = f"""
    SELECT t.account_number, count(*) AS transaction_count
    FROM (SELECT * FROM activity_extract WHERE {IS_TRANSACTION}) t
    ANTI JOIN (SELECT * FROM activity_extract WHERE {IS_ENROLLMENT}) e
      ON {trimmed("t.account_number")} = {trimmed("e.account_number")}
    GROUP BY 1
"""

PROFILE_OWNER_MISMATCHES = f"""
    SELECT DISTINCT t.account_number, t.client_number AS transaction_client,
           e.client_number AS enrollment_client
    FROM {_TRANSACTION_ENROLLMENT_JOIN} WHERE {trimmed("t.client_number")} <> {trimmed("e.client_number")}
"""

PROFILE_PRODUCT_MISMATCHES = f"""
    SELECT t.account_number, t.product_type AS transaction_product, e.product_type AS enrollment_product,
           count(*) AS affected_transactions
    FROM {_TRANSACTION_ENROLLMENT_JOIN} WHERE upper({trimmed("t.product_type")}) <> upper({trimmed("e.product_type")})
    GROUP BY ALL
"""

PROFILE_ATTRIBUTE_CONFLICTS = f"""
    SELECT client_number,
           count(DISTINCT upper(trim(first_name, ' '))) AS first_name_versions,
           count(DISTINCT upper(trim(last_name, ' '))) AS last_name_versions,
           count(DISTINCT lower(trim(email, ' '))) AS email_versions,
           count(DISTINCT trim(mobile_number, ' ')) AS mobile_number_versions,
           count(DISTINCT trim(date_of_birth, ' ')) AS date_of_birth_versions,
           count(DISTINCT upper(trim(gender, ' '))) AS gender_versions,
           count(DISTINCT upper(trim(province, ' '))) AS province_versions,
           count(DISTINCT upper(trim(city, ' '))) AS city_versions,
           count(DISTINCT trim(signup_date, ' ')) AS signup_date_versions
    FROM activity_extract GROUP BY 1 HAVING greatest({expand_template("@_versions", CLIENT_ATTRIBUTES)}) > 1
"""

PROFILE_EXACT_DUPLICATES = """
    SELECT *, count(*) AS duplicate_count FROM activity_extract GROUP BY ALL HAVING count(*) > 1
"""
