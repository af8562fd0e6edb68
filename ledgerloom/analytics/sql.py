"""DuckDB reference queries that define the expected results of the analytics jobs."""

from ledgerloom.functions.sql import (
    GROSS_VALUE,
    IS_ENROLLMENT,
    NET_VALUE,
    expand_template,
    month_of,
    percentage,
    ratio,
    trim_to_null,
)

DATED_TRANSACTIONS = (
    "(SELECT f.*, full_date FROM fact_transaction f JOIN dim_date USING (date_key))"
)
KNOWN_ACCOUNTS = "(SELECT * FROM dim_product WHERE account_number <> 'UNKNOWN')"
CLIENTS = f"""(
    SELECT c.*, d.full_date AS signup_date,
           (SELECT max(full_date) FROM {DATED_TRANSACTIONS} f WHERE f.client_key = c.client_key) AS last_transaction_date,
           (SELECT coalesce({GROSS_VALUE}, 0) FROM fact_transaction f WHERE f.client_key = c.client_key) AS gross
    FROM dim_client c LEFT JOIN dim_date d ON d.date_key = c.signup_date_key
)"""
_AS_OF = f"(SELECT max(full_date) FROM {DATED_TRANSACTIONS})"
_HOLDINGS = f"""(
    SELECT DISTINCT client_key, product_type FROM fact_transaction JOIN {KNOWN_ACCOUNTS} USING (product_key)
)"""
_CROSS_SELL = f"""(
    SELECT client_key FROM {_HOLDINGS} WHERE product_type = 'Savings'
    EXCEPT SELECT client_key FROM {_HOLDINGS} WHERE product_type = 'Credit Card'
)"""
_TRANSACTION_VALUES = f"""(
    SELECT transaction_key, client_key, account_number, full_date AS transaction_date,
           abs(amount) AS transaction_value, CAST(abs(amount) AS DECIMAL(30, 2)) AS wide_value
    FROM {DATED_TRANSACTIONS} JOIN {KNOWN_ACCOUNTS} USING (product_key) WHERE amount IS NOT NULL
)"""


def segment_at(as_of: str) -> str:
    return f"""CASE WHEN signup_date >= {as_of} - 90 THEN 'New'
                    WHEN last_transaction_date >= {as_of} - 90 THEN 'Active'
                    WHEN last_transaction_date >= {as_of} - 180 THEN 'At risk' ELSE 'Dormant' END"""


CUSTOMERS_BY_PROVINCE = f"""
    SELECT province, count(*) AS customers,
           {percentage("count(*)", "(SELECT count(*) FROM dim_client)")} AS share_pct
    FROM dim_client GROUP BY 1
"""

AGE_DISTRIBUTION = f"""
    SELECT CASE WHEN date_of_birth + INTERVAL 25 YEAR > as_of THEN 'Under 25'
                WHEN date_of_birth + INTERVAL 35 YEAR > as_of THEN '25-34'
                WHEN date_of_birth + INTERVAL 45 YEAR > as_of THEN '35-44'
                WHEN date_of_birth + INTERVAL 55 YEAR > as_of THEN '45-54'
                WHEN date_of_birth + INTERVAL 65 YEAR > as_of THEN '55-64' ELSE '65+' END AS age_band,
           count(*) AS customers
    FROM (SELECT date_of_birth, {_AS_OF} AS as_of FROM dim_client) GROUP BY 1
"""

MONTHLY_SIGNUPS = """
    WITH joined AS (SELECT * FROM dim_client JOIN dim_date ON date_key = signup_date_key)
    SELECT year_number, month_number, month_name, count(*) AS signups
    FROM joined WHERE full_date >= (SELECT max(full_date) - INTERVAL 2 YEAR FROM joined) GROUP BY ALL
"""

SIGNUP_TREND = f"""
    WITH joined AS (SELECT full_date FROM dim_client JOIN dim_date ON date_key = signup_date_key),
    span AS (SELECT max(full_date) - INTERVAL 2 YEAR AS opens, max(full_date) AS closes FROM joined),
    months AS (
        SELECT *, unnest(generate_series(date_trunc('month', opens), closes, INTERVAL 1 MONTH)) AS starts
        FROM span
    ),
    points AS (
        SELECT row_number() OVER (ORDER BY starts) AS x,
               (SELECT count(*) FROM joined WHERE date_trunc('month', full_date) = starts) AS y
        FROM months WHERE starts >= opens AND last_day(starts) <= closes
    ),
    fit AS (
        SELECT count(*) AS n, sum(y) AS total, n * sum(x * y) - sum(x) * total AS rise,
               n * sum(x * x) - sum(x) * sum(x) AS run
        FROM points
    )
    SELECT CAST(n AS INTEGER) AS complete_months,
           {ratio("total", "n", scale=4)} AS mean_signups, {ratio("rise", "run", scale=4)} AS slope,
           CASE WHEN 100 * abs(rise) * n <= total * run THEN 'flat'
                WHEN rise > 0 THEN 'up' WHEN rise < 0 THEN 'down' END AS direction
    FROM fit
"""

_EXPECTED_ATTRIBUTES = [
    "email",
    "mobile_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "province",
    "city",
]
CUSTOMER_QUALITY_PROBLEMS = f"""
    SELECT * FROM (UNPIVOT (
        SELECT {expand_template("count(*) - count(@) AS missing_@", _EXPECTED_ATTRIBUTES)},
               count(*) FILTER (gender = 'U') AS unknown_gender,
               count(*) FILTER (gender = 'U' OR {expand_template("@ IS NULL", _EXPECTED_ATTRIBUTES, " OR ")}) AS any_problem
        FROM dim_client
    ) ON COLUMNS(*) INTO NAME problem VALUE customers)
"""

CUSTOMERS_PER_PRODUCT = f"""
    SELECT product_type, count(*) AS customers FROM {_HOLDINGS} JOIN dim_client USING (client_key) GROUP BY 1
"""

MULTI_PRODUCT_CUSTOMERS = f"""
    SELECT count(*) AS customers
    FROM (SELECT client_key FROM {_HOLDINGS} GROUP BY 1 HAVING min(product_type) < max(product_type))
"""

HOLDINGS_BY_ENROLLMENT = f"""
    WITH held AS (
        SELECT DISTINCT {trim_to_null("client_number")} AS client, {trim_to_null("product_type")} AS product
        FROM activity_extract WHERE {IS_ENROLLMENT} AND client IS NOT NULL AND product IS NOT NULL
    )
    SELECT product AS product_type, count(*) AS customers, count(*) FILTER (kinds > 1) AS cross_holders
    FROM (SELECT *, count(*) OVER (PARTITION BY client) AS kinds FROM held) GROUP BY 1
"""

BALANCES_BY_PRODUCT = f"""
    SELECT product_type, count(*) AS accounts, CAST(sum(account_balance) AS DECIMAL(28, 2)) AS total_balance,
           {ratio("total_balance", "count(account_balance)")} AS mean_balance
    FROM {KNOWN_ACCOUNTS} GROUP BY 1
"""

CROSS_SELL_COUNT = f"SELECT count(*) AS customers FROM {_CROSS_SELL}"

CROSS_SELL_LIST = f"""
    SELECT client_number, first_name, last_name, email, mobile_number
    FROM dim_client WHERE client_key IN {_CROSS_SELL}
"""

CREDIT_UTILISATION = f"""
    SELECT count(*) AS cards,
           count(*) FILTER (10 * account_balance::DECIMAL(28, 2) >= 9 * credit_limit::DECIMAL(28, 2)) AS near_limit,
           {percentage("near_limit", "cards")} AS near_limit_pct
    FROM dim_product WHERE product_type = 'Credit Card' AND credit_limit > 0
"""

MONTHLY_TRANSACTION_VALUE = f"""
    SELECT year_number, month_number, month_name, transaction_type,
           count(*) AS transactions, {NET_VALUE} AS net_value
    FROM fact_transaction JOIN dim_date USING (date_key) GROUP BY ALL
"""

SEASONAL_INDEX = f"""
    WITH cells AS (
        SELECT transaction_type, year_number, month_number, coalesce({GROSS_VALUE}, 0) AS gross
        FROM fact_transaction JOIN dim_date USING (date_key) GROUP BY ALL
    )
    SELECT transaction_type, month_number, count(*) AS years_seen,
           avg(gross) / nullif(any_value(usual), 0) AS seasonal_index
    FROM (SELECT *, avg(gross) OVER (PARTITION BY transaction_type) AS usual FROM cells) GROUP BY 1, 2
"""

CHANNEL_USAGE = f"""
    SELECT channel, count(*) AS transactions, {NET_VALUE} AS net_value, {GROSS_VALUE} AS gross_value
    FROM fact_transaction GROUP BY 1
"""

TOP_CUSTOMERS = f"""
    SELECT CAST(row_number() OVER (ORDER BY net_value DESC NULLS LAST, client_number) AS INTEGER) AS value_rank, *
    FROM (
        SELECT client_number, first_name, last_name,
               count(*) AS transactions, {NET_VALUE} AS net_value, {GROSS_VALUE} AS gross_value
        FROM {DATED_TRANSACTIONS} JOIN dim_client USING (client_key)
        WHERE full_date > {_AS_OF} - INTERVAL 1 YEAR GROUP BY ALL
    ) QUALIFY value_rank <= 20
"""

MEAN_INTERACTIONS = f"""
    SELECT interaction_type, {ratio("count(*)", "count(DISTINCT client_key)", precision=10)} AS mean_interactions
    FROM fact_crm_interaction GROUP BY 1
"""

INTERACTION_CHANNELS = """
    SELECT interaction_type, channel, count(*) AS interactions FROM fact_crm_interaction GROUP BY ALL
"""

RESOLUTION_RATES = f"""
    WITH rates AS (
        SELECT channel, count(*) AS n, count(*) FILTER (resolved_flag = 'Y') AS resolved,
               resolved / n AS p, 1.96::DOUBLE AS z,
               p + z * z / (2 * n) AS centre, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
        FROM fact_crm_interaction GROUP BY 1
    )
    SELECT channel, n AS interactions, resolved, {percentage("resolved", "n")} AS resolved_pct,
           CAST(100 * (centre - margin) / (1 + z * z / n) AS DECIMAL(5, 2)) AS low_pct,
           CAST(100 * (centre + margin) / (1 + z * z / n) AS DECIMAL(5, 2)) AS high_pct
    FROM rates
"""

RESOLUTION_BY_CASE_MIX = """
    SELECT channel, count(*) AS interactions, count(*) FILTER (resolved_flag = 'Y') AS resolved,
           sum(chance) AS expected, resolved / nullif(expected, 0) AS performance
    FROM (
        SELECT *, avg(if(resolved_flag = 'Y', 1, 0)) OVER (PARTITION BY interaction_type) AS chance
        FROM fact_crm_interaction
    ) GROUP BY 1
"""

LEADING_CHANNELS = f"""
    WITH channels AS ({CHANNEL_USAGE}),
    scores(subject, interaction_type, channel, points) AS (
        SELECT 'interaction_count', * FROM ({INTERACTION_CHANNELS})
        UNION ALL SELECT 'transaction_count', NULL, channel, transactions FROM channels
        UNION ALL SELECT 'net_value', NULL, channel, net_value FROM channels
        UNION ALL SELECT 'gross_value', NULL, channel, gross_value FROM channels
    )
    SELECT subject, interaction_type, channel, CAST(points AS DECIMAL(28, 2)) AS score
    FROM scores QUALIFY points = max(points) OVER (PARTITION BY subject, interaction_type)
"""

ACTIVE_CUSTOMERS = f"""
    SELECT if(last_transaction_date >= {_AS_OF} - 90, 'Active', 'Not Active') AS activity_status,
           count(*) AS customers
    FROM {CLIENTS} GROUP BY 1
"""

LIFECYCLE_SEGMENTS = f"""
    SELECT {segment_at(_AS_OF)} AS lifecycle_segment, count(*) AS customers FROM {CLIENTS} GROUP BY 1
"""

LIFECYCLE_TRANSITIONS = f"""
    WITH month_ends AS (
        SELECT CAST(moment AS DATE) AS snapshot_date
        FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS moment FROM {DATED_TRANSACTIONS})
        WHERE moment = last_day(moment)
    ),
    present AS (
        SELECT c.client_key, signup_date, snapshot_date,
               (SELECT max(full_date) FROM {DATED_TRANSACTIONS} f
                WHERE f.client_key = c.client_key AND full_date <= snapshot_date) AS last_transaction_date
        FROM {CLIENTS} c JOIN month_ends ON signup_date IS NULL OR signup_date <= snapshot_date
    ),
    moves AS (
        SELECT snapshot_date, {segment_at("snapshot_date")} AS to_segment,
               lag(to_segment) OVER (PARTITION BY client_key ORDER BY snapshot_date) AS from_segment
        FROM present
    )
    SELECT snapshot_date, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL
"""

VALUE_TIERS = f"""
    SELECT ['Tier 1 - Low Value', 'Tier 2 - Medium Value', 'Tier 3 - High Value',
            'Tier 4 - Very High Value'][tier] AS value_tier,
           count(*) AS customers, CAST(sum(gross) AS DECIMAL(28, 2)) AS gross_value
    FROM (SELECT gross, ntile(4) OVER (ORDER BY gross) AS tier FROM {CLIENTS}) GROUP BY 1
"""

CRM_VS_VALUE = f"""
    SELECT CASE WHEN contacts >= 6 THEN '6+' WHEN contacts >= 3 THEN '3-5' WHEN contacts >= 1 THEN '1-2'
                ELSE '0' END || ' interactions' AS interaction_group,
           count(*) AS customers, {ratio("sum(gross)", "count(*)", precision=28)} AS mean_gross_value,
           CAST(sum(gross) AS DECIMAL(28, 2)) AS gross_value
    FROM (
        SELECT gross, (SELECT count(*) FROM fact_crm_interaction i WHERE i.client_key = c.client_key) AS contacts
        FROM {CLIENTS} c
    ) GROUP BY 1
"""

SINGLE_CUSTOMER_VIEW = f"""
    WITH paying AS (SELECT client_key, count(*) AS payments, {NET_VALUE} AS net FROM fact_transaction GROUP BY 1),
    holding AS (SELECT client_key, count(product_type) AS kinds FROM {_HOLDINGS} GROUP BY 1),
    asking AS (
        SELECT client_key, count(*) AS contacts, count(*) FILTER (resolved_flag = 'Y') AS solved,
               max(full_date) AS last_interaction_date
        FROM fact_crm_interaction LEFT JOIN dim_date USING (date_key) GROUP BY 1
    )
    SELECT client_number, province, signup_date, coalesce(payments, 0) AS transactions,
           coalesce(net, 0) AS net_value, gross AS gross_value, last_transaction_date,
           coalesce(kinds, 0) AS product_types, coalesce(contacts, 0) AS interactions,
           coalesce(solved, 0) AS resolved_interactions, last_interaction_date,
           CAST(ntile(4) OVER (ORDER BY gross, client_key) AS INTEGER) AS value_tier,
           {segment_at(_AS_OF)} AS lifecycle_segment
    FROM {CLIENTS} LEFT JOIN paying USING (client_key) LEFT JOIN holding USING (client_key)
    LEFT JOIN asking USING (client_key)
"""

MONTHLY_RETENTION = f"""
    WITH calendars AS (SELECT list(DISTINCT {month_of("full_date")}) AS active FROM {DATED_TRANSACTIONS} GROUP BY client_key)
    SELECT activity_month, count(*) AS active_customers,
           count(*) FILTER (list_contains(active, last_day(activity_month) + 1)) AS retained_customers,
           {percentage("retained_customers", "active_customers")} AS retention_pct
    FROM (SELECT active, unnest(active) AS activity_month FROM calendars) GROUP BY 1
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT client_key, {month_of("signup_date")} AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {CLIENTS}
    )
    SELECT cohort_month, CAST(date_diff('month', cohort_month, full_date) AS INTEGER) AS months_since,
           cohort_size, count(DISTINCT client_key) AS active_customers,
           {percentage("active_customers", "cohort_size")} AS active_pct
    FROM members JOIN {DATED_TRANSACTIONS} USING (client_key) WHERE full_date >= cohort_month GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH every_day AS (
        SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS as_of_date
        FROM {DATED_TRANSACTIONS}
    )
    SELECT as_of_date, count(DISTINCT client_key) FILTER (full_date = as_of_date) AS daily_customers,
           count(DISTINCT client_key) AS active_customers
    FROM every_day LEFT JOIN {DATED_TRANSACTIONS} ON full_date BETWEEN as_of_date - 90 AND as_of_date GROUP BY 1
"""

TRANSACTION_SUMMARY_MART = f"""
    SELECT CAST(grouping(month_start, province, product_type, channel) AS INTEGER) AS rollup_mask,
           month_start, province, product_type, channel, count(*) AS transactions,
           count(DISTINCT client_key) AS customers, {NET_VALUE} AS net_value, {GROSS_VALUE} AS gross_value
    FROM (SELECT *, {month_of("full_date")} AS month_start FROM {DATED_TRANSACTIONS})
    JOIN dim_client USING (client_key) JOIN dim_product USING (product_key)
    GROUP BY CUBE (month_start, province, product_type, channel) HAVING count(*) > 0
"""

TRANSACTION_SPIKES = f"""
    WITH accounts AS (SELECT account_number, count(*) AS n, sum(wide_value) AS total FROM {_TRANSACTION_VALUES} GROUP BY 1)
    SELECT transaction_key, account_number, transaction_date, transaction_value,
           {ratio("total", "n")} AS account_mean, {ratio("wide_value * n", "total")} AS times_mean
    FROM {_TRANSACTION_VALUES} JOIN accounts USING (account_number) WHERE wide_value * n >= 3 * total
"""

TRAILING_SPIKES_WITH_REPORTS = f"""
    WITH judged AS (
        SELECT *, count(*) OVER history AS n, sum(wide_value) OVER history AS total FROM {_TRANSACTION_VALUES}
        WINDOW history AS (PARTITION BY account_number ORDER BY transaction_date
                           RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    )
    SELECT transaction_key, client_key, account_number, transaction_date, transaction_value,
           n AS history_rows, {ratio("total", "n")} AS history_mean,
           (SELECT count(*) FROM fact_crm_interaction i JOIN dim_date USING (date_key)
            WHERE i.client_key = judged.client_key AND interaction_type = 'Fraud Report'
              AND full_date - transaction_date BETWEEN 0 AND 7) AS fraud_reports
    FROM judged WHERE n >= 3 AND total > 0 AND wide_value * n >= 3 * total
"""

CLIPPED_ACCOUNT_BASELINES = f"""
    WITH RECURSIVE amounts AS (
        SELECT account_number, CAST(abs(amount) AS DECIMAL(30, 2)) AS size
        FROM fact_transaction JOIN {KNOWN_ACCOUNTS} USING (product_key) WHERE amount IS NOT NULL
    ),
    kept(account_number, rounds, n, total, largest) AS (
        SELECT account_number, 0, count(*), sum(size), max(size) FROM amounts GROUP BY 1
        UNION ALL
        SELECT account_number, rounds + 1, count(*), sum(size), max(size)
        FROM kept JOIN amounts USING (account_number)
        WHERE largest > 0 AND largest * n >= 3 * total AND (size = 0 OR size * n < 3 * total) GROUP BY 1, 2
    )
    SELECT account_number, min(n) AS kept_transactions, max(n) - min(n) AS removed_transactions,
           max(rounds) AS rounds, {ratio("min(total)", "min(n)")} AS baseline_mean,
           CAST(min(largest) AS DECIMAL(18, 2)) AS largest_kept
    FROM kept GROUP BY 1
"""

RUN_BUSINESS_REPORT = f"""
    SELECT 'customers' AS measure, count(*) AS total FROM dim_client
    UNION ALL SELECT 'problem_customers', customers FROM ({CUSTOMER_QUALITY_PROBLEMS})
        WHERE problem = 'any_problem'
    UNION ALL SELECT 'active_customers', count(*) FROM {CLIENTS} WHERE last_transaction_date >= {_AS_OF} - 90
    UNION ALL SELECT 'multi_product_customers', customers FROM ({MULTI_PRODUCT_CUSTOMERS})
    UNION ALL SELECT 'savings_without_credit_card', customers FROM ({CROSS_SELL_COUNT})
    UNION ALL SELECT 'cards_near_limit', near_limit FROM ({CREDIT_UTILISATION})
"""

ACCOUNT_MONTHLY_SNAPSHOT = f"""
    WITH taken AS MATERIALIZED (
        SELECT account_number, full_date, {month_of("full_date")} AS month, coalesce(amount, 0) AS amount
        FROM {DATED_TRANSACTIONS} JOIN dim_product USING (product_key)
    ),
    grid AS (
        SELECT account_number,
               unnest(generate_series(min(month), (SELECT max(month) FROM taken), INTERVAL 1 MONTH))::DATE
                   AS month_start
        FROM taken GROUP BY 1
    )
    SELECT account_number, month_start, count(*) FILTER (month = month_start) AS transactions,
           sum(if(month = month_start AND amount > 0, amount, 0))::DECIMAL(28, 2) AS inflow,
           sum(if(month = month_start AND amount < 0, -amount, 0))::DECIMAL(28, 2) AS outflow,
           {NET_VALUE} AS running_net_value, max(full_date) AS last_transaction_date,
           date_diff('month', max(month), month_start)::INTEGER AS idle_months
    FROM grid JOIN taken USING (account_number) WHERE month <= month_start GROUP BY 1, 2
"""

BACKTEST_SPIKE_RULE = f"""
    WITH judged AS MATERIALIZED (
        SELECT account_number, confirmed_fraud, wide_value * count(*) OVER account AS scaled,
               sum(wide_value) OVER account AS total
        FROM {_TRANSACTION_VALUES} LEFT JOIN fraud_reviews USING (transaction_key) WINDOW account AS (PARTITION BY account_number)
    ),
    counts AS (
        SELECT factor::INTEGER AS factor, count(*) FILTER (hit) AS flagged,
               count(DISTINCT account_number) FILTER (hit) AS flagged_accounts,
               count(*) FILTER (hit AND confirmed_fraud) AS frauds_caught,
               count(*) FILTER (hit AND NOT confirmed_fraud) AS false_alarms,
               count(*) FILTER (hit AND confirmed_fraud IS NULL) AS unverified,
               count(*) FILTER (NOT hit AND confirmed_fraud) AS frauds_missed
        FROM (SELECT *, scaled >= factor * total AS hit FROM range(1, 21) factors(factor) LEFT JOIN judged ON true)
        GROUP BY 1
    )
    SELECT *, {percentage("frauds_caught", "frauds_caught + false_alarms")} AS precision_pct,
           {percentage("frauds_caught", "frauds_caught + frauds_missed")} AS recall_pct
    FROM counts
"""

CRM_CASES = """
    WITH contacts AS (SELECT * FROM fact_crm_interaction JOIN dim_date USING (date_key)),
    days AS (
        SELECT client_key, interaction_type, full_date, coalesce(bool_or(resolved_flag = 'Y'), false) AS resolved
        FROM contacts GROUP BY 1, 2, 3
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_key, interaction_type ORDER BY full_date) AS number
        FROM (
            SELECT *, coalesce(lag(resolved) OVER turn OR full_date - lag(full_date) OVER turn > 14, true) AS opens
            FROM days WINDOW turn AS (PARTITION BY client_key, interaction_type ORDER BY full_date)
        )
    ),
    cases AS (
        SELECT d.client_key, d.interaction_type, min(d.full_date) AS opened_date, max(d.full_date) AS last_date,
               count(*) AS contacts, count(DISTINCT channel) AS channels, arg_max(resolved, d.full_date) AS resolved
        FROM numbered d JOIN contacts c ON c.client_key = d.client_key AND c.full_date = d.full_date
            AND c.interaction_type IS NOT DISTINCT FROM d.interaction_type
        GROUP BY 1, 2, number
    )
    SELECT * EXCLUDE (resolved),
           CASE WHEN resolved THEN 'resolved' WHEN max(last_date) OVER () - last_date <= 14 THEN 'open'
                ELSE 'lapsed' END AS status,
           if(resolved, last_date - opened_date, NULL)::INTEGER AS days_to_resolve
    FROM cases
"""
