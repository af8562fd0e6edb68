"""DuckDB reference queries for the identity matching jobs."""

from ledgerloom.analytics.sql import KNOWN_ACCOUNTS

DUPLICATE_IDENTITIES = """
    WITH shared(match_rule, match_value, client_number) AS (
        SELECT 'email', email, client_number FROM dim_client
        UNION ALL SELECT 'mobile', mobile_number, client_number FROM dim_client
        UNION ALL SELECT 'name_birth', first_name || '|' || last_name || '|' || date_of_birth, client_number
        FROM dim_client
    )
    SELECT match_rule, match_value, count(*) AS client_count, min(client_number) AS lowest_client_number
    FROM shared WHERE match_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

# DuckDB computes edit distance in bytes, so each pair's characters are first mapped to single-byte characters.
NEAR_DUPLICATE_CLIENTS = """
    WITH named AS (
        SELECT client_number, date_of_birth, string_split(lower(first_name || ' ' || last_name), '') AS letters
        FROM dim_client WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    ),
    pairs AS (
        SELECT a.client_number AS client_a, b.client_number AS client_b, date_of_birth,
               a.letters AS x, b.letters AS y, list_distinct(a.letters || b.letters) AS alphabet
        FROM named a JOIN named b USING (date_of_birth) WHERE a.client_number < b.client_number
    )
    SELECT client_a, client_b, date_of_birth,
           CAST(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                            array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')) AS INTEGER)
               AS name_distance
    FROM pairs WHERE name_distance <= 2
"""

RESOLVE_CLIENT_IDENTITIES = """
    WITH RECURSIVE links(a, b) AS (
        SELECT a.client_number, b.client_number FROM dim_client a JOIN dim_client b USING (email)
        UNION SELECT a.client_number, b.client_number FROM dim_client a JOIN dim_client b USING (mobile_number)
        UNION SELECT a.client_number, b.client_number
        FROM dim_client a JOIN dim_client b USING (first_name, last_name, date_of_birth)
    ),
    reach(client_number, other) AS (
        SELECT client_number, client_number FROM dim_client
        UNION SELECT client_number, b FROM reach JOIN links ON a = other
    )
    SELECT client_number, min(other) AS identity_number, count(*) AS identity_size FROM reach GROUP BY 1
"""

SHARED_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE used AS (
        SELECT DISTINCT client_number AS client, product_key
        FROM fact_transaction JOIN {KNOWN_ACCOUNTS} USING (product_key) JOIN dim_client USING (client_key)
    ),
    links(a, b) AS (SELECT DISTINCT a.client, b.client FROM used a JOIN used b USING (product_key)),
    reach(client_number, other) AS (
        SELECT a, b FROM links UNION SELECT client_number, b FROM reach JOIN links ON a = other
    )
    SELECT client_number, min(other) AS group_number, count(DISTINCT other) AS group_clients,
           count(DISTINCT product_key) AS group_accounts
    FROM reach JOIN used ON client = other GROUP BY 1 HAVING group_clients > 1
"""
