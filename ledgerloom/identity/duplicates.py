"""Detect duplicate clients by exact and fuzzy matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, greatest, least, lit, lower

from ledgerloom.operators.frames import frequencies
from ledgerloom.operators.joins import many_to_many_join
from ledgerloom.operators.similarity import find_similar_texts
from ledgerloom.runtime.scratch import materialize


def build_match_keys(clients: DataFrame, name_dob_key: Column) -> DataFrame:
    """Return each client's non-null match_value for the email, mobile and name_birth rules."""
    match_cols = [
        col("email"),
        col("mobile_number").alias("mobile"),
        name_dob_key.alias("name_birth"),
    ]
    return clients.unpivot(
        ["client_key", "client_number"], match_cols, "match_rule", "match_value"
    ).dropna()


def find_duplicate_identities(clients: DataFrame) -> DataFrame:
    """Find contact details, or name and birth date, shared by multiple clients. Includes placeholder values."""
    name_dob_key = concat(
        "first_name",
        lit("|"),
        "last_name",
        lit("|"),
        col("date_of_birth").cast("string"),
    )
    return (
        build_match_keys(clients, name_dob_key)
        .groupBy("match_rule", "match_value")
        .agg(
            count("*").alias("client_count"),
            F.min("client_number").alias("lowest_client_number"),
        )
        .filter(col("client_count") > 1)
    )


def find_near_duplicate_clients(clients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all client pairs with the same birth date and full names within `max_edits` edits, ignoring case.

    Distinct names are matched first, and only the matches are joined back to their clients.
    Clients and matches both grow with the table and compress well, so broadcasting is disabled for both sides.
    """
    full_name = lower(concat("first_name", lit(" "), "last_name")).alias("name")
    names = clients.select("client_number", "date_of_birth", full_name).dropna()
    exact_matches = (
        frequencies(names, ["date_of_birth", "name"], "clients")
        .filter(col("clients") > 1)
        .selectExpr(
            "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    matches = materialize(
        find_similar_texts(names, "date_of_birth", "name", max_edits).unionByName(
            exact_matches
        ),
        "names",
    )
    for side in ("a", "b"):
        side_clients = names.withColumnsRenamed(
            {"client_number": side, "name": f"text_{side}"}
        )
        matches = many_to_many_join(
            side_clients,
            matches,
            ["date_of_birth", f"text_{side}"],
            may_broadcast=False,
        )

    return matches.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("client_a"),
        greatest("a", "b").alias("client_b"),
        "date_of_birth",
        col("distance").alias("name_distance"),
    )
