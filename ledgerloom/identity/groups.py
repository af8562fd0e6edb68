"""Group transitively linked clients using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, length, lit

from ledgerloom.identity.duplicates import build_match_keys
from ledgerloom.operators.components import connected_components, star_edges
from ledgerloom.operators.frames import frequencies
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star


def resolve_identities(clients: DataFrame) -> DataFrame:
    """Return each client with the lowest client number and the client count of its resolved identity.

    Clients share an identity if they are transitively linked by email, mobile number, or name and birth date.
    """
    # Length-prefix the first name: names can contain any character, so any delimiter would be ambiguous.
    name_dob_key = concat(
        col("date_of_birth").cast("string"),
        length("first_name").cast("string"),
        lit(":"),
        "first_name",
        "last_name",
    )
    edges = star_edges(
        build_match_keys(clients, name_dob_key),
        "client_key",
        ["match_rule", "match_value"],
    )
    components = connected_components(edges).withColumnRenamed("node", "client_key")
    identities = (
        components.join(clients, "client_key")
        .groupBy("component")
        .agg(
            F.min("client_number").alias("identity_number"),
            count("*").alias("identity_size"),
        )
    )
    return clients.join(
        skew_safe_join(components, identities, ["component"]), "client_key", "left"
    ).select(
        "client_number",
        coalesce("identity_number", "client_number").alias("identity_number"),
        coalesce("identity_size", lit(1)).alias("identity_size"),
    )


def shared_account_groups(star: Star) -> DataFrame:
    """Return clients linked through shared accounts, with their group's client and account counts."""
    matched_usage = skew_safe_join(
        star.account_usage,
        star.clients.select("client_key"),
        ["client_key"],
        "left_semi",
        star.transactions,
    )
    usage = materialize(
        matched_usage.select("client_key", "product_key"), "account-usage"
    )
    components = connected_components(star_edges(usage, "client_key", ["product_key"]))

    # All users of an account are in one group, so attributing it to the lowest client_key avoids double counting.
    min_client_keys = usage.groupBy("product_key").agg(
        F.min("client_key").alias("client_key")
    )
    members = components.withColumnRenamed("node", "client_key").join(
        star.clients, "client_key"
    )
    groups = (
        members.join(
            frequencies(min_client_keys, ["client_key"], "accounts"),
            "client_key",
            "left",
        )
        .groupBy("component")
        .agg(
            F.min("client_number").alias("group_number"),
            count("*").alias("group_clients"),
            F.sum("accounts").alias("group_accounts"),
        )
    )
    client_components = members.select("component", "client_number")
    return skew_safe_join(
        client_components, groups, ["component"], keys_like=components
    ).drop("component")
