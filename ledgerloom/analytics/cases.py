"""Sessionize CRM interactions into cases by customer and interaction type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    flatten,
    lag,
    size,
    when,
)

from ledgerloom.analytics.service import is_resolved
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.warehouse.star import Star


def build_crm_cases(star: Star, max_gap_days: int = 14) -> DataFrame:
    """Return one row per case, with its contact and channel counts, status and, if resolved, days to resolution.

    A contact day extends the current case for the same client and type if the previous contact day was unresolved and
    at most `max_gap_days` earlier. An unresolved case stays open for that long and then lapses. Contacts are
    pre-aggregated by day, so each window partition has at most one row per date, even for high-volume clients.
    """
    partition_cols = ["client_key", "interaction_type"]
    contact_date = col("full_date")
    contacts = star.dated(star.interactions)
    daily_contacts = contacts.groupBy(*partition_cols, contact_date).agg(
        count("*").alias("contacts"),
        collect_set("channel").alias("channels"),
        bool_or(is_resolved()).alias("resolved"),
    )

    w = Window.partitionBy(partition_cols).orderBy(contact_date)
    is_same_case = ~lag("resolved").over(w) & (
        datediff(contact_date, lag(contact_date).over(w)) <= max_gap_days
    )
    cases = (
        daily_contacts.withColumn(
            "opening", when(is_same_case, None).otherwise(contact_date)
        )
        .withColumn("opened_date", F.max("opening").over(w))
        .groupBy(*partition_cols, "opened_date")
        .agg(
            F.max(contact_date).alias("last_date"),
            F.sum("contacts").alias("contacts"),
            size(array_distinct(flatten(collect_list("channels"))))
            .cast("long")
            .alias("channels"),
            bool_or("resolved").alias("resolved"),
        )
    )
    is_recent = (
        datediff(contacts.agg(F.max(contact_date)).scalar(), "last_date")
        <= max_gap_days
    )
    return cases.withColumns(
        {
            "status": first_matching_label(
                {"resolved": col("resolved"), "open": is_recent}, "lapsed"
            ),
            "days_to_resolve": when(
                col("resolved"), datediff("last_date", "opened_date")
            ),
        }
    ).drop("resolved")
