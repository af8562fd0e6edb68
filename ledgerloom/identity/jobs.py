"""Identity matching jobs that run on the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.identity import duplicates, groups
from ledgerloom.warehouse.star import Star


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, mobile numbers and name/birth date combinations shared by multiple client numbers."""
    return duplicates.find_duplicate_identities(Star.open(spark, data_dir).clients)


def near_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client pairs with the same birth date and a name edit distance of at most two."""
    return duplicates.find_near_duplicate_clients(Star.open(spark, data_dir).clients)


def resolve_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each client number to an identity by transitive matching on shared attributes."""
    return groups.resolve_identities(Star.open(spark, data_dir).clients)


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers linked through shared accounts."""
    return groups.shared_account_groups(Star.open(spark, data_dir))
