"""Jobs that run individual warehouse transformations on a data directory without modifying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom import model
from ledgerloom.functions.text import trim_columns_to_null
from ledgerloom.operators.frames import union_by_name
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.datasets import read_extract, read_table
from ledgerloom.warehouse import cleaning, dimensions, facts, staging
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR
from ledgerloom.warehouse.quarantine import accepted
from ledgerloom.warehouse.star import Star


def client_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per client number, with the maximum value of each attribute."""
    return staging.deduplicate_clients(read_extract(spark, data_dir))


def route_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's enrollments in the staging schema."""
    return staging.route(read_extract(spark, data_dir), model.STG_PRODUCT)


def route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's transactions in the staging schema."""
    return staging.route(read_extract(spark, data_dir), model.STG_TRANSACTION)


def route_crm_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's CRM interactions in the staging schema."""
    return staging.route(read_extract(spark, data_dir), model.STG_INTERACTION)


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, normalized row per client in the extract."""
    return cleaning.clean_clients(read_extract(spark, data_dir))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct typed, normalized records for each enrolled account."""
    return cleaning.clean_enrollments(route_enrollments(spark, data_dir)).distinct()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions in the extract, typed and normalized."""
    return cleaning.clean_transactions(route_transactions(spark, data_dir))


def clean_crm_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct CRM interactions in the extract, typed and normalized."""
    return cleaning.clean_interactions(route_crm_interactions(spark, data_dir))


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's valid transactions with business keys replaced by stored surrogate keys."""
    star = Star.open(spark, data_dir)
    transactions = clean_transactions(spark, data_dir)
    resolved = facts.resolve_transactions(
        transactions, star.clients, star.accounts, DEFAULT_CALENDAR
    )
    return accepted(resolved).select(model.FACT_TRANSACTION.attributes)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored or incoming client and account number to a surrogate key. New keys are consecutive."""
    entities = {
        "client": (model.DIM_CLIENT, read_extract(spark, data_dir)),
        "account": (model.DIM_PRODUCT, route_enrollments(spark, data_dir)),
    }

    def build_entity_key_map(entity: str) -> DataFrame:
        spec, incoming = entities[entity]
        key_map = dimensions.build_surrogate_key_map(
            incoming.select(trim_columns_to_null(spec.business_key)),
            read_table(spark, data_dir, spec),
            spec,
        )
        return key_map.select(lit(entity).alias("entity"), "*")

    return union_by_name(run_concurrently(spark, build_entity_key_map, entities))
