"""Cast and normalize raw Silver strings. Unparseable values become null instead of failing the row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, replace, trim, upper, when

from ledgerloom.functions.dates import date_key, parse_date
from ledgerloom.functions.money import parse_money
from ledgerloom.functions.text import is_blank, trim_columns_to_null, tidy
from ledgerloom.model import ACCOUNT_MONEY, CLIENT_ATTRIBUTES
from ledgerloom.operators.frames import max_per_key
from ledgerloom.warehouse.staging import get_batch_columns


def clean_email() -> Column:
    return lower(tidy("email")).alias("email")


def clean_mobile_number() -> Column:
    """Remove spaces from the mobile number, preserving punctuation."""
    return replace(tidy("mobile_number"), lit(" ")).alias("mobile_number")


def clean_clients(staged: DataFrame) -> DataFrame:
    """Return one typed row per trimmed client number, from staged clients or raw extract rows.

    Numbers that differ only in padding identify the same client. The maximum raw value of each attribute is
    selected before cleaning, so the result is the same whether or not staging has already deduplicated the rows.
    """
    keys = [*trim_columns_to_null("client_number"), *get_batch_columns(staged)]
    return max_per_key(
        staged.filter(~is_blank("client_number")), keys, CLIENT_ATTRIBUTES
    ).select(
        "client_number",
        *trim_columns_to_null("first_name", "last_name"),
        clean_email(),
        clean_mobile_number(),
        parse_date("date_of_birth").alias("date_of_birth"),
        coalesce(_normalize_code("gender", "M", "F"), lit("U")).alias("gender"),
        *trim_columns_to_null("province", "city"),
        date_key(parse_date("signup_date")).alias("signup_date_key"),
        *get_batch_columns(staged),
    )


def clean_enrollments(staged: DataFrame) -> DataFrame:
    """Clean enrollments that have an account number. The owner is dropped because the dimension does not use it."""
    return staged.filter(~is_blank("account_number")).select(
        *trim_columns_to_null("account_number", "product_type", "account_status"),
        *(parse_money(name).alias(name) for name in ACCOUNT_MONEY),
        *get_batch_columns(staged),
    )


def clean_transactions(staged: DataFrame, *extra_columns: Column) -> DataFrame:
    """Clean transactions without deduplicating, since identical payments on the same day are both valid.

    `event_date` retains the source string for `date_key`. `extra_columns` are evaluated against the raw row.
    """
    return staged.select(
        *trim_columns_to_null("client_number", "account_number", "event_date"),
        date_key(parse_date("event_date")).alias("date_key"),
        *trim_columns_to_null("transaction_type", "channel"),
        parse_money("amount").alias("amount"),
        *get_batch_columns(staged),
        *extra_columns,
    )


def clean_interactions(staged: DataFrame) -> DataFrame:
    """Clean and deduplicate CRM interactions. Identical interactions on the same day are duplicates."""
    return typed_interactions(staged).distinct()


def typed_interactions(staged: DataFrame, *extra_columns: Column) -> DataFrame:
    """Clean CRM interactions without deduplicating. `extra_columns` are evaluated against the raw row."""
    return staged.select(
        *trim_columns_to_null("client_number"),
        date_key(parse_date("event_date")).alias("date_key"),
        *trim_columns_to_null("channel", "interaction_type"),
        _normalize_code("resolved_flag", "Y", "N").alias("resolved_flag"),
        *get_batch_columns(staged),
        *extra_columns,
    )


def _normalize_code(column_name: str, *allowed_codes: str) -> Column:
    """Trim and uppercase the column, returning null unless the result is an allowed code."""
    code = upper(trim(column_name))
    return when(code.isin(*allowed_codes), code)
