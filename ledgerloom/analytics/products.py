"""Product holdings, cross-sell targets and account balances."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, desc, lit

from ledgerloom import model
from ledgerloom.functions.money import percentage, ratio
from ledgerloom.functions.text import trim_columns_to_null
from ledgerloom.operators.frames import frequencies
from ledgerloom.warehouse.star import Star


def customers_per_product(star: Star) -> DataFrame:
    """Count customers who hold each product type, largest first."""
    holdings = _get_holdings(star).join(star.clients, "client_key", "left_semi")
    return frequencies(holdings, ["product_type"], "customers").orderBy(
        desc("customers"), "product_type"
    )


def multi_product_customers(star: Star) -> DataFrame:
    """Count customers who hold more than one product type."""
    type_counts = (
        _get_holdings(star)
        .groupBy("client_key")
        .agg(count("product_type").alias("types"))
    )
    return type_counts.agg(count_if(col("types") > 1).alias("customers"))


def cross_sell_count(
    star: Star, has: str = model.SAVINGS, lacks: str = model.CREDIT_CARD
) -> DataFrame:
    """Count customers who hold product type `has` but not `lacks`."""
    return _get_cross_sell_targets(star, has, lacks).agg(count("*").alias("customers"))


def cross_sell_list(
    star: Star, has: str = model.SAVINGS, lacks: str = model.CREDIT_CARD
) -> DataFrame:
    """Return contact details for customers who hold product type `has` but not `lacks`, ordered by client number."""
    return (
        star.clients.join(
            _get_cross_sell_targets(star, has, lacks), "client_key", "left_semi"
        )
        .select("client_number", "first_name", "last_name", "email", "mobile_number")
        .orderBy("client_number")
    )


def count_holdings_by_enrollment(enrollments: DataFrame) -> DataFrame:
    """Count holders of each product type from enrollment records, and how many also hold another type."""
    holdings = (
        enrollments.select(trim_columns_to_null("client_number", "product_type"))
        .dropna()
        .distinct()
    )
    single_product_clients = (
        holdings.groupBy("client_number")
        .agg(count("*").alias("types"), F.min("product_type").alias("product_type"))
        .filter(col("types") == 1)
    )
    cross_holders = col("customers") - coalesce("sole_holders", lit(0))
    return (
        frequencies(holdings, ["product_type"], "customers")
        .join(
            frequencies(single_product_clients, ["product_type"], "sole_holders"),
            "product_type",
            "left",
        )
        .select("product_type", "customers", cross_holders.alias("cross_holders"))
    )


def balances_by_product(star: Star) -> DataFrame:
    """Return account count, total balance and mean balance per product type. The mean excludes null balances."""
    return (
        star.known_accounts.groupBy("product_type")
        .agg(
            count("*").alias("accounts"),
            F.sum("account_balance").alias("total_balance"),
            ratio(F.sum("account_balance"), count("account_balance")).alias(
                "mean_balance"
            ),
        )
        .orderBy("product_type")
    )


def credit_utilisation(star: Star, threshold: Decimal = Decimal("0.90")) -> DataFrame:
    """Count credit cards with a positive limit, and the number and share with utilisation of at least `threshold`."""
    cards = star.accounts.filter(
        (col("product_type") == model.CREDIT_CARD) & (col("credit_limit") > 0)
    )
    counts = cards.agg(
        count("*").alias("cards"),
        count_if(col("account_balance") >= col("credit_limit") * threshold).alias(
            "near_limit"
        ),
    )
    return counts.withColumn(
        "near_limit_pct", percentage(col("near_limit"), col("cards"))
    )


def _get_holdings(star: Star) -> DataFrame:
    return star.account_usage.select("client_key", "product_type").distinct()


def _get_cross_sell_targets(star: Star, has: str, lacks: str) -> DataFrame:
    """Return clients who hold product type `has` but not `lacks`."""
    return (
        star.account_usage.filter(col("product_type").isin(has, lacks))
        .groupBy("client_key")
        .agg(bool_and(col("product_type") != lacks).alias("is_target"))
        .filter("is_target")
    )
