"""Pre-aggregated tables for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping_id, lag, struct, trunc, when

from ledgerloom.functions.money import gross_value, net_value, transaction_count
from ledgerloom.model import MONEY_TOTAL
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.warehouse.star import Star

# Maps each summary dimension to the grouping_id bit that is set when it is rolled up.
ROLLUP_BITS = {"month_start": 8, "province": 4, "product_type": 2, "channel": 1}

# Dimensions that vary within a customer. Every subset of them is a prefix of one of the sort orders.
_VARYING_DIMENSIONS = ("month_start", "product_type", "channel")
_SORT_ORDERS = (
    _VARYING_DIMENSIONS,
    ("product_type", "channel"),
    ("channel", "month_start"),
)


def transaction_summary(star: Star) -> DataFrame:
    """Aggregate transaction count, distinct customers and value for all 16 grouping sets of the four dimensions.

    A cube with a distinct count would shuffle every transaction 16 times. Instead, one row per customer is
    flagged in each group. The flags are additive like the other measures, so only the small, finest-grain
    aggregate has to be cubed.
    """
    flags = _first_occurrence_flags()
    measures = [
        "transactions",
        "net_value",
        "gross_value",
        *(f"customers_{mask}" for mask in flags),
    ]
    totals = [F.sum(name).alias(name) for name in measures]
    cube = (
        _preaggregate_by_customer(star)
        .withColumns({f"customers_{mask}": flag for mask, flag in flags.items()})
        .groupBy(*ROLLUP_BITS)
        .agg(*totals)
        .cube(*ROLLUP_BITS)
        .agg(grouping_id().cast("int").alias("rollup_mask"), *totals)
    )
    mask_within_customer = col("rollup_mask").bitwiseAND(~ROLLUP_BITS["province"])
    customers = coalesce(
        *(
            when(mask_within_customer == mask, col(f"customers_{mask}"))
            for mask in flags
        )
    )
    return cube.select(
        "rollup_mask",
        *ROLLUP_BITS,
        "transactions",
        customers.alias("customers"),
        col("net_value").cast(MONEY_TOTAL),
        col("gross_value").cast(MONEY_TOTAL),
    )


def _preaggregate_by_customer(star: Star) -> DataFrame:
    """Aggregate by customer, month, product type and channel to bound the row count of high-volume customers."""
    month = trunc("full_date", "month").alias("month_start")
    facts = star.dated(star.transactions).select(
        "client_key", "product_key", month, "channel", "amount"
    )
    product_types = star.accounts.select("product_key", "product_type")
    return (
        skew_safe_join(
            facts, product_types, ["product_key"], keys_like=star.transactions
        )
        .groupBy("client_key", *_VARYING_DIMENSIONS)
        .agg(transaction_count(), net_value(), gross_value())
        .join(star.clients.select("client_key", "province"), "client_key")
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Map each rollup mask of the varying dimensions to a flag: 1 on a customer's first row in each group, else 0."""
    flags = {}
    for sort_cols in _SORT_ORDERS:
        w = Window.partitionBy("client_key").orderBy(*sort_cols)
        for prefix_len in range(len(sort_cols) + 1):
            group_cols = sort_cols[:prefix_len]
            mask = sum(
                ROLLUP_BITS[name]
                for name in _VARYING_DIMENSIONS
                if name not in group_cols
            )
            group_key = struct("client_key", *group_cols)
            flags.setdefault(
                mask, (~lag(group_key).over(w).eqNullSafe(group_key)).cast("int")
            )
    return flags
