"""Credit Card cross-sell propensity model for Savings customers."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
    year,
)

from ledgerloom import model
from ledgerloom.learning.classifier import fit_classifier
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.warehouse.star import Star

DIGITAL_CHANNELS = ("Online Banking", "Mobile App")
FEATURES = (
    "log_mean_amount",
    "mean_log_amount",
    "log_transactions",
    "purchase_share",
    "withdrawal_share",
    "digital_share",
    "age",
    "age_from_middle",
    "signup_years",
)

# Ages are clipped to this range, which also handles placeholder birth dates. Null ages default to _MIDDLE_AGE.
_YOUNGEST, _MIDDLE_AGE, _OLDEST = 18, 40, 85


def score_cross_sell_propensity(star: Star, num_folds: int = 5) -> DataFrame:
    """Return each Savings customer's has_card flag and predicted probability of holding a card.

    Features use only client attributes and Savings transactions. To avoid label leakage, predictions are
    out-of-fold: clients are split into folds, and each fold is scored by a model fitted on the others.
    """
    fold = pmod(xxhash64("client_number"), lit(num_folds))
    examples = materialize(
        _build_savings_features(star).withColumn("fold", fold), "savers"
    )

    def score_fold(fold_id: int) -> DataFrame:
        featurizer = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        classifier = fit_classifier(
            examples.filter(col("fold") != fold_id),
            "has_card",
            featurizer,
            prior_rows=10,
        )
        return classifier.score(
            examples.filter(col("fold") == fold_id), "card_probability"
        )

    scored = union_by_name(run_concurrently(star.spark, score_fold, range(num_folds)))
    return scored.select("client_number", "has_card", "card_probability")


def _build_savings_features(star: Star) -> DataFrame:
    """Build one row per Savings customer with the has_card label and feature columns."""
    product_type = col("product_type")
    accounts = star.known_accounts.filter(
        product_type.isin(model.SAVINGS, model.CREDIT_CARD)
    )
    facts = skew_safe_join(
        star.transactions,
        accounts.select("product_key", "product_type"),
        ["product_key"],
    )
    is_savings = product_type == model.SAVINGS
    abs_amount = when(is_savings, F.abs("amount").cast("double"))

    def smoothed_share(condition: Column) -> Column:
        """Return the matching share of Savings transactions, smoothed towards 0.25 to stabilise small samples."""
        return (count_if(is_savings & condition) + 1) / (count_if(is_savings) + 4)

    client_stats = facts.groupBy("client_key").agg(
        bool_or(is_savings).alias("has_savings"),
        bool_or(~is_savings).alias("has_card"),
        log1p(avg(abs_amount)).alias("log_mean_amount"),
        avg(log1p(abs_amount)).alias("mean_log_amount"),
        log1p(count_if(is_savings)).alias("log_transactions"),
        smoothed_share(col("transaction_type") == "POS Purchase").alias(
            "purchase_share"
        ),
        smoothed_share(col("transaction_type") == "Withdrawal").alias(
            "withdrawal_share"
        ),
        smoothed_share(col("channel").isin(*DIGITAL_CHANNELS)).alias("digital_share"),
        F.min(when(is_savings, col("date_key"))).alias("first_date_key"),
    )
    signup_date_key = coalesce("signup_date_key", "first_date_key")
    signup_years = floor(signup_date_key / 10_000) + signup_date_key % 10_000 / 1_200
    age = coalesce(signup_years - year("date_of_birth"), lit(_MIDDLE_AGE))
    return (
        client_stats.filter("has_savings")
        .join(star.clients, "client_key")
        .withColumns(
            {
                "signup_years": signup_years,
                "age": least(greatest(age, lit(_YOUNGEST)), lit(_OLDEST)),
            }
        )
        .withColumn("age_from_middle", F.abs(col("age") - _MIDDLE_AGE))
        .select("client_number", "has_card", *FEATURES)
        .fillna(0)
    )
