"""Predict the probability that a CRM interaction is resolved."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from ledgerloom.analytics.service import is_resolved
from ledgerloom.functions.text import or_empty
from ledgerloom.learning.classifier import fit_classifier
from ledgerloom.operators.frames import frequencies
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star

CATEGORIES = ("interaction_type", "channel")


def predict_resolution(star: Star, test_days: int = 180) -> DataFrame:
    """Return the outcome and predicted resolution probability of each interaction in the last `test_days` days.

    The model is trained on earlier interactions. Type and channel have separate coefficients, so a channel is
    not penalised for handling harder interaction types. Feature hashing allows unseen categories to be scored.
    Identical examples are aggregated into weighted rows before fitting.
    """
    interactions = star.dated(star.interactions)
    cutoff = date_sub(lit(interactions.agg(F.max("full_date")).first()[0]), test_days)
    examples = interactions.withColumns(
        {"resolved": is_resolved(), **{name: or_empty(name) for name in CATEGORIES}}
    )

    train_df = frequencies(
        examples.filter(col("full_date") <= cutoff), [*CATEGORIES, "resolved"], "cases"
    )
    featurizer = FeatureHasher(
        inputCols=list(CATEGORIES), outputCol="features", numFeatures=1 << 14
    )
    classifier = fit_classifier(
        materialize(train_df, "cases"),
        "resolved",
        featurizer,
        prior_rows=2,
        weight="cases",
        standardize=False,
    )
    scored = classifier.score(
        examples.filter(col("full_date") > cutoff), "resolve_probability"
    )
    return scored.select("interaction_key", "resolved", "resolve_probability")
