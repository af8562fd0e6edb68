"""Logistic regression shared by the binary classification models."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. If the training data lacks either class, `model` is None and the base rate is used."""

    featurizer: Transformer
    model: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as `output_col`."""
        if self.model is None:
            return df.withColumn(output_col, lit(self.base_rate))
        scored = self.model.transform(self.featurizer.transform(df))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    featurizer: Transformer,
    prior_rows: float,
    weight: str | None = None,
    standardize: bool = True,
) -> Classifier:
    """Fit a classifier that predicts the boolean `label_col` from the `features` vector added by `featurizer`.

    The L2 penalty carries the weight of `prior_rows` examples, so it stabilises small training sets and matters
    less as they grow. `weight` names a column holding the number of examples each row represents.
    """
    weighted = train_df.withColumns(
        {
            "label": col(label_col).cast("double"),
            "weight": col(weight) if weight else lit(1),
        }
    )
    total, positive = (
        weighted.agg(F.sum("weight"), F.sum(col("weight") * col("label")))
        .fillna(0)
        .first()
    )
    model = None
    if 0 < positive < total:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=prior_rows / total,
            standardization=standardize,
            tol=1e-4,
        )
        model = estimator.fit(featurizer.transform(weighted))
    return Classifier(featurizer, model, base_rate=(positive + 1) / (total + 2))
