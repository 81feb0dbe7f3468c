"""Linear models that MLlib fits and a plain column expression applies.

Scoring by an expression stays within generated code, and ships no model object to the tasks.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.expressions import sum_columns

RIDGE_PENALTY = 1e-3


def fit_ridge_regression(
    training: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Fit a ridge regression, and return its prediction of `label` for any row."""
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return _fit(regression, training, label, features)


def fit_logistic_regression(
    training: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Fit a logistic regression, and return its chance that `label` is true for any row."""
    regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    return 1 / (1 + F.exp(-_fit(regression, training, label, features)))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    label: str,
    features: Sequence[str],
) -> Column:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = training.select(F.col(label).cast("double").alias("label"), *features)
    model = estimator.fit(assembler.transform(rows))
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum_columns(
        F.col(name) * weight for name, weight in zip(features, weights)
    )
