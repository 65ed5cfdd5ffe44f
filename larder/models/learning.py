"""Training and scoring helpers for linear and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

#: Number of feature hashing buckets, fixed so that model size does not grow with the data.
NUM_HASH_FEATURES = 1 << 16
#: Logistic regression runs until the relative loss improvement is below this, with no iteration cap.
LOGISTIC_TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1


def finite_or_zero(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinity with 0."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return when(F.abs(number) < float("inf"), number).otherwise(0.0)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    ridge: float,
    weight: Column | None = None,
    intercept: bool = True,
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression."""
    inputs = [finite_or_zero(feature) for feature in features]
    vectorized_df = train_df.select(
        array_to_vector(array(*inputs)).alias("features"),
        finite_or_zero(target).alias("label"),
        (lit(1.0) if weight is None else finite_or_zero(weight)).alias("weight"),
    )
    model = LinearRegression(
        regParam=ridge, solver="normal", weightCol="weight", fitIntercept=intercept
    ).fit(vectorized_df)
    terms = (
        value * float(coef) for value, coef in zip(inputs, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def predict_risk(
    scoring_df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    spread: float,
) -> DataFrame:
    """Train on ``train_df`` and add ``risk``, the probability of ``label_col``, to ``scoring_df``.

    The label is boolean. String features are categorical, and all others must be finite numbers.
    ``spread`` is the prior standard deviation of a category's effect, in log odds. It shrinks rare
    categories towards the average, and null or unseen categories get the average itself.
    """
    n_samples, n_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if n_positives in (0, n_samples):
        return scoring_df.withColumn("risk", lit((n_positives + 1) / (n_samples + 2)))
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    vectorized_df = hasher.transform(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(
        regParam=1 / (n_samples * spread**2),
        standardization=False,
        maxIter=_NO_LIMIT,
        tol=LOGISTIC_TOLERANCE,
    ).fit(vectorized_df)
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("risk")
    )
