"""Logistic regression whose result is a plain column, so that scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, isnotnull, lit

REGULARIZATION = 0.005
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Learn the probability that the boolean `label` is true. Features must not be null.

    With examples of only one outcome, or none, the answer is their smoothed share.
    """
    examples, positives = training.agg(count(label), count_if(label)).first()
    if positives in (0, examples):
        return lit((positives + 1) / (examples + 2))

    numeric = [feature.cast("double") for feature in features]
    vectors = training.filter(isnotnull(label)).select(
        array_to_vector(array(*numeric)).alias("features"),
        col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(vectors)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), numeric, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
