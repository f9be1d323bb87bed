"""Predict a ticket's severity from its text."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    upper,
)

from trunkline.defaults import TICKET_TRAINING_END
from trunkline.sources.exports import read_table

SEVERITIES = ("CRITICAL", "MAJOR", "MINOR")
DEFAULT_SEVERITY = "MINOR"


def predict_severity(training_data: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add `predicted_severity` to `tickets` using a bag-of-words naive Bayes classifier on the full text.

    Feature hashing avoids building a vocabulary, so training takes a single pass. Term frequencies are
    binary, so a pasted log does not outweigh the problem description.
    """
    labels = sorted(training_data.agg(collect_set("severity")).first()[0])
    if len(labels) < 2:
        return tickets.withColumn(
            "predicted_severity", lit(labels[0] if labels else DEFAULT_SEVERITY)
        )

    # The uppercase round trip also case-folds letters such as "ß" that have multiple lowercase spellings.
    normalized_text = lower(upper(lower(coalesce("ticket_text", lit("")))))
    label_index = array_position(lit(labels), col("severity")) - 1
    model = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text",
                outputCol="words",
                pattern=r"[^\p{L}\p{N}]+",
                toLowercase=False,
            ),
            HashingTF(
                inputCol="words", outputCol="features", binary=True, numFeatures=2**16
            ),
            NaiveBayes(smoothing=0.01, probabilityCol="", rawPredictionCol=""),
        ]
    ).fit(
        training_data.select(normalized_text.alias("text"), label_index.alias("label"))
    )
    predicted_severity = lit(labels)[col("prediction").cast("int")].alias(
        "predicted_severity"
    )
    return model.transform(tickets.withColumn("text", normalized_text)).select(
        *tickets.columns, predicted_severity
    )


def ticket_severity_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TICKET_TRAINING_END
) -> DataFrame:
    """Train on labelled tickets created before `training_end` and predict the severity of all others."""
    tickets = read_table(spark, data_dir, "trouble_tickets")
    is_training_row = (col("created_date") < lit(training_end)) & col("severity").isin(
        *SEVERITIES
    )
    predictions = predict_severity(
        tickets.filter(is_training_row),
        tickets.filter(~is_training_row.eqNullSafe(True)),
    )
    return predictions.select("ticket_id", "severity", "predicted_severity")
