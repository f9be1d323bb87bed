"""Predict customer churn probability from account type, services and tickets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    trim,
    upper,
    when,
    xxhash64,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.alarms import is_critical
from trunkline.functions.scores import CHURN_RECENT_DAYS, LOYAL_SERVICE_COUNT
from trunkline.functions.services import is_active
from trunkline.functions.time import utc_day
from trunkline.models.logistic import fit_logistic_regression
from trunkline.session import run_concurrently
from trunkline.silver.customers import CUSTOMER_TABLES
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

FOLDS = 5
ACCOUNT_TYPES = ("CONSUMER", "SMALL_BUSINESS", "ENTERPRISE", "GOVERNMENT", "WHOLESALE")
_COUNT_COLUMNS = (
    "services",
    "active",
    "terminated",
    "tickets",
    "critical",
    "unresolved",
    "recent",
)


def build_customer_features(
    customers: DataFrame, services: DataFrame, tickets: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per customer with the churn label, account type, and service and ticket counts."""
    service_counts = services.groupBy("customer_id").agg(
        count("*").alias("services"),
        count_if(is_active()).alias("active"),
        count_if(col("service_status") == "TERMINATED").alias("terminated"),
    )
    ticket_counts = tickets.groupBy("customer_id").agg(
        count("*").alias("tickets"),
        count_if(is_critical()).alias("critical"),
        count_if(isnull("resolved_date")).alias("unresolved"),
        count_if(
            datediff(lit(run_date), utc_day("created_date")) < CHURN_RECENT_DAYS
        ).alias("recent"),
    )
    return (
        customers.select(
            "customer_id", "churned", upper(trim("account_type")).alias("account_type")
        )
        .join(service_counts, "customer_id", "left")
        .join(ticket_counts, "customer_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )


def predict_churn(customer_features: DataFrame) -> DataFrame:
    """Return out-of-fold churn predictions, so a customer's own label cannot leak into their score."""
    fold = col("fold")
    with_folds = materialize(
        customer_features.withColumn("fold", pmod(xxhash64("customer_id"), lit(FOLDS)))
    )

    def fit_fold(holdout: int) -> Column:
        return when(
            fold == holdout,
            fit_logistic_regression(
                with_folds.filter(fold != holdout), _features(), "churned"
            ),
        )

    probability = coalesce(
        *run_concurrently(customer_features.sparkSession, fit_fold, range(FOLDS))
    )
    return with_folds.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _features() -> list[Column]:
    """Return the feature expressions. Counts are log-scaled so one wholesale account cannot dominate the fit."""
    return [
        *map(log1p, _COUNT_COLUMNS),
        col("active") == 0,
        col("active") < LOYAL_SERVICE_COUNT,
        col("recent") > 0,
        col("terminated") / greatest("services", lit(1)),
        *(col("account_type").eqNullSafe(name) for name in ACCOUNT_TYPES),
    ]


def churn_probability_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_TIME.date()
) -> DataFrame:
    """Predict each customer's churn probability to refine the rule-based churn label."""
    return predict_churn(
        build_customer_features(
            *read_tables(spark, data_dir, *CUSTOMER_TABLES), run_date
        )
    )
