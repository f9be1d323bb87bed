"""Entity resolution for customer records across legacy systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from trunkline.migration.cleansing import normalize_customer_fields
from trunkline.operators.graph.components import with_components
from trunkline.operators.similar_texts import find_similar_pairs
from trunkline.operators.skew import skew_join, with_group_aggregates
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

CONTACT_DETAILS = ("contact_email", "contact_phone")
# A contact detail shared by more customers than this is treated as a placeholder, e.g. a shop's phone number.
PLACEHOLDER_LIMIT = 20


def fuzzy_match_names(customers: DataFrame) -> DataFrame:
    """Return all customer pairs from different systems with the same postal code and names within edit distance 2.

    Records are deduplicated by postal code, name and source system before matching, so thousands of identical
    names add no matching cost unless they appear in the result.
    """
    variant_cols = ["postal_code", "customer_name", "source_system"]
    records = materialize(
        normalize_customer_fields(customers)
        .select("customer_id", *variant_cols)
        .dropna()
    )
    # Put the count first so that struct comparison orders name variants by record count.
    variants = records.groupBy(*variant_cols).count().select("count", *variant_cols)
    pairs = (
        find_similar_pairs(materialize(variants), "postal_code", "customer_name")
        .filter(col("left.source_system") != col("right.source_system"))
        .select(
            least("left", "right").alias("rarer"),
            greatest("left", "right").alias("commoner"),
            "distance",
        )
    )
    by_rare_variant = pairs.select("rarer.*", "commoner", "distance")
    rare_matches = skew_join(
        records, by_rare_variant, variant_cols, spread_by="customer_id", how="inner"
    )
    by_common_variant = rare_matches.selectExpr(
        "commoner.*", "customer_id AS partner_id", "distance"
    )
    return skew_join(
        records, by_common_variant, variant_cols, spread_by="customer_id", how="inner"
    ).select(
        least("customer_id", "partner_id").alias("customer_id"),
        greatest("customer_id", "partner_id").alias("other_customer_id"),
        "postal_code",
        col("distance").alias("name_distance"),
    )


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Assign a master ID to each connected component of customers linked by shared emails or phone numbers.

    Each customer is linked only to the lowest customer ID sharing a contact detail, which is enough to connect them.
    """
    contacts = materialize(
        normalize_customer_fields(customers)
        .unpivot("customer_id", CONTACT_DETAILS, "kind", "value")
        .dropna()
    )
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("b"))
        .filter(col("holders").between(2, PLACEHOLDER_LIMIT))
    )
    edges = skew_join(
        contacts,
        shared_contacts,
        ["kind", "value"],
        spread_by="customer_id",
        how="inner",
    )
    vertices = customers.select("customer_id", "source_system")
    return with_group_aggregates(
        with_components(
            vertices, "customer_id", edges.withColumnRenamed("customer_id", "a")
        ),
        "component",
        F.min("customer_id").alias("master_customer_id"),
        count("*").alias("cluster_size"),
        count_distinct("source_system").alias("system_count"),
        spread_by="customer_id",
    ).drop("component", "source_system")


def legacy_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers entered in two legacy systems under slightly different names."""
    return fuzzy_match_names(read_table(spark, data_dir, "customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same master ID to customer records that share contact details."""
    return cluster_identities(read_table(spark, data_dir, "customers"))
