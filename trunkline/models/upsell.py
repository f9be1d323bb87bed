"""Product recommendations using item-based collaborative filtering.

The model is an affinity table describing the average portfolio composition of each product's owners. A product's
score for a customer is the sum of its affinities to the products they own, with ties broken by popularity.
Identical portfolios are deduplicated, weighted by customer count and scored once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trunkline.defaults import HOLDINGS_DATE, RUN_TIME
from trunkline.functions.checksums import set_fingerprint
from trunkline.gold.customers import label_customers
from trunkline.operators.ordered import RunningAggregate, running
from trunkline.operators.rows import top_per_key, union_all
from trunkline.operators.skew import (
    skew_join,
    get_shuffle_partitions,
    hint_sort_merge_join,
)
from trunkline.silver.customers import CUSTOMER_TABLES, build_customer_360
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 3
# The self-join of a large portfolio is split into tiles, each with about this many products on one side.
_PRODUCTS_PER_TILE = 100
# Decimal sums are order-independent, so rounding differences cannot break ties.
_WEIGHT_TYPE = "decimal(28,15)"


def recommend_products(
    customers: DataFrame, services: DataFrame, as_of: date
) -> DataFrame:
    """Return the top unowned products, ranked by `place`, for each `is_candidate` customer with holdings.

    Only services that belong to `customers` and started before `as_of` are used, regardless of status.
    """
    started_services = services.filter(
        isnotnull("product_code") & (col("start_date") < as_of)
    )
    customer_services = skew_join(
        started_services, customers, "customer_id", spread_by="service_id", how="inner"
    )
    holdings = materialize(
        customer_services.select(
            "customer_id", "is_candidate", "product_code"
        ).distinct()
    )
    catalogue = _rank_by_popularity(holdings)
    customer_portfolios = materialize(
        holdings.groupBy("customer_id", "is_candidate").agg(
            set_fingerprint("product_code").alias("portfolio"), count("*").alias("size")
        )
    )
    distinct_portfolios = customer_portfolios.groupBy("portfolio", "size").agg(
        F.min("customer_id").alias("customer_id"),
        count("*").alias("owners"),
        F.max("is_candidate").alias("wanted"),
    )
    portfolio_items = skew_join(
        holdings,
        distinct_portfolios,
        "customer_id",
        spread_by="product_code",
        how="inner",
    )
    portfolio_items = materialize(
        skew_join(
            materialize(portfolio_items),
            catalogue,
            "product_code",
            spread_by="portfolio",
        )
    )

    top_products = _top_unowned_products(
        portfolio_items.filter("wanted").select("portfolio", "product"),
        _compute_affinities(portfolio_items),
        catalogue,
    )
    recommendations = skew_join(
        customer_portfolios.filter("is_candidate"),
        top_products,
        "portfolio",
        spread_by="customer_id",
        how="inner",
    )
    return recommendations.select("customer_id", "place", "product_code")


def _rank_by_popularity(holdings: DataFrame) -> DataFrame:
    """Return each `product_code` with its popularity rank as `product`, where 1 is the most widely owned."""
    products = holdings.groupBy("product_code").agg(
        lit(0).alias("market"), (-count("*")).alias("rarity")
    )
    ranked = running(
        materialize(products),
        ["market"],
        ["rarity", "product_code"],
        product=RunningAggregate(F.sum, lit(1)),
    )
    return materialize(ranked.select("product_code", "product"))


def _compute_affinities(portfolio_items: DataFrame) -> DataFrame:
    """Return the share of each `product`'s owners who also own `other`, weighted by inverse portfolio size."""
    weight = F.sum((col("owners") / col("size")).cast(_WEIGHT_TYPE))
    tile_count = ceil(col("size") / _PRODUCTS_PER_TILE)
    left = portfolio_items.withColumn("tile", pmod(xxhash64("product"), tile_count))
    left = left.repartition(
        get_shuffle_partitions(portfolio_items.sparkSession), "portfolio", "tile"
    )
    exploded_tiles = explode(sequence(lit(0), tile_count - 1)).alias("tile")
    right = portfolio_items.select(
        "portfolio", exploded_tiles, col("product").alias("other")
    )
    cooccurrences = left.join(
        hint_sort_merge_join(right), ["portfolio", "tile"]
    ).filter("product != other")
    cooccurrences = cooccurrences.groupBy("product", "other").agg(
        weight.alias("together")
    )
    pair_weights = cooccurrences.join(
        portfolio_items.groupBy("product").agg(weight.alias("holders")), "product"
    )
    affinity = (col("together").cast("double") / col("holders")).cast(_WEIGHT_TYPE)
    return materialize(
        pair_weights.select("product", "other", affinity.alias("affinity"))
    )


def _top_unowned_products(
    portfolio_items: DataFrame, affinities: DataFrame, catalogue: DataFrame
) -> DataFrame:
    repartitioned = portfolio_items.repartition(
        get_shuffle_partitions(portfolio_items.sparkSession), *portfolio_items.columns
    )
    related_products = skew_join(
        repartitioned, affinities, "product", spread_by="portfolio", how="inner"
    )
    # The most popular unowned products rank either at the top overall or just after an owned product.
    fallback_ranges = (
        sequence(rank + 1, rank + RECOMMENDATIONS_PER_CUSTOMER)
        for rank in (lit(0), col("product"))
    )
    candidates = [
        related_products.selectExpr("portfolio", "other AS product", "affinity"),
        portfolio_items.withColumn("product", explode(concat(*fallback_ranges))),
        portfolio_items.withColumn("is_held", lit(True)),
    ]
    scores = union_all(candidates).groupBy("portfolio", "product")
    scores = scores.agg(
        F.sum("affinity").alias("score"), count("is_held").alias("times_held")
    )
    unowned = scores.filter(
        (col("times_held") == 0) & (col("product") <= catalogue.count())
    )
    top_products = top_per_key(
        unowned,
        ["portfolio"],
        [desc_nulls_last("score"), asc("product")],
        RECOMMENDATIONS_PER_CUSTOMER,
    )
    return skew_join(
        materialize(top_products), catalogue, "product", spread_by="portfolio"
    )


def upsell_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = HOLDINGS_DATE,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Recommend three products to each customer with a high or medium upsell opportunity."""
    customers, services, tickets = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    labelled = label_customers(
        build_customer_360(customers, services, tickets), run_date
    )
    is_candidate = (
        col("upsell_opportunity").isin("HIGH", "MEDIUM").alias("is_candidate")
    )
    return recommend_products(
        labelled.select("customer_id", is_candidate), services, as_of
    )
