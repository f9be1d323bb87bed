"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    by_key,
    create_df,
    records,
    run_duckdb_query,
    collect_tuples,
)
from trunkline.defaults import FORECAST_DATE, HOLDINGS_DATE, RUN_TIME
from trunkline.definitions import load_definition, with_dependencies
from trunkline.functions.time import utc_day
from trunkline.models.alarm_volume import (
    alarm_volume_forecast,
    forecast_volume,
    compute_weekday_baseline,
)
from trunkline.models.churn import (
    churn_probability_model,
    build_customer_features,
    predict_churn,
)
from trunkline.models.element_behaviour import (
    SHARE_COLUMNS,
    cluster_by_category_shares,
    element_behaviour_clusters,
)
from trunkline.models.element_failure import element_failure_model, predict_failures
from trunkline.models.log_templates import mine_templates, syslog_template_mining
from trunkline.models.ticket_severity import (
    SEVERITIES,
    predict_severity,
    ticket_severity_model,
)
from trunkline.models.upsell import recommend_products, upsell_recommendations
from trunkline.silver.customers import CUSTOMER_TABLES
from trunkline.silver.inventory import get_inventory_elements
from trunkline.silver.syslog import syslog_event_extraction
from trunkline.sources.exports import read_tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    mean_rank = scores.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = churn_probability_model(spark, large_dir).toPandas()
    assert len(scored) == run_duckdb_query("FROM customers", large_dir).num_rows
    assert scored.churn_probability.between(0, 1).all()
    labelled = scored.dropna(subset="churned")
    assert area_under_roc(labelled.churned, labelled.churn_probability) >= 0.70
    assert labelled.churn_probability.mean() == pytest.approx(
        labelled.churned.mean(), abs=0.05
    )


def test_churn_label_does_not_leak_into_own_prediction(spark, tiny_dir):
    features = build_customer_features(
        *read_tables(spark, tiny_dir, *CUSTOMER_TABLES), RUN_TIME.date()
    )
    is_test_customer = col("customer_id") == features.dropna().first().customer_id
    flipped = features.withColumn("churned", col("churned") != is_test_customer)
    before, after = (
        predict_churn(df).where(is_test_customer).first() for df in (features, flipped)
    )
    assert before.churned != after.churned
    assert before.churn_probability == pytest.approx(after.churn_probability, abs=1e-9)


def test_ticket_severity_meets_accuracy_threshold_on_holdout(spark, data_dir):
    tickets = ticket_severity_model(spark, data_dir).toPandas()
    assert tickets.predicted_severity.isin(SEVERITIES).all()
    labelled = tickets[tickets.severity.isin(SEVERITIES)]
    assert len(labelled) < len(tickets)
    assert (labelled.severity == labelled.predicted_severity).mean() >= 0.72


def test_severity_prediction_uses_full_text_and_is_case_insensitive(spark):
    # Synthetic ticket texts.
    examples = [
        ("CRITICAL", "whole straße is dark"),
        ("MINOR", "invoice layout"),
        ("MINOR", "invoice late"),
    ]
    texts = [
        "STRASSE DARK",
        "straße dark",
        ". " * 20_000 + "dark straße",
        "Invoice",
        "",
        None,
    ]
    predictions = predict_severity(
        create_df(spark, "severity string, ticket_text string", examples),
        create_df(spark, "id long, ticket_text string", enumerate(texts)),
    )
    assert (
        list(by_key(predictions, "id", "predicted_severity").values())
        == ["CRITICAL"] * 3 + ["MINOR"] * 3
    )


def test_element_failure_model_meets_auc_threshold_without_temporal_leakage(
    spark, data_dir
):
    predictions = element_failure_model(spark, data_dir)
    elements = predictions.toPandas()
    failures_sql = """-- uses: network_events_enriched
        SELECT element_id FROM network_events_enriched
        WHERE region_id IS NOT NULL AND severity = 'CRITICAL'
          AND ingestion_time::DATE BETWEEN '2024-02-01' AND '2024-02-07'"""
    expected = run_duckdb_query(with_dependencies(failures_sql), data_dir)[
        "element_id"
    ].to_pylist()
    assert set(elements.element_id[elements.failed]) == set(expected)
    assert area_under_roc(elements.failed, elements.failure_probability) >= 0.70

    network_elements, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    historical_alarms = alarms.where(utc_day("ingestion_time") < FORECAST_DATE)
    history_predictions = predict_failures(
        get_inventory_elements(network_elements), historical_alarms, FORECAST_DATE
    )
    assert_same_rows(history_predictions.drop("failed"), predictions.drop("failed"))


def test_behaviour_clusters_have_low_within_cluster_variance(spark, data_dir):
    elements = element_behaviour_clusters(spark, data_dir).toPandas()
    shares = elements[list(SHARE_COLUMNS)]
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(elements.cluster_id) == {0, 1, 2, 3}
    assert elements.groupby(list(SHARE_COLUMNS)).cluster_id.nunique().max() == 1
    within_cluster_sse = (
        ((shares - shares.groupby(elements.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    shares = create_df(
        spark,
        ", ".join(f"{name} double" for name in SHARE_COLUMNS),
        [(1.0, 0.0, 0.0, 0.0)] * 2,
    )
    assert collect_tuples(cluster_by_category_shares(shares), "cluster_id") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize(
    ("sample", "allowed_share"), [("data_dir", 1.0), ("large_dir", 0.7)]
)
def test_volume_forecast_beats_monthly_mean_baseline(
    spark, request, sample, allowed_share
):
    export_dir = request.getfixturevalue(sample)
    totals_sql = """-- uses: network_events_enriched
        SELECT region_id, count(*) FILTER (ingestion_time < '2024-02-01') / 31 AS january_mean,
               count(*) FILTER (ingestion_time::DATE BETWEEN '2024-02-01' AND '2024-02-07') AS week_total
        FROM network_events_enriched WHERE region_id IS NOT NULL GROUP BY ALL HAVING january_mean > 0"""
    regions = run_duckdb_query(with_dependencies(totals_sql), export_dir).to_pandas()
    forecast = (
        alarm_volume_forecast(spark, export_dir).toPandas().merge(regions, how="outer")
    )
    assert len(forecast) == 7 * len(regions)
    assert (
        forecast.groupby("region_id").actual_rows.transform("sum")
        == forecast.week_total
    ).all()
    errors = (
        forecast[["forecast_rows", "january_mean"]]
        .sub(forecast.actual_rows, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_rows < allowed_share * errors.january_mean


@pytest.mark.parametrize(
    ("load", "week"),
    [
        ({-14: 10, -7: 20, -1: 4}, [15, 0, 0, 0, 0, 0, 2]),
        ({-2: 6}, [3, 3, 3, 3, 3, 6, 0]),
        ({}, [0] * 7),
    ],
)
def test_weekday_baseline_includes_zero_count_days_and_imputes_unseen_weekdays(
    spark, load, week
):
    assert collect_tuples(
        compute_weekday_baseline(
            create_df(spark, "day int, count long", load.items()), math.inf
        )
    ) == list(enumerate(week))


def test_old_alarms_affect_volume_and_failure_forecasts(spark):
    old_time = at(days=-70)
    regions = create_df(
        spark,
        "region_id int, ingestion_time timestamp",
        [(1, old_time)] * 500 + [(2, at(days=20))],
    )
    assert (
        forecast_volume(regions, FORECAST_DATE)
        .where("region_id = 1")
        .agg(F.sum("forecast_rows"))
        .first()[0]
        > 1
    )

    inventory = spark.range(40).selectExpr(
        "id AS element_id", "'' AS element_type", "'' AS network_status"
    )
    alarms = [
        ("a", "MAJOR", None, str(element), None, None, old_time)
        for element in range(21)
    ]
    alarms += [
        ("a", "CRITICAL", None, str(element), None, None, at(days=20))
        for element in range(20)
    ]
    predictions = predict_failures(
        inventory, create_df(spark, "network_events", alarms), FORECAST_DATE
    )
    probabilities = by_key(predictions, "element_id", "failure_probability")
    assert probabilities[20] > 0.5 > probabilities[21]


def test_recommendation_hit_rate_is_at_least_twice_popularity_baseline(
    spark, large_dir
):
    insights = run_duckdb_query(
        load_definition("customer_insights"), large_dir
    ).to_pydict()
    opportunity = dict(
        zip(insights["customer_id"], insights["upsell_opportunity"], strict=True)
    )
    holdings = defaultdict(set)
    purchases = defaultdict(set)
    offers = defaultdict(list)
    services = run_duckdb_query(
        "SELECT customer_id, product_code, start_date FROM services", large_dir
    ).drop_null()
    for customer, product, start_date in (row.values() for row in records(services)):
        if customer in opportunity:
            (holdings if start_date < HOLDINGS_DATE else purchases)[customer].add(
                product
            )
    for customer, _, product in collect_tuples(
        upsell_recommendations(spark, large_dir)
    ):
        offers[customer].append(product)

    assert offers.keys() == {
        customer for customer in holdings if opportunity[customer] != "LOW"
    }
    assert all(
        len(products) == len(set(products) - holdings[customer]) == 3
        for customer, products in offers.items()
    )
    popular = [
        name
        for name, _ in Counter(
            name for products in holdings.values() for name in products
        ).most_common()
    ]
    baseline = {
        customer: [name for name in popular if name not in holdings[customer]][:3]
        for customer in offers
    }

    def count_hits(recommendations):
        return sum(
            not purchases[customer].isdisjoint(products)
            for customer, products in recommendations.items()
        )

    assert count_hits(offers) >= 2 * count_hits(baseline) > 0


def collect_recommendations(spark, portfolios, candidates):
    holdings = [
        (customer, product)
        for customer, products in portfolios.items()
        for product in products
    ]
    services = create_df(
        spark,
        "service_id long, customer_id long, product_code string, start_date date",
        [
            (service_id, *holding, date(2020, 1, 1))
            for service_id, holding in enumerate(holdings)
        ],
    )
    customers = create_df(
        spark,
        "customer_id long, is_candidate boolean",
        [(n, n in candidates) for n in portfolios],
    )
    return collect_tuples(recommend_products(customers, services, HOLDINGS_DATE))


def test_recommends_up_to_three_unowned_products(spark, as_if_large):
    offers = collect_recommendations(
        spark,
        {1: "abcdefgh", 2: "abcdefg", 3: "abcde", 4: "abcf", 5: "abcd"},
        candidates=range(5),
    )
    expected = {2: "h", 3: "fgh", 4: "deg"}
    assert offers == [
        (customer, *offer)
        for customer, products in expected.items()
        for offer in enumerate(products, 1)
    ]


def test_rarest_product_in_large_catalogue_is_recommended_by_affinity(spark):
    catalogue = [f"p{i:04}" for i in range(2_500)]
    portfolios = {customer: [product] for customer, product in enumerate(catalogue * 3)}
    portfolios |= {-1: ["x"], -2: ["x", "y"], -3: catalogue[-450:]}
    assert collect_recommendations(spark, portfolios, candidates=[-1, 2_499]) == [
        *((-1, *offer) for offer in enumerate(["y", "p2050", "p2051"], 1)),
        *((2_499, *offer) for offer in enumerate(["p2050", "p2051", "p2052"], 1)),
    ]


def test_template_mining_distinguishes_parameters_from_constant_tokens(spark):
    # Synthetic log messages and user names.
    logins = [
        f"login by {user} from 192.0.2.{host}"
        for user in ("ann", "bo", "cy", "di", "ed")
        for host in range(50)
    ]
    ports = [
        f"port  ge-0/{port} {state}" for port in range(3) for state in ("up", "down")
    ]
    rows = [
        ("syslog/1/a", at(), "INFO", "agent", message) for message in logins + ports
    ]
    rows.append(
        ("syslog/2/a", at(days=30), "ERROR", "agent", "fan stopped\n  at sensor 4")
    )
    schema = "file_path string, logged_at timestamp, log_level string, program string, message string"
    templates = mine_templates(create_df(spark, schema, rows), at(days=31))
    assert collect_tuples(templates, "template", "line_count", "is_rare", "is_new") == [
        ("at sensor <*>", 1, True, True),
        ("fan stopped", 1, True, True),
        ("login by <*> from <*>", 250, False, False),
        ("port <*> down", 3, False, False),
        ("port <*> up", 3, False, False),
    ]


def test_small_template_set_covers_all_log_lines(spark, data_dir):
    line_count = sum(
        message.count("\n") + 1
        for (message,) in collect_tuples(
            syslog_event_extraction(spark, data_dir), "message"
        )
    )
    counts = by_key(
        syslog_template_mining(spark, data_dir), "template_id", "line_count"
    )
    assert sum(counts.values()) == line_count > 100 * len(counts)
