"""Tests for model quality on held-out data and for data leakage. Review comments in this file are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice, permutations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from quayside.definitions import load_sql_definition
from quayside.models.categories import product_category_model
from quayside.models.demand import category_demand_forecast, forecast_weekly_units
from quayside.models.freight import freight_model
from quayside.models.late_delivery import late_delivery_model, build_order_features
from quayside.models.recommendations import (
    PRIOR_BUYERS,
    product_recommendations,
    recommend,
)
from quayside.models.segments import customer_segments, add_farthest_centroids
from quayside.models.sentiment import review_sentiment_model
from quayside.models.themes import review_complaint_topics
from quayside.plans.mart import Mart
from quayside.session import create_small_df
from tests.odd_feeds import make_edge_case_feeds
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    sample_archive,
    write_archive,
)

LATER = datetime(2019, 6, 1)


def area_under_curve(predictions_df) -> float:
    _, labels, probabilities = map(np.array, zip(*collect_rows(predictions_df)))
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    ranks = pd.Series(probabilities).rank()[labels]
    return (ranks.mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_late_delivery_model_meets_auc_threshold_and_is_saved(spark, tmp_path):
    path = str(tmp_path / "model")
    assert (
        area_under_curve(
            late_delivery_model(spark, sample_archive("sf0.01"), model_path=path)
        )
        >= 0.75
    )
    assert PipelineModel.load(path).stages


def test_order_features_exclude_post_purchase_data(spark, tmp_path):
    base_order = {
        "customer_id": "c",
        "order_purchase_timestamp": "2019-03-01",
        "order_estimated_delivery_date": "2019-03-20",
    }
    orders = [
        {
            **base_order,
            "order_id": "early",
            "order_status": "delivered",
            "order_delivered_customer_date": "2019-03-02",
        },
        {
            **base_order,
            "order_id": "late",
            "order_status": "canceled",
            "order_delivered_customer_date": "2019-09-09",
        },
    ]
    early, late = collect_rows(
        build_order_features(
            Mart.of_archive(spark, write_archive(tmp_path, orders=orders))
        )
    )
    assert (early[2], late[2]) == (False, True) and early[3] == late[3] != []


def test_sentiment_model_meets_auc_threshold(spark):
    assert (
        area_under_curve(review_sentiment_model(spark, sample_archive("sf0.01"))) >= 0.9
    )


def test_sentiment_depends_only_on_full_comment_text(spark, tmp_path):
    train_reviews = [("1", "broken") if i % 2 else ("5", "lovely") for i in range(20)]
    train_reviews += [("1", "mouldy"), ("5", "superb")]
    test_reviews = {
        "plain": ("5", "broken"),
        "loud": ("1", "BROKEN"),
        "long": ("4", "so " * 9000 + "broken"),
        "new": ("2", "zzz"),
    }
    test_reviews |= {
        "rare": ("5", "mouldy"),
        "neutral": ("3", "broken"),
        "blank": ("1", " \r\n"),
    }
    records = [
        {
            "review_id": str(review_id),
            "review_score": score,
            "review_comment_message": comment,
        }
        | ({"landed_at": LATER} if review_id in test_reviews else {})
        for review_id, (score, comment) in (
            *enumerate(train_reviews),
            *test_reviews.items(),
        )
    ]
    scores = {
        row[0]: row[2]
        for row in collect_rows(
            review_sentiment_model(
                spark, write_archive(tmp_path, order_reviews=records)
            )
        )
    }
    assert (
        scores.keys() == {"plain", "loud", "long", "new", "rare"}
        and scores["rare"] > 0.55
    )
    assert (
        scores["plain"]
        == scores["loud"]
        == scores["long"]
        > scores["new"]
        == pytest.approx(0.5, abs=0.01)
    )


def test_freight_model_beats_median_baseline(spark):
    _, _, actual, predicted = zip(
        *collect_rows(freight_model(spark, sample_archive("sf0.01")))
    )
    actual = np.array(actual, float)
    assert (
        np.abs(actual - predicted).mean()
        <= 0.6 * np.abs(actual - np.median(actual)).mean()
    )


def test_freight_model_scores_each_line_once_without_target_leakage(
    spark, odd_archive, tmp_path
):
    feeds = make_edge_case_feeds()
    for line in feeds["order_items"]:
        if line["landed_at"] >= datetime(2019, 1, 1) and (
            line["freight_value"] or ""
        ).startswith("5."):
            line["freight_value"] = "500"
    predictions_df = freight_model(spark, odd_archive).drop("freight_value")
    assert_rows_equal(
        freight_model(spark, write_archive(tmp_path, **feeds)).drop("freight_value"),
        collect_rows(predictions_df),
    )
    lines = (
        connect_duckdb(odd_archive)
        .sql(load_sql_definition("silver_order_items"))
        .filter("freight_value > 0 AND landed_at >= '2019-01-01'")
    )
    assert predictions_df.where("predicted_freight BETWEEN 0 AND 1e6").count() == len(
        collect_rows(lines)
    )


def test_category_model_beats_majority_class_baseline(spark):
    predictions = collect_rows(product_category_model(spark, sample_archive("sf0.01")))
    test_pairs = [
        (actual, predicted)
        for _, role, actual, predicted in predictions
        if role == "test"
    ]
    majority_count = Counter(actual for actual, _ in test_pairs).most_common(1)[0][1]
    assert sum(
        actual == predicted for actual, predicted in test_pairs
    ) >= majority_count + 0.3 * len(test_pairs)
    assert all(predicted is not None for *_, predicted in predictions)


def test_models_train_on_single_example_with_missing_features(spark, tmp_path):
    order = {
        "customer_id": "c",
        "order_status": "created",
        "order_estimated_delivery_date": "2020-01-01",
    }
    order["order_delivered_customer_date"] = "2019-01-01"
    archive = write_archive(
        tmp_path,
        products=[
            {"product_id": "b", "product_category_name": "toys"},
            {"product_id": "c"},
        ],
        order_items=[
            {"price": "1", "freight_value": "7"},
            {"price": "1", "freight_value": "9", "landed_at": LATER},
        ],
        orders=[
            {
                **order,
                "order_id": str(year),
                "order_purchase_timestamp": f"{year}-05-05",
            }
            for year in (2018, 2019)
        ],
        customers=[
            {
                "customer_id": "c",
                "customer_unique_id": "u",
                "customer_zip_code_prefix": "1",
            }
        ],
    )
    assert_rows_equal(
        product_category_model(spark, archive), [("c", "missing", None, "toys")]
    )
    assert_rows_equal(
        freight_model(spark, archive).select("predicted_freight"), [(7.0,)]
    )
    assert_rows_equal(late_delivery_model(spark, archive), [("2019", False, 1 / 3)])
    assert_rows_equal(customer_segments(spark, archive), [("u", 1, 0.0)])


def test_segments_are_compact_converged_and_numbered_by_size(spark):
    archive = sample_archive("sf0.01")
    _, segments, distances = map(
        np.array, zip(*collect_rows(customer_segments(spark, archive)))
    )
    points = np.log1p(
        np.array(
            [
                row[1:4]
                for row in collect_rows(
                    connect_duckdb(archive).sql(load_sql_definition("customer_rfm"))
                )
            ],
            float,
        )
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments - 1]
    )
    assert (centroid_distances.argmin(axis=1) == segments - 1).mean() >= 0.98
    assert (distances**2).sum() <= 0.35 * (points**2).sum()
    assert (np.diff(np.bincount(segments)[1:]) <= 0).all()


def test_forecast_captures_trend_and_yearly_seasonality():
    units = {
        day: 1000 + day + (2000 if day % 365 == 10 else 0) for day in range(-730, 0)
    }
    off_peak, peak = forecast_weekly_units(units, 2)
    assert off_peak == pytest.approx(7 * 1003, rel=0.1) and peak > 1.4 * off_peak


def test_forecast_reflects_seasonal_peak_from_three_years_ago():
    baseline = dict.fromkeys(range(-1200, 0), 100)
    assert (
        forecast_weekly_units(baseline | {3 - 3 * 365: 2000}, 1)[0]
        > 1.5 * forecast_weekly_units(baseline, 1)[0]
    )


def test_empty_segment_is_reseeded_at_farthest_point(spark):
    points_df = create_small_df(
        spark,
        [([value, 0.0, 0.0],) for value in (0.0, 1.0, 5.0, 9.0)],
        "point array<double>",
    )
    assert [
        centroid[0] for centroid in add_farthest_centroids(points_df, [[0.0] * 3], 3)
    ] == [0, 9, 5]


def test_forecast_beats_category_weekly_mean_baseline(spark):
    archive = sample_archive("sf0.1")
    baseline = connect_duckdb(archive).sql(load_sql_definition("mean_weekly_demand"))
    weekly_means = dict(collect_rows(baseline))
    forecast = collect_rows(category_demand_forecast(spark, archive))
    assert Counter(row[0] for row in forecast) == dict.fromkeys(weekly_means, 13)
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error <= 0.8 * sum(
        abs(actual - weekly_means[category]) for category, _, actual, _ in forecast
    )


def test_sales_after_cutoff_affect_actuals_but_not_forecast(
    spark, odd_archive, tmp_path
):
    feeds = make_edge_case_feeds()
    cutoff = date(2018, 10, 1)
    feeds["orders"] = [
        order
        for order in feeds["orders"]
        if (order["order_purchase_timestamp"] or "") < str(cutoff)
    ]
    full_df, truncated_df = (
        category_demand_forecast(spark, archive, cutoff)
        for archive in (odd_archive, write_archive(tmp_path, **feeds))
    )
    assert_rows_equal(
        truncated_df.drop("actual_lines"), collect_rows(full_df.drop("actual_lines"))
    )
    assert (
        truncated_df.where("actual_lines > 0").isEmpty()
        and not full_df.where("actual_lines > 0").isEmpty()
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(8)
    products = [f"p{i:02}" for i in range(70)]
    sizes = [70, 66, 40, *rng.choices([1, 2, 5, 12], k=80)]
    histories = {f"u{i}": rng.sample(products, size) for i, size in enumerate(sizes)}
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    pair_counts = Counter(
        pair for history in histories.values() for pair in permutations(history, 2)
    )

    def score(history, product):
        rule_scores = (
            (pair_counts[item, product] - 1) / (buyer_counts[item] + PRIOR_BUYERS)
            for item in history
        )
        return max([buyer_counts[product] / len(histories), *rule_scores])

    expected = [
        (customer, product, rank)
        for customer, history in histories.items()
        for rank, product in enumerate(
            sorted(
                buyer_counts.keys() - history, key=lambda p: (-score(history, p), p)
            )[:10],
            1,
        )
    ]
    purchases = [
        (customer, item, time)
        for customer in histories
        for time, item in enumerate(histories[customer] * 2)
    ]
    assert_rows_equal(
        recommend(
            create_small_df(spark, purchases, "u string, p string, t int"), 10
        ).drop("score"),
        expected,
    )


def test_high_volume_buyers_have_equal_weight(spark):
    resellers_df = spark.range(6000).selectExpr(
        "id DIV 2000 AS person", "id % 2000 AS product", "id AS time"
    )
    other_buyers_df = spark.range(100).selectExpr(
        "id + 10", "IF(id = 0, 1500, id)", "id"
    )
    recommendation_df = recommend(resellers_df.union(other_buyers_df), 1).where(
        "group = 10"
    )
    assert_rows_equal(
        recommendation_df.select("other", "score"), [(0, 2 / (4 + PRIOR_BUYERS))]
    )


def test_cooccurrence_spans_full_purchase_history(spark):
    product_expr = "CASE id % 1000 WHEN 0 THEN 9000 WHEN 999 THEN 9001 ELSE id END"
    resellers_df = spark.range(3000).selectExpr(
        "id DIV 1000 AS person", f"{product_expr} AS product", "id AS time"
    )
    other_buyers_df = spark.range(100).selectExpr(
        "id + 10", "CASE WHEN id = 0 THEN 9000 WHEN id < 10 THEN 1 ELSE id END", "id"
    )
    recommendation_df = recommend(resellers_df.union(other_buyers_df), 1).where(
        "group = 10"
    )
    assert_rows_equal(
        recommendation_df.select("other", "score"), [(9001, 2 / (4 + PRIOR_BUYERS))]
    )


def test_recommendation_hit_rate_beats_best_seller_baseline(spark):
    archive = sample_archive("sf0.1")
    purchases = connect_duckdb(archive).sql(load_sql_definition("bought_products"))
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, is_holdout in collect_rows(purchases):
        if None not in (customer, product, is_holdout):
            (holdout if is_holdout else train)[customer].add(product)
    for customer, _, product in collect_rows(product_recommendations(spark, archive)):
        recommended[customer].add(product)
    assert all(
        len(recommended[customer] - history) == 10
        for customer, history in train.items()
    )

    buyer_counts = Counter(product for history in train.values() for product in history)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set(islice((p for p in best_sellers if p not in train[customer]), 10))
        for customer in train
    }
    hits, baseline_hits = (
        sum(bool(top_k[customer] & holdout[customer]) for customer in train)
        for top_k in (recommended, baseline)
    )
    assert hits >= 1.2 * baseline_hits


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = Random(9)
    filler_words = ["the", "order", "was", "and", "it"]
    topics = {
        "slow": ["late", "waiting", "courier", "weeks"],
        "faulty": ["broken", "cracked", "torn", "leaking"],
    }
    reviews = [
        {
            "review_id": "terse",
            "review_score": "1",
            "review_comment_message": "the order",
        }
    ]
    for i in range(300):
        topic = rng.choice([*topics, "happy"])
        comment = " ".join(
            rng.sample(filler_words, 3)
            + rng.sample(topics.get(topic, ["great", "fine", "good"]), 3)
        )
        score = "5" if topic == "happy" else "1"
        reviews.append(
            {
                "review_id": f"{topic} {i}",
                "review_score": score,
                "review_comment_message": comment,
            }
        )
    assignments = collect_rows(
        review_complaint_topics(spark, write_archive(tmp_path, order_reviews=reviews))
    )
    assert {row[0] for row in assignments} == {
        review["review_id"] for review in reviews if review["review_score"] == "1"
    }
    for review, topic, topic_words, _ in assignments:
        assert topic and (
            review == "terse"
            or set(topic_words.split()[:4]) == set(topics[review.split()[0]])
        )


@pytest.mark.parametrize(
    "model",
    [
        late_delivery_model,
        review_sentiment_model,
        product_category_model,
        product_recommendations,
        customer_segments,
    ],
)
def test_predictions_are_not_null_for_edge_case_rows(spark, odd_archive, model):
    predictions = [row[-1] for row in collect_rows(model(spark, odd_archive))]
    assert predictions and not pd.isna(predictions).any()
