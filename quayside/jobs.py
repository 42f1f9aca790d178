"""Registry of jobs that can be run by name. Each takes a session and a location, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.models import (
    categories,
    demand,
    freight,
    late_delivery,
    recommendations,
    segments,
    sentiment,
    themes,
)
from quayside.plans import gold, incremental, snapshot
from quayside.quality import audits, builds, publish, repairs, suite
from quayside.reports import customers, geography, orders, products, ratings, revenue
from quayside.streaming import sales, silver
from quayside.streaming.orders import stream_daily_orders

Job = Callable[[SparkSession, str], DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Reports, audits and models. They read a warehouse or an archive.
REPORTS = _index_by_name(
    revenue.star_revenue,
    revenue.revenue_cube,
    revenue.daily_revenue_trend,
    revenue.revenue_by_historic_state,
    revenue.payment_mix,
    ratings.star_review_scores,
    ratings.category_review_scores,
    ratings.seller_scorecard,
    orders.identity_bridge,
    orders.order_fulfilment,
    orders.order_drill_across,
    orders.open_order_backlog,
    orders.approx_delivery_percentiles,
    customers.cohort_retention,
    customers.customer_rfm,
    customers.customer_history_backfill,
    customers.customer_identity_groups,
    customers.customer_moves,
    customers.approx_distinct_buyers,
    snapshot.snapshot_as_of,
    products.top_products_per_category,
    products.product_abc_classes,
    products.basket_rules,
    products.product_copurchase_rank,
    geography.freight_by_distance,
    geography.nearest_seller_of_product,
    geography.zip_geometric_median,
    geography.conform_city_names,
    suite.repeated_keys,
    suite.broken_grain,
    suite.missing_values,
    suite.unaccepted_values,
    suite.orphaned_keys,
    audits.cast_failure_audit,
    audits.fact_fanout_audit,
    audits.late_parent_report,
    audits.approx_bronze_profile,
    audits.feed_freshness,
    audits.calendar_coverage,
    repairs.quarantine_repair_yield,
    late_delivery.late_delivery_model,
    freight.freight_model,
    sentiment.review_sentiment_model,
    themes.review_complaint_topics,
    categories.product_category_model,
    recommendations.product_recommendations,
    segments.customer_segments,
    demand.category_demand_forecast,
)

# Trials dry-run one load step on an archive, write to scratch storage, and return the output.
# They preview the effect of a rule or model change without modifying any warehouse.
TRIALS = _index_by_name(
    silver.silver_customers,
    silver.silver_orders,
    silver.silver_order_items,
    silver.silver_order_payments,
    silver.silver_order_reviews,
    silver.silver_products,
    silver.silver_geolocation,
    silver.silver_category_translation,
    silver.expectation_metrics,
    silver.quarantine_dropped_rows,
    snapshot.customer_snapshot,
    snapshot.snapshot_partial_source,
    snapshot.snapshot_duplicate_guard,
    gold.int_geolocation,
    gold.dim_date,
    gold.dim_customer,
    gold.dim_seller,
    gold.dim_product,
    gold.fct_order_items,
    gold.fct_order_payments,
    gold.fct_order_reviews,
    gold.gold_refresh,
    publish.gold_gated_publish,
    builds.gold_selected_build,
    builds.gold_build_diff,
    incremental.merge_customer_dimension,
    incremental.incremental_item_facts,
    incremental.backfill_payment_months,
    incremental.repair_replayed_rows,
    stream_daily_orders,
    sales.stream_category_revenue,
    sales.stream_order_balance,
    sales.approx_heavy_hitters,
)

JOBS = REPORTS | TRIALS
