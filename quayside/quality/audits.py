"""Audits for issues that do not fail a load: cast failures, join fan-out, late-arriving parents and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.measures import MONEY_TOTAL, total
from quayside.functions.times import utc_day, utc_month
from quayside.operators.calendar import with_date_attributes
from quayside.operators.dedup import most_frequent_value
from quayside.operators.joins import lookup, union_all
from quayside.operators.profile import sketched_text_profile
from quayside.plans.mart import Mart, raw_feed_reader
from quayside.plans.silver import SILVER_SPECS
from quayside.session import create_small_df
from quayside.sources.feeds import FEEDS, LANDED_AT

# Maps each fact table to its silver source table and amount column.
FACT_SOURCES = {
    "fct_order_items": ("order_items", "price"),
    "fct_order_payments": ("order_payments", "payment_value"),
    "fct_order_reviews": ("order_reviews", None),
}

# Maps each parent feed to its key column and the child feeds that reference it.
PARENT_FEEDS = {
    "orders": ("order_id", ("order_items", "order_payments", "order_reviews")),
    "products": ("product_id", ("order_items",)),
    "sellers": ("seller_id", ("order_items",)),
    "customers": ("customer_id", ("orders",)),
}

CONVERSION_OUTCOMES = ("missing", "unreadable", "converted")


def _conversion_outcomes(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return one outcome row per value in a feed's converted columns. Raw text is kept only for failed casts."""
    outcomes = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("text"),
            F.when(convert(column).isNotNull(), "converted")
            .when(F.trim(column) != "", "unreadable")
            .otherwise("missing")
            .alias("outcome"),
        )
        for column, convert in SILVER_SPECS[feed].conversions.items()
    ]
    return raw_df.select(F.inline(F.array(*outcomes))).selectExpr(
        f"'{feed}' AS feed",
        "column_name",
        "outcome",
        "IF(outcome = 'unreadable', text, NULL) AS text",
    )


def cast_failure_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count missing, unparseable and valid values per converted column, with the most common unparseable value."""
    read_feed = raw_feed_reader(spark, location)
    seed_rows = [
        (feed, column, None, None)
        for feed, spec in SILVER_SPECS.items()
        for column in spec.conversions
    ]
    dfs = [
        create_small_df(
            spark,
            seed_rows,
            "feed string, column_name string, outcome string, text string",
        )
    ]
    dfs += [
        _conversion_outcomes(read_feed(feed), feed)
        for feed in SILVER_SPECS
        if SILVER_SPECS[feed].conversions
    ]
    outcome_counts = (
        union_all(dfs).groupBy(*dfs[0].columns).agg(F.count("*").alias("cells"))
    )
    return outcome_counts.groupBy("feed", "column_name").agg(
        *(
            F.expr(f"sum(IF(outcome = '{outcome}', cells, 0)) AS {outcome}_values")
            for outcome in CONVERSION_OUTCOMES
        ),
        most_frequent_value(F.col("text"), "cells").alias("commonest_unreadable"),
    )


def fact_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report orders with more fact rows than silver rows due to duplicate parent keys, and the excess amount."""
    mart = Mart.open(spark, location)

    def reconcile(fact: str, feed: str, amount_col: str | None) -> DataFrame:
        sides = {"silver": mart.silver(feed), "fact": mart.gold(fact)}
        combined = union_all(
            table.selectExpr(
                "order_id", f"'{side}' AS side", f"{amount_col or 0} AS amount"
            )
            for side, table in sides.items()
        )
        amounts = {
            side: total(F.when(F.col("side") == side, F.col("amount")))
            for side in sides
        }
        amounts["excess"] = amounts["fact"] - amounts["silver"]
        return combined.groupBy(F.lit(fact).alias("table_name"), "order_id").agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                (amount if amount_col else F.lit(None))
                .cast(MONEY_TOTAL)
                .alias(f"{name}_amount")
                for name, amount in amounts.items()
            ),
        )

    return union_all(
        reconcile(fact, *spec) for fact, spec in FACT_SOURCES.items()
    ).filter("fact_rows != silver_rows")


def late_parent_report(spark: SparkSession, location: str) -> DataFrame:
    """Count early-arriving and orphaned child rows per relationship and landing month, with the longest wait."""
    read_feed = raw_feed_reader(spark, location)

    def get_arrivals(feed: str, key: str) -> DataFrame:
        df = read_feed(feed).filter(F.col(key).isNotNull())
        return df.select(
            F.lit(feed).alias("child_feed"),
            F.col(key).alias("id"),
            utc_day(LANDED_AT).alias("day"),
        )

    def join_parent_arrivals(
        parent: str, key: str, child_feeds: tuple[str, ...]
    ) -> DataFrame:
        parent_arrivals = (
            get_arrivals(parent, key)
            .groupBy("id")
            .agg(F.min("day").alias("parent_day"))
        )
        children = (
            union_all(get_arrivals(feed, key) for feed in child_feeds)
            .groupBy("child_feed", "id", "day")
            .count()
        )
        return lookup(children, parent_arrivals, "id").withColumn(
            "parent_feed", F.lit(parent)
        )

    return (
        union_all(
            join_parent_arrivals(parent, *relationship)
            for parent, relationship in PARENT_FEEDS.items()
        )
        .withColumn("wait", F.datediff("parent_day", "day"))
        .groupBy(
            "child_feed", "parent_feed", F.trunc("day", "month").alias("month_start")
        )
        .agg(
            F.expr("sum(count) AS child_rows"),
            F.expr("sum(IF(wait IS NULL, count, 0)) AS orphan_rows"),
            F.expr("sum(IF(wait > 0, count, 0)) AS waiting_rows"),
            F.expr("max(wait) FILTER (WHERE wait > 0) AS max_wait_days"),
        )
    )


def approx_bronze_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls, lengths and approximate cardinality of each raw column per landing month to detect drift."""
    read_feed = raw_feed_reader(spark, location)

    def profile_feed(feed: str) -> DataFrame:
        df = read_feed(feed).withColumn("month_start", utc_month(LANDED_AT))
        profile = sketched_text_profile(df, FEEDS[feed], "month_start")
        return profile.select(
            F.lit(feed).alias("feed"),
            "column_name",
            *profile.drop("column_name").columns,
        )

    return union_all(map(profile_feed, FEEDS))


def feed_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Report each feed's delivery days, longest gap between deliveries, and lag in days behind the freshest feed.

    A feed with no deliveries is listed with zero counts and null dates.
    """
    read = raw_feed_reader(spark, location)
    df = union_all(
        read(feed).select(F.lit(feed).alias("feed"), utc_day(LANDED_AT).alias("day"))
        for feed in FEEDS
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("feed").orderBy("day"))
    )
    feed_stats = (
        df.groupBy("feed", "day")
        .count()
        .withColumn("pause", gap_days)
        .groupBy("feed")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("delivery_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("pause").alias("longest_gap_days"),
        )
    )
    all_feeds = create_small_df(spark, zip(FEEDS), "feed string")
    feed_stats = all_feeds.join(feed_stats, "feed", "left").fillna(
        0, ["row_count", "delivery_days"]
    )
    summary = feed_stats.agg(
        F.collect_list(F.struct("*")).alias("feeds"),
        F.max("last_day").alias("freshest"),
    )
    days_behind = F.datediff("freshest", "last_day").alias("days_behind")
    return summary.select(F.inline("feeds"), "freshest").select(
        *feed_stats.columns, days_behind
    )


def calendar_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return every calendar date and any purchase date outside it, with date attributes and order row counts.

    Facts on a date that is not ``in_calendar`` get no date key and are excluded from all time-based reports.
    """
    mart = Mart.open(spark, location)
    purchases = mart.silver("orders").groupBy(
        utc_day("order_purchase_timestamp").alias("date_day")
    )
    purchases = purchases.agg(F.count("*").alias("order_rows")).dropna()
    calendar = mart.gold("dim_date").select(
        "date_day", F.lit(True).alias("in_calendar")
    )
    days = calendar.join(purchases, "date_day", "full").fillna(
        {"in_calendar": False, "order_rows": 0}
    )
    return with_date_attributes(days)
