"""Revenue and payment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.measures import MONEY_TOTAL, money_or_zero, total
from quayside.functions.times import utc_midnight
from quayside.operators.cube import cube_with_distinct_counts
from quayside.operators.joins import lookup
from quayside.plans.dimensions import PERSON_KEY
from quayside.plans.mart import Mart
from quayside.plans.snapshot import customer_history
from quayside.reports.star import get_enriched_order_lines, with_customer, with_seller

# Fifty-two weeks, so that a day is compared with the same weekday.
YOY_OFFSET_DAYS = 364


def monthly_revenue(mart: Mart) -> DataFrame:
    """Aggregate lines, orders, revenue and freight by month, customer state and product category."""
    lines = get_enriched_order_lines(mart)
    row_weight = F.col("copies")
    return lines.groupBy(
        F.year("sk_date").alias("year"),
        F.month("sk_date").alias("month"),
        "state",
        "category",
    ).agg(
        F.sum(row_weight).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        total(F.col("price") * row_weight).alias("revenue"),
        total(F.col("freight_value") * row_weight).alias("freight"),
    )


def star_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Report revenue and freight by month, customer state and category, including groups with null attributes."""
    return monthly_revenue(Mart.open(spark, location))


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a revenue cube over year, customer state and seller state.

    ``level`` is a grouping id that distinguishes subtotals from null values: it adds 4 when year is rolled up,
    2 for customer state and 1 for seller state. Distinct order and customer counts are exact at each level.
    """
    mart = Mart.open(spark, location)
    lines = with_seller(mart.gold("fct_order_items"), mart, "seller_state")
    # Use integer cents, because high-precision decimals are slow to sum and every subtotal re-aggregates them.
    orders = lines.groupBy(
        "order_id", "sk_customer", F.year("sk_date").alias("year"), "seller_state"
    ).agg(
        F.count("*").alias("lines"), (F.sum("price") * 100).cast("long").alias("cents")
    )
    orders_with_state = with_customer(
        orders, mart, F.col("state").alias("customer_state")
    )
    dimensions = ["year", "customer_state", "seller_state"]
    distinct_columns = {"orders": "order_id", "customers": "sk_customer"}
    cube = cube_with_distinct_counts(
        orders_with_state, dimensions, ["lines", "cents"], distinct_columns
    )
    return cube.select(
        "level",
        *dimensions,
        "lines",
        *distinct_columns,
        money_or_zero(F.expr("cents * 0.01")).alias("revenue"),
    )


def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute revenue for every calendar day, with rolling 7-day, year-to-date and prior-year values."""
    mart = Mart.open(spark, location)
    sales = mart.gold("fct_order_items").groupBy(F.col("sk_date").alias("date_day"))
    sales = sales.agg(F.count("*").alias("lines"), F.sum("price").alias("revenue"))
    daily_sales = (
        mart.gold("dim_date").join(sales, "date_day", "left").fillna(0, "lines")
    )
    daily_sales = daily_sales.withColumn("revenue", money_or_zero("revenue"))

    # Partition the window by year, replicating each day into the next year's partition for lookback.
    replicated_sales = daily_sales.withColumn(
        "viewpoint", F.explode(F.array("year", F.col("year") + 1))
    )
    year_window = Window.partitionBy("viewpoint").orderBy(F.unix_date("date_day"))
    current_year_revenue = F.when(F.col("year") == F.col("viewpoint"), F.col("revenue"))
    trends = {
        "revenue_7d": F.sum("revenue").over(year_window.rangeBetween(-6, 0)),
        "revenue_ytd": F.sum(current_year_revenue).over(year_window),
        "revenue_year_before": F.sum("revenue").over(
            year_window.rangeBetween(-YOY_OFFSET_DAYS, -YOY_OFFSET_DAYS)
        ),
    }
    return (
        replicated_sales.withColumns(
            {name: trend.cast(MONEY_TOTAL) for name, trend in trends.items()}
        )
        .filter("year = viewpoint")
        .select("date_day", "is_weekend", "lines", "revenue", *trends)
    )


def revenue_by_historic_state(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate yearly revenue by customer state as of the start of the purchase day, and by current state.

    The point-in-time join attributes purchases that predate a customer's first version to that version.
    """
    mart = Mart.open(spark, location)
    history = customer_history(spark, location)
    # A customer has at most one version per run, so window partitions stay small.
    effective_from = F.lag("valid_to").over(
        Window.partitionBy(PERSON_KEY).orderBy("valid_from")
    )
    versions = history.select(
        PERSON_KEY,
        F.col("customer_state").alias("state_then"),
        effective_from.alias("since"),
        "valid_to",
    )
    customers = mart.gold("dim_customer").select(
        "sk_customer", PERSON_KEY, F.col("state").alias("state_now")
    )

    lines = mart.gold("fct_order_items").dropna(subset=["sk_customer", "sk_date"])
    purchases = lines.groupBy("sk_customer", "sk_date").agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue")
    )
    day_start = utc_midnight("sk_date")
    is_effective = F.coalesce(
        (F.col("since") <= day_start) & (day_start < F.col("valid_to")), F.lit(True)
    )
    return (
        lookup(
            purchases,
            customers.join(versions, PERSON_KEY, "left"),
            "sk_customer",
            also=is_effective,
        )
        .groupBy(F.year("sk_date").alias("year"), "state_then", "state_now")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("sk_customer").alias("customers"),
            total("revenue").alias("revenue"),
        )
    )


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute each payment type's share of the amount paid per quarter, and its average installment count."""
    by_type = (
        Mart.open(spark, location)
        .gold("fct_order_payments")
        .groupBy(
            F.year("sk_date").alias("year"),
            F.quarter("sk_date").alias("quarter"),
            "payment_type",
        )
        .agg(
            F.count("*").alias("payments"),
            total("payment_value").alias("paid"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    quarter_total = F.sum("paid").over(Window.partitionBy("year", "quarter"))
    share = F.try_divide(F.col("paid").cast("double"), quarter_total.cast("double"))
    return by_type.select(
        "year",
        "quarter",
        "payment_type",
        "payments",
        "paid",
        share.alias("share"),
        "avg_installments",
    )
