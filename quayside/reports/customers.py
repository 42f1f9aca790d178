"""Customer and retention reports. ``customer_id`` is issued per order, so customers are counted by ``PERSON_KEY``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.measures import MONEY_TOTAL, total
from quayside.operators.components import connected_components
from quayside.operators.dedup import first_per_key
from quayside.operators.joins import lookup
from quayside.operators.profile import distinct_sketch
from quayside.operators.running import running_totals
from quayside.operators.spells import compute_state_intervals
from quayside.plans.dimensions import ADDRESS, PERSON_KEY
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders, get_valid_orders
from quayside.plans.snapshot import customer_history
from quayside.reports.star import with_customer
from quayside.session import materialize
from quayside.sources.tables import VersionedTable

SCORE_BUCKETS = 5


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    orders = get_valid_orders(Mart.open(spark, location)).filter(
        F.col(PERSON_KEY).isNotNull()
    )
    # Pre-aggregate by customer and month to keep window partitions small, even for resellers.
    monthly_activity = orders.groupBy(
        PERSON_KEY, F.trunc("purchase_date", "month").alias("month")
    ).agg(F.count("*").alias("orders"))
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(PERSON_KEY))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def compute_rfm_metrics(mart: Mart) -> DataFrame:
    """Compute each customer's ``recency_days`` (as of the latest purchase overall), ``frequency`` and ``monetary``."""
    order_totals = (
        mart.silver("order_items")
        .groupBy("order_id")
        .agg(F.sum("price").alias("spent"))
    )
    orders = lookup(
        get_valid_orders(mart).filter(F.col(PERSON_KEY).isNotNull()),
        order_totals,
        "order_id",
    )
    customers = orders.groupBy(PERSON_KEY).agg(
        F.max("purchase_date").alias("last_day"),
        F.count("*").alias("frequency"),
        total("spent").alias("monetary"),
    )
    customers = materialize(customers, "buying-habits")
    as_of_date = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    return customers.select(
        PERSON_KEY,
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM) by percentile rank.

    Instead of ranking individual customers, derive the exact score thresholds from value counts and
    apply them to every customer, so tied values get the same score.
    """
    rfm = compute_rfm_metrics(Mart.open(spark, location))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = F.array(*(metric.cast(MONEY_TOTAL) for metric in metrics.values()))
    value_counts = (
        rfm.select(F.posexplode(values).alias("measure", "merit"))
        .groupBy("measure", "merit")
        .count()
    )
    ranked, totals = running_totals(
        value_counts, [F.col("measure"), F.col("merit")], {"through": F.col("count")}
    )

    customer_count = max(totals["through"] // len(metrics), 1)
    score = F.expr(
        f"1 + {SCORE_BUCKETS} * (through - count - measure * {customer_count}L) DIV {customer_count}L"
    ).alias("score")
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("merit").alias("merit")).collect()
    )

    def score_metric(metric_index: int, metric):
        eligible_scores = (
            F.when(metric >= row.merit, row.score)
            for row in thresholds
            if row.measure == metric_index
        )
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return rfm.withColumns(
        {
            name: score_metric(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def customer_history_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill each customer's address history from their orders, for the period before snapshots began."""
    orders = get_enriched_orders(Mart.open(spark, location)).dropna(
        subset=[PERSON_KEY, "purchased_at"]
    )
    observations = first_per_key(
        orders, [PERSON_KEY, "purchased_at"], [F.desc("order_id")]
    )
    intervals = compute_state_intervals(
        observations.select(PERSON_KEY, "purchased_at", *ADDRESS),
        PERSON_KEY,
        "purchased_at",
        ["city", "state"],
    )
    validity_exprs = "purchased_at AS valid_from", "until AS valid_to"
    return intervals.selectExpr(
        PERSON_KEY,
        "spell AS version_no",
        *ADDRESS,
        *validity_exprs,
        "observations AS orders",
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Resolve merged accounts into groups of person keys linked transitively by a shared ``customer_id``."""
    accounts = (
        Mart.open(spark, location)
        .silver("customers")
        .select("customer_id", PERSON_KEY)
        .dropna()
    )
    # Linking to one representative person key per customer_id yields the same components as linking all pairs.
    representatives = accounts.groupBy("customer_id").agg(
        F.min(PERSON_KEY).alias("holder"), F.max(PERSON_KEY).alias("last_holder")
    )
    representatives = materialize(representatives, "holders")
    shared_accounts = lookup(
        accounts,
        representatives.filter("holder != last_holder"),
        "customer_id",
        "inner",
    )
    components = connected_components(
        shared_accounts.select(PERSON_KEY, "holder")
    ).withColumnRenamed("node", PERSON_KEY)

    id_counts = accounts.selectExpr(PERSON_KEY, "0 AS ids").union(
        representatives.selectExpr("holder", "1")
    )
    customers = (
        id_counts.groupBy(PERSON_KEY)
        .agg(F.sum("ids").alias("ids"))
        .join(components, PERSON_KEY, "left")
    )
    component_sizes = (
        customers.dropna()
        .groupBy("component")
        .agg(F.count("*").alias("size"), F.sum("ids").alias("group_ids"))
    )
    return lookup(
        customers.withColumn("component", F.coalesce("component", PERSON_KEY)),
        component_sizes,
        "component",
    ).selectExpr(
        PERSON_KEY,
        "component AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(group_ids, ids) AS group_customer_ids",
    )


def monthly_buyer_sketches(mart: Mart) -> DataFrame:
    """Compute the exact line count and a HyperLogLog (HLL) sketch of buyers per customer state and month."""
    lines = with_customer(
        mart.gold("fct_order_items").dropna(subset=["sk_customer", "sk_date"]),
        mart,
        "state",
    )
    return lines.groupBy("state", F.trunc("sk_date", "month").alias("month")).agg(
        F.count("*").alias("lines"), distinct_sketch("sk_customer").alias("buyers")
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly HLL sketches to estimate distinct buyers per state by month, year and all time."""
    month = F.col("month").cast("string")
    periods = F.explode(
        F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("state", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
        )
    )


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per state and period from stored monthly HLL sketches."""
    sketch_table = VersionedTable.scratch(spark, "buyer-sketches")
    sketch_table.replace(monthly_buyer_sketches(Mart.open(spark, location)))
    return buyers_by_period(sketch_table.read())


def customer_moves(spark: SparkSession, location: str) -> DataFrame:
    """Count customers who moved between or within states, per snapshot run."""
    # A customer has at most one version per run, so window partitions stay small.
    previous_state = F.lag(F.struct("customer_state")).over(
        Window.partitionBy(PERSON_KEY).orderBy("valid_from")
    )
    moves = (
        customer_history(spark, location)
        .withColumn("before", previous_state)
        .filter(F.col("before").isNotNull())
    )
    transitions = moves.selectExpr(
        "valid_from AS noticed_at",
        "before.customer_state AS from_state",
        "customer_state AS to_state",
    )
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("persons"))
