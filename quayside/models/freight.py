"""Freight estimation per order line from parcel and route features, to quote prices and detect overcharges."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.fitting import TRAINING_CUTOFF, fit_and_save
from quayside.models.shipments import MAX_ROUTE_KM, with_shipment_features
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders
from quayside.session import materialize, scratch_path
from quayside.sources.feeds import FEEDS, LANDED_AT

# Values above these thresholds are probably data entry or geocoding errors.
OUTLIER_THRESHOLDS = {"kilograms": 100, "litres": 1_000, "km": MAX_ROUTE_KM}


def tariff_terms() -> Column:
    """Build the feature vector for a carrier's tariff: weight, volume, distance and interaction terms.

    Outliers get separate indicator and log features, so they contribute without distorting the main coefficients.
    """
    inliers, outlier_terms = [], []
    for name, threshold in OUTLIER_THRESHOLDS.items():
        value = F.col(name)
        inliers.append(F.when(value <= threshold, value))
        outlier_terms += [
            value > threshold,
            F.when(
                (value > threshold) & (value < float("inf")), F.log(value / threshold)
            ),
        ]
    weight, volume, distance, same_state = (
        *inliers[:2],
        inliers[2] / 1000,
        F.col("same_state"),
    )
    interactions = [
        weight * distance,
        volume * distance,
        same_state & F.isnull(distance),
    ]
    terms = [
        weight,
        volume,
        distance,
        F.sqrt(distance),
        same_state,
        *map(F.isnull, OUTLIER_THRESHOLDS),
        *interactions,
        *outlier_terms,
    ]
    return array_to_vector(
        F.array(*(F.coalesce(term.cast("double"), F.lit(0.0)) for term in terms))
    )


def freight_model(
    spark: SparkSession,
    location: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict freight for charged order lines ingested at or after ``cutoff``, training on earlier lines.

    The model is linear in its features, so it is fitted in a single pass over the training data.
    """
    mart = Mart.open(spark, location)
    charged_lines = (
        mart.silver("order_items")
        .filter(F.col("freight_value") > 0)
        .select(*FEEDS["order_items"], LANDED_AT)
    )
    shipments = with_shipment_features(
        charged_lines, get_enriched_orders(mart), mart
    ).drop("product_id", "seller_id", "price")
    features_df = materialize(shipments, "shipments").withColumn(
        "features", tariff_terms()
    )

    before_cutoff = F.col(LANDED_AT) < F.lit(cutoff)
    train_df = features_df.filter(before_cutoff)
    test_df = features_df.filter(~before_cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="freight_value", solver="normal", regParam=1e-3
        )
        model = fit_and_save(
            [regression], train_df, model_path or scratch_path(spark, "freight-model")
        )
        predictions = model.transform(test_df)
    predicted_freight = F.greatest("prediction", F.lit(0.0)).alias("predicted_freight")
    return predictions.select(
        "order_id", "order_item_id", "freight_value", predicted_freight
    )
