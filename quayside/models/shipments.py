"""Parcel and route features available for an order line at purchase time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.geo import great_circle_km, geo_point
from quayside.operators.joins import lookup
from quayside.plans.dimensions import with_coordinates
from quayside.plans.mart import Mart

# Upper bound for a domestic route. Longer distances indicate an incorrectly geocoded zip prefix.
MAX_ROUTE_KM = 4_500


def with_shipment_features(
    order_lines: DataFrame, orders: DataFrame, mart: Mart
) -> DataFrame:
    """Add ``kilograms``, ``litres``, ``km`` and ``same_state``, each null when unknown.

    ``odd_route`` flags an implausible distance.
    ``orders`` must have one row per order, with its address. The joins neither drop nor duplicate order lines.
    """
    parcels = (
        mart.silver("products")
        .groupBy("product_id")
        .agg(
            F.expr("avg(product_weight_g) / 1000 AS kilograms"),
            F.expr(
                "avg(product_length_cm * product_height_cm * product_width_cm) / 1000 AS litres"
            ),
        )
    )
    origins = mart.gold("dim_seller").select(
        "seller_id", "seller_state", geo_point().alias("origin")
    )
    addresses = with_coordinates(
        orders, "zip_code_prefix", mart.gold("int_geolocation")
    )
    destinations = addresses.select(
        "order_id", "state", geo_point().alias("destination")
    )
    shipments = lookup(
        lookup(lookup(order_lines, parcels, "product_id"), origins, "seller_id"),
        destinations,
        "order_id",
    )
    shipments = shipments.withColumn(
        "km", great_circle_km(F.col("origin"), F.col("destination"))
    )
    return shipments.select(
        *order_lines.columns,
        "kilograms",
        "litres",
        "km",
        (F.col("km") > MAX_ROUTE_KM).alias("odd_route"),
        (F.col("state") == F.col("seller_state")).alias("same_state"),
    )
