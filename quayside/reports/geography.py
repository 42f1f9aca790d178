"""Geographic reports on distances, geocoding and city name standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import great_circle_km, geo_point
from quayside.functions.measures import total
from quayside.functions.text import spelling_key
from quayside.operators.dedup import most_frequent_value
from quayside.operators.geometric_median import geometric_medians
from quayside.operators.ids import pack_ids, unpack_ids
from quayside.operators.joins import lookup, union_all
from quayside.operators.nearest import with_nearest_site
from quayside.plans.dimensions import SURROGATE_KEYS
from quayside.plans.mart import Mart
from quayside.reports.star import with_customer, with_seller
from quayside.session import materialize

DISTANCE_BUCKET_KM = 100

# Prefix of the city and state columns in each feed that has them.
LOCATION_COLUMN_PREFIXES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}


def freight_by_distance(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate line count, revenue and average freight by seller-to-customer distance, in 100 km buckets."""
    mart = Mart.open(spark, location)
    lines = with_seller(mart.gold("fct_order_items"), mart, geo_point().alias("origin"))
    lines = with_customer(lines, mart, geo_point().alias("destination"))
    return (
        lines.withColumn("km", great_circle_km(F.col("origin"), F.col("destination")))
        .groupBy(
            (F.floor(F.col("km") / DISTANCE_BUCKET_KM) * DISTANCE_BUCKET_KM)
            .cast("int")
            .alias("band_km")
        )
        .agg(
            F.count("*").alias("lines"),
            total("price").alias("revenue"),
            F.avg("km").alias("avg_distance_km"),
            F.try_divide(
                F.sum("freight_value").cast("double"), F.count("freight_value")
            ).alias("avg_freight"),
        )
    )


def nearest_seller_of_product(spark: SparkSession, location: str) -> DataFrame:
    """For each product and each zip prefix that ordered it, find the nearest seller who has ever sold it."""
    mart = Mart.open(spark, location)
    lines = mart.gold("fct_order_items").filter(F.col("sk_product").isNotNull())
    lines = pack_ids(lines.select(*SURROGATE_KEYS), SURROGATE_KEYS)
    if not mart.stored:
        lines = materialize(lines, "lines")
    coordinates = ["latitude", "longitude"]
    demand = (
        with_customer(lines, mart, "zip_code_prefix", *coordinates)
        .dropna(subset=coordinates)
        .groupBy("sk_product", "zip_code_prefix")
        .agg(
            F.count("*").alias("lines"),
            *(F.min(column).alias(column) for column in coordinates),
        )
        .select("sk_product", "zip_code_prefix", "lines", geo_point().alias("position"))
    )
    product_sellers = lines.select("sk_product", "sk_seller").distinct()
    seller_locations = with_seller(
        product_sellers,
        mart,
        F.col("seller_id").alias("site"),
        geo_point().alias("position"),
    ).dropna()
    return unpack_ids(
        with_nearest_site(demand, seller_locations, "sk_product"), SURROGATE_KEYS
    ).select(
        "sk_product",
        "zip_code_prefix",
        "lines",
        F.col("site").alias("nearest_seller_id"),
        "distance_km",
    )


def zip_geometric_median(spark: SparkSession, location: str) -> DataFrame:
    """Compute each zip prefix's geometric median, which is more robust to geocoding outliers than the mean."""
    addresses = Mart.open(spark, location).silver("geolocation")
    points = addresses.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    ).dropna()
    medians = geometric_medians(
        points.toDF("zip_code_prefix", "x", "y"), "zip_code_prefix"
    )
    return medians.withColumnsRenamed({"x": "lat", "y": "lng"})


def conform_city_names(spark: SparkSession, location: str) -> DataFrame:
    """Map each city spelling to the most frequent spelling with the same state and normalized name."""
    mart = Mart.open(spark, location)
    cities = union_all(
        mart.silver(feed).selectExpr(
            f"{prefix}_state AS state", f"{prefix}_city AS city"
        )
        for feed, prefix in LOCATION_COLUMN_PREFIXES.items()
    )
    spellings = (
        cities.dropna(subset=["city"])
        .groupBy("state", "city")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(
        spellings.withColumn("city_key", spelling_key("city")), "spellings"
    )
    # A struct join key makes the comparison on state null-safe.
    keyed_spellings = spellings.withColumn("place", F.struct("state", "city_key"))
    canonical_names = keyed_spellings.groupBy("place").agg(
        most_frequent_value(F.col("city"), "row_count").alias("standard_city")
    )
    return lookup(keyed_spellings, canonical_names, "place").select(
        "state", "city", "city_key", "standard_city", "row_count"
    )
