"""Star schema dimensions, and the zip prefix coordinates used for customers and sellers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import surrogate_key
from quayside.operators.calendar import Calendar
from quayside.operators.dedup import (
    ascending_nulls_last,
    most_frequent_value,
    first_per_key,
    nulls_last_sort_key,
)
from quayside.operators.ids import pack_ids, unpack_ids
from quayside.operators.joins import lookup
from quayside.plans.silver import PRODUCT_MEASUREMENTS

# Default date range of dim_date: the full years 2016 to 2019.
CALENDAR = Calendar(date(2016, 1, 1), date(2020, 1, 1))

PERSON_KEY = "customer_unique_id"
CUSTOMER_ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_ADDRESS = ("seller_zip_code_prefix", "seller_city", "seller_state")
ADDRESS = ("zip_code_prefix", "city", "state")

# Columns that are packed to reduce shuffle size.
SURROGATE_KEYS = ("sk_customer", "sk_product", "sk_seller")
IDS = (
    PERSON_KEY,
    "customer_id",
    "order_id",
    "product_id",
    "review_id",
    "seller_id",
    *SURROGATE_KEYS,
)


def summarize_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates and the most frequent city and state for each zip prefix.

    Spellings are counted in a separate aggregation rather than with ``mode``, which would hold all
    spellings of a prefix in one task's memory.
    """
    place_names = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.posexplode(F.array("geolocation_city", "geolocation_state")).alias(
            "kind", "name"
        ),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    spelling_stats = place_names.groupBy("zip_code_prefix", "kind", "name").agg(
        F.count("*").alias("rows"),
        *(F.sum(axis).alias(f"{axis}_sum") for axis in ("lat", "lng")),
        *(F.count(axis).alias(f"{axis}_count") for axis in ("lat", "lng")),
    )
    # Every address is counted once per kind (city and state), so the means are unaffected.
    return spelling_stats.groupBy("zip_code_prefix").agg(
        *(
            F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)
            for axis in ("lat", "lng")
        ),
        most_frequent_value(F.when(F.col("kind") == 0, F.col("name")), "rows").alias(
            "city"
        ),
        most_frequent_value(F.when(F.col("kind") == 1, F.col("name")), "rows").alias(
            "state"
        ),
    )


def with_coordinates(
    df: DataFrame, zip_column: str, coordinates: DataFrame
) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each row's zip prefix, or null if unknown."""
    lookup_df = coordinates.selectExpr(
        f"zip_code_prefix AS {zip_column}", "lat AS latitude", "lng AS longitude"
    )
    return lookup(df, lookup_df, zip_column).select(
        *df.columns, "latitude", "longitude"
    )


def customer_recency_order() -> list[Column]:
    """Return the sort order for a customer's records. They have no timestamp, so the highest id counts as latest."""
    return [F.desc("customer_id"), *ascending_nulls_last(*CUSTOMER_ADDRESS)]


def build_customer_dimension(customers: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Build one row per unique customer, with the current address, its coordinates and a stable surrogate key."""
    latest_records = first_per_key(
        pack_ids(customers, [PERSON_KEY]), [PERSON_KEY], customer_recency_order()
    )
    addresses = latest_records.select(PERSON_KEY, *CUSTOMER_ADDRESS).toDF(
        PERSON_KEY, *ADDRESS
    )
    # Compute the surrogate key last to keep it out of the shuffles.
    geocoded_df = unpack_ids(
        with_coordinates(addresses, "zip_code_prefix", coordinates), [PERSON_KEY]
    )
    return geocoded_df.select(surrogate_key(PERSON_KEY).alias("sk_customer"), "*")


def build_seller_dimension(sellers: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Build one row per seller, keeping the address that sorts first so that builds are deterministic."""
    address = F.min_by(
        F.struct(*SELLER_ADDRESS), nulls_last_sort_key(*SELLER_ADDRESS)
    ).alias("address")
    deduplicated_df = sellers.groupBy("seller_id").agg(address)
    keyed_df = deduplicated_df.select(
        surrogate_key("seller_id").alias("sk_seller"), "seller_id", "address.*"
    )
    return with_coordinates(keyed_df, "seller_zip_code_prefix", coordinates)


def build_product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with English category names.

    Duplicate products and translations are kept on purpose, so that the data tests report them.
    """
    english_names = translations.select(
        "product_category_name", "product_category_name_english"
    )
    product_attributes = products.select(
        "product_id", "product_category_name", *PRODUCT_MEASUREMENTS
    )
    return lookup(product_attributes, english_names, "product_category_name").select(
        surrogate_key("product_id").alias("sk_product"),
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("english_category_name"),
        *PRODUCT_MEASUREMENTS,
    )


def product_categories(dim_product: DataFrame) -> DataFrame:
    """Return exactly one ``category`` per product (the English name that sorts first) to prevent join fan-out."""
    return dim_product.groupBy("sk_product", "product_id").agg(
        F.min("english_category_name").alias("category")
    )
