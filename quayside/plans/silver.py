"""Silver layer specifications: the type conversions and data quality rules for each feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.parsing import to_double, to_instant, to_int, to_money
from quayside.operators.expectations import (
    Rule,
    failed_rules,
    not_null,
    one_of,
    passes,
    positive,
    positive_or_null,
    integer_between,
)

REJECTED_COLUMN = "_rejected"

# All valid order statuses, in increasing order of precedence.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "unavailable",
    "canceled",
)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_COUNTS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
PRODUCT_MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


@dataclass(frozen=True)
class SilverSpec:
    """Per-column type conversions, and rules evaluated after conversion. Other columns pass through unchanged."""

    conversions: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    rules: Sequence[Rule] = ()

    def typed(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumns(
            {column: convert(column) for column, convert in self.conversions.items()}
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Convert column types and drop rows rejected by the rules. ``raw_df`` may be batch or streaming."""
        return self.typed(raw_df).filter(passes(self.rules))

    def checked(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows, typed. For rejected rows, ``REJECTED_COLUMN`` holds the raw row and its failed rules."""
        rejection_details = F.col(REJECTED_COLUMN).withField(
            "failed_rules", failed_rules(self.rules)
        )
        typed_df = self.typed(raw_df.withColumn(REJECTED_COLUMN, F.struct("*")))
        return typed_df.withColumn(
            REJECTED_COLUMN, F.when(~passes(self.rules), rejection_details)
        )


SILVER_SPECS = {
    "customers": SilverSpec(
        rules=(
            not_null("customer_id_is_not_null", "customer_id"),
            integer_between("zip_code_valid", "customer_zip_code_prefix", 0, 99999),
        ),
    ),
    "orders": SilverSpec(
        dict.fromkeys(ORDER_TIMES, to_instant),
        (
            not_null("order_id_not_null", "order_id"),
            not_null("customer_id_not_null", "customer_id"),
            one_of("order_status_valid", "order_status", ORDER_STATUSES),
        ),
    ),
    "order_items": SilverSpec(
        {"order_item_id": to_int, "price": to_money, "freight_value": to_money},
        (positive("price_is_valid", "price"),),
    ),
    "order_payments": SilverSpec(
        {
            "payment_sequential": to_int,
            "payment_installments": to_int,
            "payment_value": to_money,
        },
    ),
    "order_reviews": SilverSpec({"review_score": to_int}),
    "products": SilverSpec(
        dict.fromkeys(PRODUCT_COUNTS, to_int)
        | dict.fromkeys(PRODUCT_MEASUREMENTS, to_double),
        (
            not_null("product_id_not_null", "product_id"),
            not_null(
                "product_category_name_not_null", "product_category_name"
            ).warn_only(),
            positive_or_null("weight_valid", "product_weight_g"),
            positive_or_null("length_valid", "product_length_cm"),
            positive_or_null("height_valid", "product_height_cm"),
            positive_or_null("width_valid", "product_width_cm"),
        ),
    ),
    "sellers": SilverSpec(),
    "geolocation": SilverSpec(
        {"geolocation_lat": to_double, "geolocation_lng": to_double}
    ),
    "category_translation": SilverSpec(),
}
