"""Declared schemas of the eight raw order tables and the two partner tables.

Tables are always read with these types; nothing is inferred.  ``KEYS`` names
each table's identifying columns and ``REQUIRED`` the column whose NULL makes a
row unusable at load time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "buyers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", LongType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", LongType()),
        ("payment_type", StringType()),
        ("payment_installments", LongType()),
        ("payment_value", _MONEY),
    ),
    "order_lines": _schema(
        ("order_id", StringType()),
        ("order_item_id", LongType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "merchants": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", LongType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "catalog_products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_length", LongType()),
        ("product_description_length", LongType()),
        ("product_photos_qty", LongType()),
        ("product_weight_g", LongType()),
        ("product_length_cm", LongType()),
        ("product_height_cm", LongType()),
        ("product_width_cm", LongType()),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", LongType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "zip_locations": _schema(
        ("geolocation_zip_code_prefix", LongType()),
        ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "partner_sales": _schema(
        ("sale_id", LongType()),
        ("seller_id", StringType()),
        ("customer_unique_id", StringType()),
        ("product_id", StringType()),
        ("sold_at", TimestampNTZType()),
        ("price", _MONEY),
    ),
    "partner_reviews": _schema(
        ("sale_id", LongType()),
        ("review_score", LongType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
    ),
}

# The raw order tables; partner tables come from another source.
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if not name.startswith("partner_"))

# Columns that identify a row of each table; zip_locations has no key.
KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "buyers": ("customer_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_lines": ("order_id", "order_item_id"),
    "merchants": ("seller_id",),
    "catalog_products": ("product_id",),
    "order_reviews": ("review_id", "order_id"),
    "zip_locations": (),
}

# The column whose NULL makes a row unusable when loading.
REQUIRED: dict[str, str] = {
    "shop_orders": "order_id",
    "buyers": "customer_id",
    "order_payments": "order_id",
    "order_lines": "order_id",
    "merchants": "seller_id",
    "catalog_products": "product_id",
    "order_reviews": "review_id",
    "zip_locations": "geolocation_zip_code_prefix",
}

ORDER_STATUSES: tuple[str, ...] = (
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
)
