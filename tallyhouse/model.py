"""Data model of the marketplace: table schemas, required columns, keys and links.

Every table is read with one of these declared schemas; nothing is inferred.
Three order times arrive as text and are typed on load (see
``tallyhouse.functions.times``); ``RAW_SCHEMAS`` describe the input as received
and ``SCHEMAS`` the typed tables the reports work on.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 6)

# Order time columns that arrive as text and may hold the zero date.
TEXT_TIME_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

# The nine tables in the order they are loaded.
TABLE_NAMES = (
    "shop_orders",
    "shoppers",
    "order_lines",
    "products",
    "category_names",
    "merchants",
    "order_payments",
    "order_reviews",
    "geo_samples",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "shoppers": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_lines": _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "products": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "category_names": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "merchants": _struct(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "order_payments": _struct(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "geo_samples": _struct(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
}

# As received, the three order times are text; everything else is typed.
RAW_SCHEMAS: dict[str, T.StructType] = dict(SCHEMAS)
RAW_SCHEMAS["shop_orders"] = T.StructType(
    [
        T.StructField(f.name, S if f.name in TEXT_TIME_COLUMNS else f.dataType, True)
        for f in SCHEMAS["shop_orders"].fields
    ]
)


def _all(name: str) -> tuple[str, ...]:
    return tuple(SCHEMAS[name].fieldNames())


# Columns that must hold a value once loaded (the geo samples table has none).
REQUIRED: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    ),
    "shoppers": _all("shoppers"),
    "order_lines": _all("order_lines"),
    "products": ("product_id",),
    "category_names": _all("category_names"),
    "merchants": _all("merchants"),
    "order_payments": _all("order_payments"),
    "order_reviews": ("review_id", "order_id", "review_score"),
}

# Declared primary keys of the eight keyed tables.
KEYS: dict[str, tuple[str, ...]] = {
    "shoppers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "category_names": ("product_category_name",),
    "merchants": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Declared parent links: name -> (child table, child column, parent table, parent column).
LINKS: dict[str, tuple[str, str, str, str]] = {
    "orders_customer": ("shop_orders", "customer_id", "shoppers", "customer_id"),
    "items_order": ("order_lines", "order_id", "shop_orders", "order_id"),
    "items_product": ("order_lines", "product_id", "products", "product_id"),
    "items_seller": ("order_lines", "seller_id", "merchants", "seller_id"),
    "payments_order": ("order_payments", "order_id", "shop_orders", "order_id"),
    "reviews_order": ("order_reviews", "order_id", "shop_orders", "order_id"),
}
