"""Schemas and keys for the marketplace tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_FIELDS = {
    "order_id": _TEXT,
    "customer_id": _TEXT,
    "order_status": _TEXT,
    "order_purchase_timestamp": _TEXT,
    "order_approved_at": _TIME,
    "order_delivered_carrier_date": _TIME,
    "order_delivered_customer_date": _TEXT,
    "order_estimated_delivery_date": _TEXT,
}

SCHEMAS = {
    "shop_orders": _build_schema(**_ORDER_FIELDS),
    "shop_customers": _build_schema(
        customer_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "order_payments": _build_schema(
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_items": _build_schema(
        order_id=_TEXT,
        order_item_id=_LONG,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_reviews": _build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
    "shop_products": _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
    "shop_sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "category_translations": _build_schema(
        _id=_TEXT, product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
    "ingest_manifest": _build_schema(csv_relative_url=_TEXT, file_name=_TEXT),
    "payment_lines": _build_schema(
        source_file=_TEXT, line_number=_LONG, line_text=_TEXT
    ),
    "order_changes": _build_schema(
        change_id=_LONG, change_type=_TEXT, changed_at=_TIME, **_ORDER_FIELDS
    ),
}

# In these tables, rows with the same key are exact duplicates.
DEDUP_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "shop_products": ("product_id",),
    "shop_sellers": ("seller_id",),
    "order_changes": ("change_id",),
}

BRONZE_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_payments",
    "order_items",
    "order_reviews",
    "shop_products",
    "shop_sellers",
    "geolocation",
)

ORDER_COLUMNS = tuple(_ORDER_FIELDS)

# Timestamp columns that the order system exports as free-form strings.
ORDER_STRING_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

DELIVERED = "delivered"
ORDER_STATUSES = (
    "created",
    "approved",
    "shipped",
    DELIVERED,
    "canceled",
    "unavailable",
    "returned",
)
