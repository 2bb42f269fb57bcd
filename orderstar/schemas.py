"""Column layouts and Spark types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen business fields of a staged feed record, in file order.
BUSINESS_FIELDS = [
    "order_id",
    "customer_name",
    "mobile_key",
    "order_quantity",
    "unit_price",
    "order_value",
    "promotion_code",
    "final_order_amount",
    "tax_amount",
    "order_dt",
    "payment_status",
    "shipping_status",
    "payment_method",
    "payment_provider",
    "phone",
    "shipping_address",
]

# Fields parsed into numbers or dates when a record is loaded.
QUANTITY_FIELDS = ["order_quantity"]
MONEY_FIELDS = ["unit_price", "order_value", "final_order_amount", "tax_amount"]
DATE_FIELDS = ["order_dt"]
TYPED_FIELDS = QUANTITY_FIELDS + MONEY_FIELDS + DATE_FIELDS

LINEAGE_FIELDS = ["file_path", "file_row", "file_modified"]

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(10, 7)
APPLIED_RATE = T.DecimalType(15, 7)
USD = T.DecimalType(23, 8)
LOCAL_SUM = T.DecimalType(20, 2)
USD_SUM = T.DecimalType(33, 8)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.StringType()) for f in BUSINESS_FIELDS]
)

# Typed source rows, as written by the feed load.
SOURCE_COLUMNS = [
    "sales_order_key",
    "market",
    "order_id",
    "customer_name",
    "mobile_key",
    "order_quantity",
    "unit_price",
    "order_value",
    "promotion_code",
    "final_order_amount",
    "tax_amount",
    "order_dt",
    "payment_status",
    "shipping_status",
    "payment_method",
    "payment_provider",
    "contact_no",
    "shipping_address",
    "file_path",
    "file_row",
    "file_modified",
]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_key", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("mobile_key", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("order_value", MONEY),
        T.StructField("promotion_code", T.StringType()),
        T.StructField("final_order_amount", MONEY),
        T.StructField("tax_amount", MONEY),
        T.StructField("order_dt", T.DateType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("shipping_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_provider", T.StringType()),
        T.StructField("contact_no", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)

RATE_COLUMNS = ["usd2usd", "usd2eu", "usd2can", "usd2uk", "usd2inr", "usd2jp"]

RATE_SCHEMA = T.StructType(
    [T.StructField("rate_date", T.DateType())] + [T.StructField(c, RATE) for c in RATE_COLUMNS]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_key", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_dt", T.DateType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("mobile_key", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("local_currency", T.StringType()),
        T.StructField("local_unit_price", MONEY),
        T.StructField("promotion_code", T.StringType()),
        T.StructField("local_total_order_amt", MONEY),
        T.StructField("local_tax_amt", MONEY),
        T.StructField("exchange_rate", APPLIED_RATE),
        T.StructField("usd_total_order_amt", USD),
        T.StructField("usd_tax_amt", USD),
        T.StructField("payment_status", T.StringType()),
        T.StructField("shipping_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_provider", T.StringType()),
        T.StructField("contact_no", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id_pk", T.LongType()),
        T.StructField("order_code", T.StringType()),
        T.StructField("date_id_fk", T.LongType()),
        T.StructField("region_id_fk", T.LongType()),
        T.StructField("customer_id_fk", T.LongType()),
        T.StructField("payment_id_fk", T.LongType()),
        T.StructField("product_id_fk", T.LongType()),
        T.StructField("promo_code_id_fk", T.LongType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("local_total_order_amt", MONEY),
        T.StructField("local_tax_amt", MONEY),
        T.StructField("exchange_rate", APPLIED_RATE),
        T.StructField("usd_total_order_amt", USD),
        T.StructField("usd_tax_amt", USD),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)
