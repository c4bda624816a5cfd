"""Declared schemas of the input and the main derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a typed invoice line, in table order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

# The stored invoice lines add their arrival time.
STORED_LINE_COLUMNS = LINE_COLUMNS + ["received_ts"]

PRICE = T.DecimalType(18, 4)
MONEY = T.DecimalType(38, 4)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

STORED_LINE_SCHEMA = T.StructType(
    LINE_SCHEMA.fields + [T.StructField("received_ts", T.TimestampNTZType())]
)

# Exported text lines: every field a string.
LANDED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]
LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])

PLAYBOOK_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
