"""Canonical sales-line layout shared by every ingest route.

The 32 header names below are the column titles of the finance system's
sales export, in export order. Each maps to a snake_case name used
throughout the library (Spark resolves names case-insensitively, so the
export's ``Period`` text and the bucket date ``period`` must differ).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header titles of the sales export, in column order (32 columns).
CANONICAL_HEADERS: list[str] = [
    "Internal ID",
    "SKU",
    "Date",
    "Period",
    "Document Number",
    "Name",
    "Order Type",
    "Customer Category",
    "Customer Subcategory",
    "Market",
    "PO/Cheque Number",
    "Memo (Main)",
    "Description",
    "Quantity",
    "Account",
    "Amount (Net)",
    "Currency",
    "Amount (Foreign Currency)",
    "Class (MR std)",
    "Style",
    "StyleColourCode",
    "Colour",
    "Gender",
    "Garment Style",
    "Is Staff Allowance",
    "No cash payment",
    "Week #",
    "Amount Discount",
    "Subsidiary",
    "Reporting Region",
    "Market-Channel",
    "Range Segment",
]

# Our column names for the headers above, in the same order.
CANONICAL_COLUMNS: list[str] = [
    "internal_id",
    "sku",
    "sale_date",
    "period_label",
    "document_number",
    "customer_name",
    "order_type",
    "customer_category",
    "customer_subcategory",
    "market",
    "po_cheque_number",
    "memo_main",
    "description",
    "quantity",
    "account",
    "amount_net",
    "currency",
    "amount_foreign_currency",
    "product_class",
    "style",
    "style_colour_code",
    "colour",
    "gender",
    "garment_style",
    "is_staff_allowance",
    "no_cash_payment",
    "week_number",
    "amount_discount",
    "subsidiary",
    "reporting_region",
    "market_channel",
    "range_segment",
]

HEADER_TO_COLUMN: dict[str, str] = dict(zip(CANONICAL_HEADERS, CANONICAL_COLUMNS))

# A raw export line: the 32 canonical columns as text plus file lineage.
RAW_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CANONICAL_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
)

RAW_SALES_COLUMNS: list[str] = RAW_SALES_SCHEMA.fieldNames()

INVENTORY_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("param_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("market_channel", T.StringType(), True),
        T.StructField("current_on_hand", T.DoubleType(), True),
        T.StructField("on_order", T.DoubleType(), True),
        T.StructField("target_service_level", T.DoubleType(), True),
        T.StructField("safety_stock_multiplier", T.DoubleType(), True),
        T.StructField("minimum_order_quantity", T.DoubleType(), True),
        T.StructField("order_multiple", T.DoubleType(), True),
        T.StructField("lead_time_periods", T.IntegerType(), True),
        T.StructField("review_period", T.IntegerType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

FORECAST_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("sku_input", T.StringType(), True),
        T.StructField("market_channel", T.StringType(), True),
        T.StructField("freq", T.StringType(), True),
        T.StructField("horizon", T.IntegerType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("include_prebook", T.BooleanType(), True),
        T.StructField("history_periods", T.IntegerType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

EXPORT_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("cell_ordinal", T.LongType(), True),
        T.StructField("data_value", T.StringType(), True),
        T.StructField("data_type", T.StringType(), True),
    ]
)

WORKBOOK_CELL = T.StructType(
    [
        T.StructField("ss_index", T.IntegerType(), True),
        T.StructField("ss_type", T.StringType(), True),
        T.StructField("data", T.StringType(), True),
    ]
)

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("sheet_index", T.IntegerType(), True),
        T.StructField("sheet_name", T.StringType(), True),
        T.StructField("row_index", T.IntegerType(), True),
        T.StructField("cells", T.ArrayType(WORKBOOK_CELL, True), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sales_lines": RAW_SALES_SCHEMA,
    "inventory_params": INVENTORY_PARAMS_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "export_cells": EXPORT_CELLS_SCHEMA,
    "workbook_rows": WORKBOOK_ROWS_SCHEMA,
}
