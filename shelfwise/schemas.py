"""Declared schemas of the input tables.

Inputs are always read with these schemas instead of being inferred, so a
changed or partially written file fails loudly instead of silently
shifting types.
"""

from pyspark.sql import types as T

SEARCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

BESTSELLER_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)

PAGE_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

IMAGE_FETCHES = T.StructType(
    [
        T.StructField("image_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LEGACY_SHEET_ROWS = T.StructType(
    [
        T.StructField("sheet_path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "search_terms": SEARCH_TERMS,
    "bestseller_categories": BESTSELLER_CATEGORIES,
    "page_captures": PAGE_CAPTURES,
    "search_watch_captures": PAGE_CAPTURES,
    "image_fetches": IMAGE_FETCHES,
    "legacy_sheet_rows": LEGACY_SHEET_ROWS,
}

PRICE = T.DecimalType(12, 2)
