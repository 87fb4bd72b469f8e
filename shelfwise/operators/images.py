"""Image fetch checks: which fetch counts for a URL, and what its bytes are.

Formats are told from file signatures only: JPEG ``FFD8FF``, PNG
``89504E470D0A1A0A``, GIF ``47494638``, WebP ``RIFF....WEBP``.  Signature and
length are computed where the bytes are read; only those small columns are
shuffled to choose the latest fetch of each URL, never the image bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.pages import latest_per_key

JPEG = "FFD8FF"
PNG = "89504E470D0A1A0A"
GIF = "47494638"
RIFF = "52494646"
WEBP = "57454250"
REPORT_FORMATS = ("jpeg", "png", "gif")


def image_format(content: Column) -> Column:
    head = F.hex(F.substring(content, 1, 12))
    return (
        F.when(head.startswith(JPEG), F.lit("jpeg"))
        .when(head.startswith(PNG), F.lit("png"))
        .when(head.startswith(GIF), F.lit("gif"))
        .when(head.startswith(RIFF) & (F.substring(head, 17, 8) == WEBP), F.lit("webp"))
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Per image URL, the status-200 fetch with the greatest fetched_at (ties: longer content)."""
    ok = fetches.filter(F.col("http_status") == 200).select(
        "image_url",
        "fetched_at",
        F.length("content").cast("long").alias("bytes"),
        image_format(F.col("content")).alias("format"),
    )
    return latest_per_key(ok, "image_url", order=("fetched_at", "bytes"))


def report_image_status(image_url: Column, fetched: Column, fmt: Column, nbytes: Column) -> Column:
    """Report rule: no_url, missing, corrupt (not JPEG, PNG or GIF), ok."""
    return (
        F.when(image_url.isNull(), F.lit("no_url"))
        .when(fetched.isNull(), F.lit("missing"))
        .when(nbytes.isNull() | (nbytes == 0) | ~F.coalesce(fmt.isin(*REPORT_FORMATS), F.lit(False)), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )


def with_image_status(rows: DataFrame, fetches: DataFrame, url_col: str = "image_url") -> DataFrame:
    """Add ``image_status`` to each row (rows are kept whatever the status)."""
    latest = latest_fetches(fetches).select(
        F.col("image_url").alias("_img_url"),
        F.col("fetched_at").alias("_fetched_at"),
        F.col("format").alias("_format"),
        F.col("bytes").alias("_bytes"),
    )
    joined = rows.join(latest, rows[url_col] == latest["_img_url"], "left")
    status = report_image_status(F.col(url_col), F.col("_fetched_at"), F.col("_format"), F.col("_bytes"))
    return joined.withColumn("image_status", status).drop("_img_url", "_fetched_at", "_format", "_bytes")


def audit_images(image_urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Status, format, support and size of each distinct image URL."""
    latest = latest_fetches(fetches)
    urls = image_urls.select("image_url").where(F.col("image_url").isNotNull()).distinct()
    j = urls.join(latest, "image_url", "left")
    status = (
        F.when(F.col("fetched_at").isNull(), F.lit("missing"))
        .when(F.col("bytes").isNull() | (F.col("bytes") == 0) | F.col("format").isNull(), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "image_url",
        status.alias("status"),
        "format",
        F.coalesce(F.col("format").isin(*REPORT_FORMATS), F.lit(False)).alias("supported"),
        "bytes",
    )
