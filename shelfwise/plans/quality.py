"""Data-quality jobs: capture volume, re-fetch queues, image manifest and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import urls as U
from shelfwise.functions.text import url_host
from shelfwise.operators.images import audit_images
from shelfwise.operators.pages import is_usable, usable_captures
from shelfwise.plans import allegro, amazon, emag, temu


def capture_volume_daily(captures: DataFrame) -> DataFrame:
    """Per host and UTC day: captures, usable ones, distinct URLs and late arrivals."""
    distinct = captures.select(
        "capture_id", "url", "captured_at", "ingested_at", is_usable().alias("usable")
    ).dropDuplicates(["capture_id"])
    late = F.col("ingested_at") > F.col("captured_at") + F.expr("INTERVAL 24 HOURS")
    return (
        distinct.select(
            url_host(F.col("url")).alias("host"),
            F.to_date("captured_at").alias("day"),
            "url",
            "usable",
            late.alias("late"),
        )
        .groupBy("host", "day")
        .agg(
            F.count("*").alias("captures"),
            F.count_if("usable").alias("usable"),
            F.count_distinct("url").alias("urls"),
            F.count_if("late").alias("late"),
        )
    )


def missing_captures(terms: DataFrame, captures: DataFrame, minimum: int = 5) -> DataFrame:
    """Product pages listings point to that have no usable capture: a re-fetch queue."""
    amazon_urls = amazon.amazon_search_stage(terms, captures).select(F.lit("amazon").alias("platform"), "url")
    allegro_urls = (
        allegro.allegro_listing_stage(terms, captures)
        .filter(F.col("purchase_count") >= minimum)
        .select(F.lit("allegro").alias("platform"), "url")
    )
    emag_urls = emag.emag_listing_stage(terms, captures).select(F.lit("emag").alias("platform"), "url")
    wanted = (
        amazon_urls.unionByName(allegro_urls)
        .unionByName(emag_urls)
        .filter(F.col("url").isNotNull())
        .groupBy("platform", "url")
        .agg(F.count("*").alias("listing_rows"))
    )
    have = usable_captures(captures).select("url").distinct()
    return wanted.join(have, "url", "left_anti").select("platform", "url", "listing_rows")


def _product_platform(url) -> F.Column:
    return (
        F.when(U.is_amazon_product(url), F.lit("amazon"))
        .when(U.is_allegro_offer(url), F.lit("allegro"))
        .when(U.is_emag_product(url), F.lit("emag"))
    )


def stale_captures(captures: DataFrame, as_of=None, max_age_days: int = 30) -> DataFrame:
    """Product pages whose latest usable capture is older than ``as_of`` minus ``max_age_days``.

    ``as_of`` defaults to the time the job runs.  Pages never usably captured
    are queued too, with ``last_usable`` NULL.
    """
    cutoff = (F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")) - F.make_dt_interval(
        F.lit(max_age_days)
    )
    products = captures.select("url", "captured_at", is_usable().alias("usable")).withColumn(
        "platform", _product_platform(F.col("url"))
    )
    per_url = products.filter(F.col("platform").isNotNull()).groupBy("url", "platform").agg(
        F.max(F.when(F.col("usable"), F.col("captured_at"))).alias("last_usable")
    )
    stale = F.col("last_usable").isNull() | (F.col("last_usable") < cutoff)
    return per_url.filter(stale).select("platform", "url", "last_usable")


def image_manifest(terms: DataFrame, captures: DataFrame, minimum: int = 5) -> DataFrame:
    """Distinct image files the reports need, with the URL they come from and their uses."""
    # One Amazon report row per enriched hit, with the report's image path.
    amazon_rows = amazon.amazon_detail_stage(terms, captures).select(
        F.lit("amazon").alias("platform"), amazon.image_path(F.col("image_url")).alias("image_path"), "image_url"
    )
    allegro_rows = allegro.allegro_detail_stage(terms, captures, minimum).select(
        F.lit("allegro").alias("platform"), "image_path", "image_url"
    )
    emag_rows = emag.emag_listing_stage(terms, captures).select(
        F.lit("emag").alias("platform"),
        emag.image_path(F.col("keyword"), F.col("ordinal"), F.col("image_url")).alias("image_path"),
        "image_url",
    )
    temu_rows = temu.temu_bestseller_report(captures).select(F.lit("temu").alias("platform"), "image_path", "image_url")
    rows = amazon_rows.unionByName(allegro_rows).unionByName(emag_rows).unionByName(temu_rows)
    return (
        rows.filter(F.col("image_url").isNotNull())
        .groupBy("platform", "image_path")
        .agg(F.min("image_url").alias("image_url"), F.count("*").alias("uses"))
    )


def image_audit(captures: DataFrame, fetches: DataFrame) -> DataFrame:
    """State and format of every image URL found in captured pages."""
    urls = (
        amazon.amazon_product_details(captures).select("image_url")
        .unionByName(allegro.allegro_listing_cards(captures).select("image_url"))
        .unionByName(emag.emag_listing_cards(captures).select("image_url"))
        .unionByName(temu.temu_bestseller_report(captures).select("image_url"))
    )
    return audit_images(urls, fetches)
