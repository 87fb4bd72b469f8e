"""Dated versions of Amazon product listings: how each product page stood at any past time.

One product may hold a large share of all captures, so captures are put in order within a product and day.  Only
the last state and the number of changes of each day are carried over to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import urls as U
from shelfwise.operators.extract import extract
from shelfwise.operators.pages import capture_reason, one_row_per, usable_pages
from shelfwise.operators.specs import AMAZON_DETAIL
from shelfwise.plans.amazon import typed_details
from shelfwise.session import ensure_checkpoint_dir

STATE = ["listed", "title", "price", "brand", "category", "fulfilment"]


def listing_states(captures: DataFrame) -> DataFrame:
    """(url, capture_id, captured_at, state) of every valid capture of a product page; a delisted page has no other fields."""
    pages = usable_pages(captures, U.is_amazon_product(F.col("url")) & capture_reason().isNull())
    typed = typed_details(extract(pages, AMAZON_DETAIL, keep=["url", "capture_id", "captured_at"]))
    fields = [F.when(~F.col("delisted"), F.col(c)).alias(c) for c in STATE[1:]]
    state = F.struct((~F.col("delisted")).alias("listed"), *fields).alias("state")
    return one_row_per(typed.select("url", "capture_id", "captured_at", state), ["capture_id"])


def versions(states: DataFrame) -> DataFrame:
    """Runs of neighbouring captures with equal states, numbered from 1 within each url."""
    ensure_checkpoint_dir(states.sparkSession)
    order = ["captured_at", "capture_id"]
    by_url = Window.partitionBy("url").orderBy("day")
    within = Window.partitionBy("url", "day").orderBy(*order)

    states = states.withColumn("day", F.to_date("captured_at")).checkpoint()  # pages are parsed once
    last = states.groupBy("url", "day").agg(F.max_by("state", F.struct(*order)).alias("last"))
    before = last.select("url", "day", F.lag("last").over(by_url).alias("before"))
    compared = states.join(before, ["url", "day"]).withColumn("previous", F.coalesce(F.lag("state").over(within), "before"))
    starts = compared.withColumn("starts", (~F.col("state").eqNullSafe(F.col("previous"))).cast("bigint"))
    counted = starts.select("url", "day", "captured_at", "state", "starts", F.sum("starts").over(within).alias("number")).checkpoint()

    earlier = counted.groupBy("url", "day").agg(F.sum("starts").alias("n"))
    earlier = earlier.select("url", "day", (F.sum("n").over(by_url) - F.col("n")).alias("earlier"))
    numbered = counted.join(earlier, ["url", "day"]).withColumn("version_no", F.col("number") + F.col("earlier"))
    found = numbered.groupBy("url", "version_no").agg(F.min("captured_at").alias("valid_from"), F.count("*").alias("captures"), F.any_value("state").alias("state"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version_no"))
    return found.select("url", "version_no", "valid_from", following.alias("valid_to"), "captures", *[F.col(f"state.{c}").alias(c) for c in STATE])
