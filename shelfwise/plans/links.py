"""The link graph of the captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import ustrip
from shelfwise.functions.urls import resolve_url
from shelfwise.operators.extract import Field, PageSpec, extract
from shelfwise.operators.pages import latest_parsed, usable_captures

LINKS = PageSpec((Field("hrefs", "a", "attrs", attr="href"),))


def page_link_graph(captures: DataFrame) -> DataFrame:
    """(source_url, target_url, links, captured): where each current page leads, how often, and whether that page is captured too.

    Links are resolved against their page and lose their fragment; only http and https addresses other than the page's own count.
    """
    pages = latest_parsed(captures, F.lit(True), lambda pages: extract(pages, LINKS))
    links = pages.select(F.col("url").alias("source_url"), F.explode("hrefs").alias("href"))
    target = F.regexp_replace(resolve_url(ustrip(F.col("href")), F.col("source_url")), r"(?s)#.*$", "")
    links = links.select("source_url", target.alias("target_url"))
    links = links.filter(F.col("target_url").rlike("^(?i:https?):") & (F.col("target_url") != F.col("source_url")))
    edges = links.groupBy("source_url", "target_url").agg(F.count("*").alias("links"))
    known = usable_captures(captures).select(F.col("url").alias("target_url")).distinct().withColumn("captured", F.lit(True))
    return edges.join(known, "target_url", "left").select("source_url", "target_url", "links", F.coalesce("captured", F.lit(False)).alias("captured"))
