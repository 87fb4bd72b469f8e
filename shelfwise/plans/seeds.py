"""Seed keywords: validation, de-duplication and request planning.

A seed is a (platform, keyword, country) row of the keyword sheets.  Allegro
and eMAG keywords are stripped of Unicode white space; Amazon keywords are
used exactly as typed.  A seed repeated under several ids counts once: the
smallest id is the one kept.  The first id per seed is found with a grouped
``min`` (combined map-side), never a window, so a seed repeated millions of
times does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import urls as U
from shelfwise.functions.text import ustrip
from shelfwise.operators.pages import usable_captures

SEED_KEY = ["platform", "clean_keyword", "country"]


def clean_keyword(platform: Column, keyword: Column) -> Column:
    return F.when(platform.isin("allegro", "emag"), ustrip(keyword)).otherwise(keyword)


def _with_clean(terms: DataFrame) -> DataFrame:
    return terms.withColumn("clean_keyword", clean_keyword(F.col("platform"), F.col("keyword")))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def seed_site(platform: Column, country: Column) -> Column:
    return F.when((platform == "amazon") & ~_blank(country), U.amazon_site(country))


def validate_seeds(terms: DataFrame) -> DataFrame:
    """One row per term_id with its cleaned keyword, Amazon site and status.

    status, first that applies: ``no_keyword``, ``no_country`` (Amazon only),
    ``repeat`` (a smaller id has the same platform, cleaned keyword and
    country, NULLs equal), else ``ok``.
    """
    t = _with_clean(terms)
    first = t.groupBy(*SEED_KEY).agg(F.min("term_id").alias("first_id"))
    f = first.alias("f")
    joined = t.alias("t").join(
        f,
        [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in SEED_KEY],
        "left",
    )
    status = (
        F.when(_blank(F.col("t.clean_keyword")), F.lit("no_keyword"))
        .when((F.col("t.platform") == "amazon") & _blank(F.col("t.country")), F.lit("no_country"))
        .when(F.col("t.term_id") != F.col("f.first_id"), F.lit("repeat"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        F.col("t.term_id").alias("term_id"),
        F.col("t.platform").alias("platform"),
        F.col("t.clean_keyword").alias("clean_keyword"),
        F.col("t.country").alias("country"),
        seed_site(F.col("t.platform"), F.col("t.country")).alias("site"),
        status.alias("status"),
    )


def ok_seeds(terms: DataFrame, platform: str) -> DataFrame:
    """The kept seed of each distinct (platform, cleaned keyword, country): its smallest id."""
    t = _with_clean(terms.filter(F.col("platform") == platform))
    valid = ~_blank(F.col("clean_keyword"))
    if platform == "amazon":
        valid = valid & ~_blank(F.col("country"))
    return (
        t.filter(valid)
        .groupBy(*SEED_KEY)
        .agg(F.min("term_id").alias("term_id"))
        .select("term_id", "platform", F.col("clean_keyword").alias("keyword"), "country")
    )


def distinct_keywords(terms: DataFrame, platform: str) -> DataFrame:
    """Distinct cleaned keywords of a platform (the listing stages' seeds)."""
    t = _with_clean(terms.filter(F.col("platform") == platform))
    return t.filter(~_blank(F.col("clean_keyword"))).select(F.col("clean_keyword").alias("keyword")).distinct()


def amazon_seeds(terms: DataFrame) -> DataFrame:
    """Distinct (keyword, country) Amazon seeds with their site; keyword as typed."""
    t = terms.filter((F.col("platform") == "amazon") & ~_blank(F.col("keyword")) & ~_blank(F.col("country")))
    return t.select("keyword", "country").distinct().withColumn("site", U.amazon_site(F.col("country")))


def pages_range(pages: int) -> Column:
    if pages < 1:
        raise ValueError("pages must be at least 1")
    return F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page_no")


def captured_urls(captures: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """Distinct URLs with a usable capture, flagged ``captured``."""
    usable = usable_captures(captures)
    if url_filter is not None:
        usable = usable.filter(url_filter)
    return usable.select("url").distinct().withColumn("captured", F.lit(True))


def flag_captured(requests: DataFrame, captures: DataFrame, url_filter: Column | None = None) -> DataFrame:
    return requests.join(captured_urls(captures, url_filter), "url", "left").withColumn(
        "captured", F.coalesce(F.col("captured"), F.lit(False))
    )


def seed_quarantine(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") != "ok")
