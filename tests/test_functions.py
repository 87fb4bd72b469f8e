"""Locale number, date, brand, rank and URL rules on single values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import numbers as N
from shelfwise.functions import urls as U
from shelfwise.functions.dates import listed_text, to_listed_date
from shelfwise.functions.text import url_host, ustrip
from shelfwise.plans import amazon


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text, price, rewritten",
    [
        ("19,99 €", Decimal("19.99"), "19.99 €"),
        ("$1,299.99", Decimal("1299.99"), "$1299.99"),
        ("1.299,00 €", Decimal("1299.00"), "1299.00 €"),
        ("56,95 €", Decimal("56.95"), "56.95 €"),
        ("£9.99", Decimal("9.99"), "£9.99"),
        ("unknown", None, "unknown"),
        (None, None, None),
    ],
)
def test_prices(spark, text, price, rewritten):
    assert one(spark, text, N.price_value) == price
    assert one(spark, text, N.normalized_price_text) == rewritten


@pytest.mark.parametrize("text, n", [("1,234 ratings", 1234), ("1.234 Bewertungen", 1234), ("9 999 x", 9999), ("none", None)])
def test_grouped_counts(spark, text, n):
    assert one(spark, text, N.grouped_long) == n


@pytest.mark.parametrize("text, rating", [("4,5 von 5", 4.5), ("4.5 out of 5", 4.5), ("x", None)])
def test_star_rating(spark, text, rating):
    assert one(spark, text, lambda c: N.decimal_comma_double(c, anchored=True)) == rating


@pytest.mark.parametrize("text, n", [("1K+ sold", 1000), ("2,4K+ sold", 2400), ("100K+", 100000), ("1.5M", 1500000), ("12 sold", 12), ("-", None)])
def test_scaled_count(spark, text, n):
    assert one(spark, text, N.scaled_count) == n


@pytest.mark.parametrize(
    "raw, brand",
    [
        ("Visit the Blue Bolt Store", "Blue Bolt"),
        ("Marke: Acme", "Marke: Acme"),
        ("Brand:Zentrix", "Zentrix"),
        ("Brand: Sorrel & Finch", "Sorrel & Finch"),
        ("Besuche den Hexley-Store", "Besuche den Hexley-Store"),
        (None, None),
    ],
)
def test_brand(spark, raw, brand):
    assert one(spark, raw, amazon.brand_name) == brand


@pytest.mark.parametrize(
    "raw, rank, category",
    [
        ("#1,234 in Toys (See Top 100)", 1234, "Toys"),
        ("Nr. 1.234 in Spielzeug", 1234, "Spielzeug"),
        ("#1234 in Toys", None, None),
        ("nº9 en Electrónica (Ver el Top 100)", 9, "Electrónica"),
        ("9 en Cuisine & Maison (Voir les 100 premiers)", 9, "Cuisine & Maison"),
        ("n. 12 in Giardino", 12, "Giardino"),
    ],
)
def test_sales_rank(spark, raw, rank, category):
    df = spark.createDataFrame([(raw,)], "rank_raw string")
    text = ustrip(F.substring_index(F.col("rank_raw"), "(", 1))
    ok = text.rlike(amazon.RANK_LINE)
    got = df.select(
        F.when(ok, N.digits_only(F.regexp_extract(text, amazon.RANK_LINE, 1)).try_cast("long")),
        F.when(ok, F.regexp_extract(text, amazon.RANK_LINE, 2)),
    ).first()
    assert tuple(got) == (rank, category)


@pytest.mark.parametrize(
    "cells, text, date",
    [
        (["5. März 2021"], "5 March 2021", dt.date(2021, 3, 5)),
        (["March 5, 2021"], "March 5, 2021", dt.date(2021, 3, 5)),
        (["3 Sept. 2020"], "3 Sep 2020", dt.date(2020, 9, 3)),
        (["5 de marzo de 2021"], None, None),
        (["Rank", "12 agosto 2019"], "12 August 2019", dt.date(2019, 8, 12)),
        (["13 novembre 2018"], "13 November 2018", dt.date(2018, 11, 13)),
        ([], None, None),
    ],
)
def test_listed_dates(spark, cells, text, date):
    df = spark.createDataFrame([(cells,)], "c array<string>")
    got = df.select(listed_text(F.col("c")).alias("t")).select("t", to_listed_date(F.col("t"))).first()
    assert tuple(got) == (text, date)


@pytest.mark.parametrize("raw, n", [("2K+ bought in past month", 2000), ("300+ bought", 300), ("10 bought", 10000), ("50+", 50), (None, None)])
def test_monthly_purchases(spark, raw, n):
    assert one(spark, raw, amazon.monthly_purchases) == n


@pytest.mark.parametrize("country, site", [("US", "https://www.amazon.com"), ("UK", "https://www.amazon.co.uk"),
                                           ("DE", "https://www.amazon.de"), ("us", "https://www.amazon.us")])
def test_amazon_site(spark, country, site):
    assert one(spark, country, U.amazon_site) == site


def test_text_helpers(spark):
    assert one(spark, "  oțel set 　", ustrip) == "oțel set"
    assert one(spark, "https://WWW.Amazon.DE/s?k=a b&page=1", url_host) == "www.amazon.de"
    assert one(spark, "/ring-g-1.html", lambda c: U.resolve_url(c, "https://www.temu.com")) == "https://www.temu.com/ring-g-1.html"
    assert one(spark, "//cdn.x/a", lambda c: U.resolve_url(c, "https://www.temu.com")) == "https://cdn.x/a"
    assert one(spark, "https://a.b/c", lambda c: U.resolve_url(c, "https://www.temu.com")) == "https://a.b/c"
