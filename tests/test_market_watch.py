"""Ranking changes, market overview and listing prices on small pages made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise import schemas
from shelfwise.plans import amazon


def results(*ids: str) -> str:
    return "<html>" + "".join(f'<div class="r" data-asin="{i}">x</div>' for i in ids) + "</html>"


def captures(spark, rows):
    full = [(i, url, at, at, status, html) for i, (url, at, status, html) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.PAGE_CAPTURES)


def test_keyword_trend_compares_days_with_a_first_page(spark):
    page = "https://www.amazon.de/s?k= Ring&page="
    day = [dt.datetime(2026, 3, d, 9) for d in range(1, 6)]
    rows = [
        (page + "1", day[0], 200, results("A", "", "B", "A")),
        (page + "2", day[0], 200, results("B", "C", "D")),
        (page + "2", day[1], 200, results("Z")),  # no first page on this day
        (page + "1", day[2], 200, results("Q")),
        (page + "1", day[2] + dt.timedelta(hours=1), 200, results("D", "A", "E")),
        (page + "1", day[2] + dt.timedelta(hours=2), 200, "<html>robot check</html>"),
        (page + "1", day[3], 503, results("A")),
        ("https://www.amazon.nl/s?k=Ring&page=1", day[0], 200, results("A")),
    ]
    got = [tuple(r) for r in amazon.keyword_trend(captures(spark, rows), top=3).orderBy("day").collect()]
    site = "https://www.amazon.de"
    assert got == [
        (site, " Ring", day[0].date(), None, 3, None, None, None),
        (site, " Ring", day[2].date(), day[0].date(), 3, ["D", "E"], ["B", "C"], 1),
    ]


def test_keyword_market_counts_each_product_once(spark):
    rows = [
        ("ring", "DE", "u1", Decimal("10.00"), 4, 300, "FBA"),
        ("ring", "DE", "u1", Decimal("10.00"), 4, 300, "FBA"),
        ("ring", "DE", "u2", Decimal("20.00"), None, 100, None),
        ("ring", "DE", "u3", None, 7, 100, "FBM"),
        ("Ring", "DE", "u4", None, None, None, None),
        ("cup", "DE", "u5", Decimal("1.00"), None, 0, "FBA"),
    ]
    details = spark.createDataFrame(rows, "keyword string, country string, url string, price decimal(12,2), review_count bigint, bought_past_month bigint, fulfilment string")
    got = {r.keyword: tuple(r)[2:] for r in amazon.keyword_market(details).collect()}
    assert got["ring"] == (3, 15.0, 5.5, 500, Decimal("5000.00"), 0.6, 1 / 3)
    assert got["Ring"] == (1, None, None, None, None, None, 0.0)
    assert got["cup"] == (1, 1.0, None, 0, Decimal("0.00"), None, 1.0)
