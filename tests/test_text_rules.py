"""Text rules on forms of amounts, dates, ranks, links and markup that pages use now and then."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import listed_text, to_listed_date
from shelfwise.functions.urls import is_amazon_search, resolve_url
from shelfwise.operators.html import iter_elements, parse
from shelfwise.plans.allegro import offer_price, rating_counts
from shelfwise.plans.amazon import RANK_LINE, monthly_purchases

NB = " "


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def test_no_break_spaces_around_polish_words(spark):
    ratings, reviews = rating_counts(F.lit(f"1{NB}250{NB}ocen i 7{NB}recenzji"))
    assert (value(spark, ratings), value(spark, reviews)) == (1250, 7)
    assert float(value(spark, offer_price(F.lit(f"cena{NB}1{NB}299,50 zł")))) == 1299.5


@pytest.mark.parametrize("text, count", [("200 Kunden", 200), ("2K+ bought", 2000), ("3 k bought", 3000), ("100+ bought", 100)])
def test_k_is_a_unit_only_alone(spark, text, count):
    assert value(spark, monthly_purchases(F.lit(text))) == count


@pytest.mark.parametrize("text", ["5 March, 2021", "5. März, 2021", "5. März 2021", "March 5, 2021"])
def test_dates_with_commas(spark, text):
    assert value(spark, to_listed_date(listed_text(F.array(F.lit(text))))) == datetime.date(2021, 3, 5)


def test_rank_text_may_hold_a_line_break(spark):
    assert value(spark, F.lit("#1,234 in Home &\nKitchen").rlike(RANK_LINE))


@pytest.mark.parametrize("href", ["x/y", "./x/y", "../x/y", "../../x/y", "/x/y"])
def test_relative_links(spark, href):
    assert value(spark, resolve_url(F.lit(href), "https://a.com")) == "https://a.com/x/y"


def test_search_urls_hold_any_keyword_and_country(spark):
    assert value(spark, is_amazon_search(F.lit("https://www.amazon. es/s?k=a\nb&page=2")))


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![ foo >", "<![CDATA[x]]>", "<![if gte]>", "<!foo>", "<!-x>"])
def test_odd_markup_does_not_end_the_page(odd):
    assert [n.tag for n in iter_elements(parse(f"<div>{odd}<p id='t'>x</p></div>"))][-1] == "p"
    parse(f"<p>a</p>{odd[:-1]}")  # cut short
