"""Clean-up transforms, in the default reading and the older lossy one, on made-up values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import transforms as X


def _one(spark, ddl, row, fn):
    return fn(spark.createDataFrame([row], ddl)).collect()[0]


def test_counts_and_ratings(spark):
    r = _one(spark, "reviews_raw string", ("1.234 ratings",), X.with_review_count)
    assert r.review_count == 1234
    r = _one(spark, "reviews_raw string", ("1.234 ratings",), lambda d: X.with_review_count(d, compat=True))
    assert r.review_count == 1
    r = _one(spark, "rating_raw string", ("4.5 out of 5",), X.with_star_rating)
    assert r.rating == 4.5
    r = _one(spark, "rating_raw string", ("4.5 out of 5",), lambda d: X.with_star_rating(d, compat=True))
    assert r.rating == 4.0
    r = _one(spark, "rating_comments string", ("1 234 oceny i 7 recenzji",), X.with_rating_counts)
    assert (r.rating_count, r.review_count) == (1234, 7)
    r = _one(spark, "rating_comments string", ("1 234 oceny i 7 recenzji",), lambda d: X.with_rating_counts(d, compat=True))
    assert (r.rating_count, r.review_count) == (234, 7)
    r = _one(spark, "rating_comments string", ("5 ocen i 1 recenzja",), X.with_rating_counts)
    assert (r.rating_count, r.review_count) == (5, 1)
    r = _one(spark, "rating_comments string", ("5 ocen i 1 recenzja",), lambda d: X.with_rating_counts(d, compat=True))
    assert (r.rating_count, r.review_count) == (5, 0)


def test_amounts_brand_rank(spark):
    r = _one(spark, "price_label string, rating_text string", ("cena 1 299,00 zł", "4,85"), X.with_allegro_amounts)
    assert r.price == Decimal("1299.00") and r.rating == 4.85
    r = _one(spark, "price_label string, rating_text string", ("cena 1 299,00 zł", "4,85"), lambda d: X.with_allegro_amounts(d, compat=True))
    assert r.price == Decimal("1.00") and r.rating == 4.85
    r = _one(spark, "brand_raw string", ("Visit the Black Forest Store",), X.with_brand)
    assert r.brand == "Black Forest"
    r = _one(spark, "brand_raw string", ("Visit the Black Forest Store",), lambda d: X.with_brand(d, compat=True))
    assert r.brand == "Black"
    r = _one(spark, "rank_raw string", ("Nr. 1.234 in Küche (Siehe Top 100)",), X.with_sales_rank)
    assert (r.bsr_rank, r.category) == (1234, "Küche")
    r = _one(spark, "rank_raw string", ("Nr. 1.234 in Küche (Siehe Top 100)",), lambda d: X.with_sales_rank(d, compat=True))
    assert (r.bsr_rank, r.category) == (1234, "Küche")


def test_prices_purchases_and_odd_text(spark):
    r = _one(spark, "price_text string", ("1.299,00 €",), X.with_price)
    assert r.price_text == "1299.00 €" and r.price == Decimal("1299.00")
    r = _one(spark, "price_text string", ("$1,299.99",), lambda d: X.with_price(d, compat=True))
    assert r.price_text == "$1.299.99"
    r = _one(spark, "purchase_text string", ("1 234 osoby kupiły",), X.with_purchase_count)
    assert r.purchase_count == 1234
    r = _one(spark, "purchase_text string", ("nikt nie licytuje",), lambda d: X.with_purchase_count(d, rule="token"))
    assert r.purchase_count == 0
    r = _one(spark, "bought_raw string", ("2K+ bought in past month",), X.with_monthly_purchases)
    assert r.bought_past_month == 2000
    for fn in (X.with_review_count, X.with_star_rating, X.with_brand, X.with_sales_rank, X.with_monthly_purchases):
        col = {"with_review_count": "reviews_raw", "with_star_rating": "rating_raw", "with_brand": "brand_raw",
               "with_sales_rank": "rank_raw", "with_monthly_purchases": "bought_raw"}[fn.__name__]
        rows = fn(spark.createDataFrame([(None,), ("",), (" ",), ("((((",)], f"{col} string")).collect()
        assert len(rows) == 4


def test_filters_sets_and_ordering(spark):
    seeds = spark.createDataFrame([(" kettle ",), ("kettle",), ("",), (None,), (" ",)], "keyword string")
    assert [r.keyword for r in X.valid_seeds(seeds).collect()] == ["kettle"]
    a = spark.createDataFrame([(1, "x")], "pos int, url string")
    b = spark.createDataFrame([(2,)], "pos int")
    rows = X.concat_results(a, b, a).collect()
    assert len(rows) == 3 and rows[1].url is None
    cards = spark.createDataFrame([("k", 2, 0), ("k", 1, 1), ("k", 1, 0), ("j", 1, 0)], "keyword string, page_no int, pos int")
    got = {(r.keyword, r.page_no, r.pos): r.ordinal for r in X.with_ordinal(cards, ["keyword"]).collect()}
    assert got == {("k", 1, 0): 0, ("k", 1, 1): 1, ("k", 2, 0): 2, ("j", 1, 0): 0}
    assert X.first_per_page(spark.range(60).withColumnRenamed("id", "pos")).count() == 50
    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("url", T.StringType())])
    assert X.conform(spark.createDataFrame([("3", "u", "extra")], "pos string, url string, z string"), schema).dtypes == [("pos", "int"), ("url", "string")]


def test_seed_sheets_and_image_files(spark, scratch):
    import os

    sheet = f"{scratch}/seeds.csv"
    with open(sheet, "w", encoding="utf-8") as f:
        f.write("id,keyword,country\n1, kettle ,DE\n2,,US\n3,lamp,\n4, kettle ,DE\n")
    assert sorted(r.keyword for r in X.read_keywords(spark, sheet).collect()) == ["kettle", "lamp"]
    assert [(r.keyword, r.country) for r in X.read_keyword_markets(spark, sheet).collect()] == [(" kettle ", "DE")]
    os.makedirs(f"{scratch}/img")
    with open(f"{scratch}/img/a.jpg", "wb") as f:
        f.write(b"\xff\xd8\xff\xe0made-up image bytes")
    files = X.read_image_files(spark, f"{scratch}/img").collect()
    assert len(files) == 1 and bytes(files[0].content).startswith(b"\xff\xd8\xff")


# (transform, input column, input, older reading, corrected reading); made-up page texts
GOLDEN = [
    ("purchase", "purchase_text", "100+ osób", 100, 100),
    ("purchase", "purchase_text", "1 234 osoby", 1, 1234),
    ("purchase", "purchase_text", "nikt nie licytuje", 0, 0),
    ("purchase", "purchase_text", None, 0, 0),
    ("counts", "rating_comments", "25 ocen i 7 recenzji", (25, 7), (25, 7)),
    ("counts", "rating_comments", "3 oceny", (3, 0), (3, 0)),
    ("counts", "rating_comments", "1 ocena i 1 recenzja", (1, 0), (1, 1)),
    ("counts", "rating_comments", "brak", (0, 0), (0, 0)),
    ("amount", "price_label", "cena 49,99 zł", Decimal("49.99"), Decimal("49.99")),
    ("amount", "price_label", "cena 1 299,00 zł", Decimal("1.00"), Decimal("1299.00")),
    ("reviews", "reviews_raw", "1,234 ratings", 1234, 1234),
    ("reviews", "reviews_raw", "1.234 Bewertungen", 1, 1234),
    ("stars", "rating_raw", "4,5 von 5", 4.5, 4.5),
    ("stars", "rating_raw", "4.5 out of 5", 4.0, 4.5),
    ("brand", "brand_raw", "Visit the Blue Bolt Store", "Blue", "Blue Bolt"),
    ("brand", "brand_raw", "Marke: Acme", "Marke: Acme", "Marke: Acme"),
    ("rank", "rank_raw", "#1,234 in Toys (See Top 100)", (1234, "Toys"), (1234, "Toys")),
    ("rank", "rank_raw", "Nr. 1.234 in Spielzeug", (1234, "Spielzeug"), (1234, "Spielzeug")),
    ("rank", "rank_raw", "#1234 in Toys", (None, None), (None, None)),
    ("bought", "bought_raw", "2K+ bought", 2000, 2000),
    ("bought", "bought_raw", "300+ bought", 300, 300),
]


def _apply(kind, df, compat):
    if kind == "purchase":
        r = X.with_purchase_count(df, compat=compat).first()
        return r.purchase_count
    if kind == "counts":
        r = X.with_rating_counts(df, compat=compat).first()
        return (r.rating_count, r.review_count)
    if kind == "amount":
        return X.with_allegro_amounts(df.withColumn("rating_text", F.lit(None).cast("string")), compat=compat).first().price
    if kind == "reviews":
        return X.with_review_count(df, compat=compat).first().review_count
    if kind == "stars":
        return X.with_star_rating(df, compat=compat).first().rating
    if kind == "brand":
        return X.with_brand(df, compat=compat).first().brand
    if kind == "rank":
        r = X.with_sales_rank(df, compat=compat).first()
        return (r.bsr_rank, r.category)
    if kind == "bought":
        return X.with_monthly_purchases(df).first().bought_past_month
    raise AssertionError(kind)


@pytest.mark.parametrize("kind,col,text,older,corrected", GOLDEN)
def test_golden_values_in_both_readings(spark, kind, col, text, older, corrected):
    df = spark.createDataFrame([(text,)], f"{col} string")
    assert _apply(kind, df, compat=True) == older
    assert _apply(kind, df, compat=False) == corrected


def test_request_and_join_steps(spark):
    seeds = spark.createDataFrame([("kettle", "US"), ("lamp", "de"), ("mug", "UK")], "keyword string, country string")
    sites = {r.country: r.site for r in X.with_marketplace(seeds).collect()}
    assert sites == {"US": "https://www.amazon.com", "de": "https://www.amazon.de", "UK": "https://www.amazon.co.uk"}
    links = X.with_product_link(spark.createDataFrame([("https://www.amazon.de", "B0001")], "site string, product_id string"))
    assert links.first().url == "https://www.amazon.de/dp/B0001"
    listings = spark.createDataFrame([("u1", "old", 1), ("u1", "old", 2), ("u2", "x", 3)], "url string, title string, pos int")
    details = spark.createDataFrame([("u1", "new")], "url string, title string")
    left = sorted((r.url, r.title, r.pos) for r in X.enrich(listings, details).collect())
    assert left == [("u1", "new", 1), ("u1", "new", 2), ("u2", None, 3)]
    assert X.enrich(listings, details, "inner").count() == 2
    requests = spark.createDataFrame([("p1",), ("p2",)], "url string")
    pages = spark.createDataFrame([("p1", "<html></html>")], "url string, html string")
    assert [r.url for r in X.attach_pages(requests, pages).collect()] == ["p1"]
    fetches = spark.createDataFrame(
        [("i1", None, 200, bytearray(b"\xff\xd8\xff\xe0 made-up jpeg"))], "image_url string, fetched_at timestamp, http_status int, content binary"
    ).withColumn("fetched_at", F.current_timestamp())
    rows = spark.createDataFrame([("i1",), ("i2",), (None,)], "image_url string")
    status = {r.image_url: r.image_status for r in X.attach_images(rows, fetches).collect()}
    assert status == {"i1": "ok", "i2": "missing", None: "no_url"}
