"""Small hand-written pages of each kind, parsed end to end through the jobs.

The markup is made up for the tests; it follows the marketplaces' layouts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.plans import allegro, amazon

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

AMAZON_DETAIL = """<html><body>
<span id="productTitle"> Small ring </span><img id="landingImage" src="https://img.example/I/r.jpg">
<div id="corePrice_feature_div"><div><div><span><span><span>19,99 €</span></span></span></div></div></div>
<span id="social-proofing-faceout-title-tk_bought"><span>2K+ bought in past month</span></span>
<div id="variation_size_name"><select><option>S</option><option>M</option><option>L</option></select></div>
<div id="variation_color_name"><ul><li>red</li><li>blue</li></ul></div>
<span id="acrCustomerReviewText">87 ratings</span><span data-hook="rating-out-of-text">4,5 von 5</span>
<a id="bylineInfo">Brand: Acme</a>
<table id="productDetails_detailBullets_sections1">
<tr><td><span><span>Nr. 12 in Spielzeug (Top 100)</span></span></td></tr><tr><td>5. März 2021</td></tr></table>
<div class="offer-display-feature-text" offer-display-feature-name="desktop-fulfiller-info"><span>Amazon</span></div>
</body></html>"""

ALLEGRO_LISTING = """<html><body>
<article data-analytics-view-custom-index0="0"><img src="https://img.example/101">
<h2><a href="https://allegro.pl/oferta/small-ring-101"> Small ring </a></h2>
<div class="mpof_ki m389_6m m7er_k4 m7f5_sf mp4t_56 mwdn_1"><span class="msa3_z4 mgn2_12">12 osób kupiło</span></div>
</article><article data-analytics-view-custom-index0="1"></article>
<article data-analytics-view-custom-index0="2"><h2><a href="https://allegro.pl/oferta/big-ring-102?x=1">Big</a></h2>
<div class="mpof_ki m389_6m m7er_k4 m7f5_sf mp4t_56 mwdn_1"><span class="msa3_z4 mgn2_12">1 234 osoby kupiły</span></div>
</article></body></html>"""

ALLEGRO_OFFER = """<html><body><div id="showproduct-left-column-wrapper">
<div><div><div><div><div><div><div><div><div>
<div class="mwdn_1_m mpof_ki m389_6m"><div><div><div><span>4,85</span></div></div></div></div>
</div></div></div></div></div></div></div></div></div></div>
<div aria-label="cena 1 299,00 zł"></div><a href="#productReviews">25 ocen i 7 recenzji</a>
<div class="m3h2_16 mp0t_ji m9qz_yo munh_0 mp4t_0 mqu1_1j mgmw_wo mgn2_16 mgn2_17_s">acme</div>
<img src="https://img.example/brand-subbrand-smart.svg"></body></html>"""

EMAG_LISTING = """<html><body><div class="card-item card-standard js-product-data">
<div class="card-v2-thumb-inner"><img src="https://img.example/e1.jpg"></div>
<h2><a class="card-v2-title" href="https://www.emag.ro/ring/pd/D1/">Small ring</a></h2>
<p class="product-new-price">49<sup>,99</sup> <span>Lei</span></p></div>
<div class="card-item card-standard js-product-data"><h2><a class="card-v2-title" href="https://www.emag.ro/x/pd/D2/">X</a></h2></div>
</body></html>"""

EMAG_PRODUCT = """<html><body><p class="review-rating-data"> 4.67 </p>
<div class="recommending-reviews js-recommending-reviews"><p class="semibold">92%</p></div>
<div class="verified-reviews js-verified-reviews"><p class="semibold">31</p></div>
<p class="stock-and-genius"><span class="label-in_stock">In stoc</span></p></body></html>"""

TEMU = """<html><body><div class="_6q6qVUF5 _1UrrHYym"><a class="_2Tl9qLr1 _3ZME5MBZ" href="/ring-g-1.html"></a>
<img class="goods-img-external" src="https://img.example/t1.webp"><h3 class="_2BvQbnbN">Small ring</h3>
<span class="LiwdOzUs">9,99 <b>zł</b></span><span class="_3vfo0XTx">1K+ sold</span></div>
<div class="_6q6qVUF5 _1UrrHYym"><h3 class="_2BvQbnbN">No link</h3></div></body></html>"""


def captures(spark, rows):
    data = [(i + 1, url, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i), 200, html) for i, (url, html) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PAGE_CAPTURES)


def test_amazon_detail_fields(spark):
    caps = captures(spark, [("https://www.amazon.de/dp/B000000001", AMAZON_DETAIL)])
    (row,) = amazon.amazon_product_details(caps).collect()
    assert row.title == "Small ring"
    assert row.price_text == "19.99 €"
    assert row.price == Decimal("19.99")
    assert row.category == "Spielzeug" and row.bsr_rank == 12
    assert row.review_count == 87 and row.rating == 4.5
    assert row.brand == "Acme"
    assert row.listed_text == "5 March 2021" and row.listed_date == dt.date(2021, 3, 5)
    assert row.variant_count == 6
    assert row.fulfilment == "FBA"
    assert row.bought_past_month == 2000
    assert row.image_url == "https://img.example/I/r.jpg"
    assert row.site == "www.amazon.de" and row.product_id == "B000000001"


def test_amazon_delisted_and_price_only(spark):
    caps = captures(
        spark,
        [
            ("https://www.amazon.de/dp/B000000002", "<html><body><p>gone</p></body></html>"),
            ("https://www.amazon.de/dp/B000000003", '<html><div id="corePrice_feature_div"></div></html>'),
        ],
    )
    rows = amazon.amazon_product_details(caps).collect()
    assert [r.product_id for r in rows] == ["B000000003"]
    fields = {r.url: r for r in amazon.amazon_detail_fields(caps).collect()}
    assert len(fields) == 2
    kept = fields["https://www.amazon.de/dp/B000000003"]
    assert kept.variant_count == 1 and kept.fulfilment == "FBM" and kept.bsr_rank is None


def test_latest_capture_wins_and_ties_go_to_larger_id(spark):
    url = "https://www.amazon.de/dp/B000000004"
    old = AMAZON_DETAIL.replace("Small ring", "Old")
    new = AMAZON_DETAIL.replace("Small ring", "New")
    tie = AMAZON_DETAIL.replace("Small ring", "Tie")
    data = [
        (1, url, T0, T0, 200, old),
        (2, url, T0 + dt.timedelta(days=1), T0, 200, tie),
        (3, url, T0 + dt.timedelta(days=1), T0, 200, new),
        (4, url, T0 + dt.timedelta(days=2), T0, 503, tie),
        (5, url, T0 + dt.timedelta(days=3), T0, 200, ""),
        (3, url, T0 + dt.timedelta(days=1), T0, 200, new),
    ]
    caps = spark.createDataFrame(data, schemas.PAGE_CAPTURES)
    (row,) = amazon.amazon_product_details(caps).collect()
    assert row.title == "New"


@pytest.mark.parametrize(
    "html, expected",
    [
        ('<div class="r" data-asin="B000000001">a</div>\n<div class="r" data-asin="">advert</div>\n'
         '<div class="r" data-asin="B000000001">again</div>', ["B000000001", "B000000001"]),
        ('<div data-asin="B000000002">a</div><div data-asin="B000000003">b</div>', ["B000000003"]),
        ("<div>no results</div>", []),
    ],
)
def test_amazon_search_hits(spark, html, expected):
    caps = captures(spark, [("https://www.amazon.de/s?k=ring&page=1", "<html>" + html + "</html>")])
    hits = amazon.amazon_search_hits_all(caps).orderBy("pos").collect()
    assert [h.product_id for h in hits] == expected
    assert [h.pos for h in hits] == list(range(len(expected)))


def test_bestseller_limit_counts_repeats(spark):
    ids = [f"B{i:09d}" for i in range(55)]
    html = "<html>" + "".join(f'<div data-asin="{a}"></div>' for a in ids[:3] + ids[:3] + ids[3:]) + "</html>"
    url = "https://www.amazon.com/gp/bestsellers/x/1"
    caps = captures(spark, [(url + "/ref=zg_bs_pg_1?_encoding=UTF8&pg=1", html)])
    cats = spark.createDataFrame([(7, url, "X")], schemas.BESTSELLER_CATEGORIES)
    rows = amazon.amazon_bestseller_asins(cats, caps).orderBy("pos").collect()
    assert len(rows) == 50
    assert [r.product_id for r in rows[:6]] == ids[:3] + ids[:3]
    assert rows[0].product_url == "https://www.amazon.com/dp/" + ids[0]


def test_allegro_listing_and_offer(spark):
    caps = captures(
        spark,
        [
            ("https://allegro.pl/listing?string=ring&p=1", ALLEGRO_LISTING),
            ("https://allegro.pl/oferta/small-ring-101", ALLEGRO_OFFER),
        ],
    )
    cards = allegro.allegro_listing_cards(caps).orderBy("pos").collect()
    assert [c.purchase_count for c in cards] == [12, 0, 1234]
    assert cards[0].title == "Small ring" and cards[0].product_id == "101"
    assert cards[1].url is None and cards[1].title is None
    assert cards[2].product_id == "102?x=1"
    assert cards[0].keyword == "ring" and cards[0].page_no == 1
    (offer,) = allegro.allegro_offer_details(caps).collect()
    assert offer.price == Decimal("1299.00")
    assert offer.rating == 4.85
    assert (offer.rating_count, offer.review_count) == (25, 7)
    assert offer.shop_name == "acme" and offer.shop_url == "https://allegro.pl/uzytkownik/acme/sklep"
    assert offer.is_smart is True


@pytest.mark.parametrize(
    "text, counts",
    [("25 ocen i 7 recenzji", (25, 7)), ("3 oceny", (3, 0)), ("1 ocena i 1 recenzja", (1, 1)),
     ("brak", (0, 0)), (None, (0, 0)), ("1 234 oceny", (1234, 0))],
)
def test_rating_counts(spark, text, counts):
    df = spark.createDataFrame([(text,)], "t string")
    r, v = allegro.rating_counts(F.col("t"))
    assert tuple(df.select(r, v).first()) == counts


@pytest.mark.parametrize(
    "text, digits, token",
    [("100+ osób", 100, 0), ("1 234 osoby", 1234, 1), ("nikt nie licytuje", 0, 0), (None, 0, 0), ("12 osób kupiło", 12, 12)],
)
def test_purchase_rules(spark, text, digits, token):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(allegro.purchase_count(F.col("t")), allegro.purchase_count_first_token(F.col("t"))).first()
    assert tuple(got) == (digits, token)


def test_arbitrary_text_never_raises(spark):
    junk = ["", "<", "<div", "</html></html>", "<div data-asin=\"", "<table><tr><td>", "\x00�", "<p>" * 500]
    rows = [("https://www.amazon.de/dp/B00000000%d" % i, j or " ") for i, j in enumerate(junk)]
    caps = captures(spark, rows)
    amazon.amazon_detail_fields(caps).collect()
    allegro.allegro_listing_cards(captures(spark, [("https://allegro.pl/listing?string=x&p=1", j or " ") for j in junk])).collect()
