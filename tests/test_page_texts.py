"""Product page fields kept as page text, and the older keyword report made of them; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt

from shelfwise import schemas
from shelfwise.plans import amazon

AT = dt.datetime(2026, 3, 1)
SITE = "https://www.amazon.de"
FULL = """<html><span id="productTitle"> Small ring </span><img id="landingImage" src="https://img.example/I/r.jpg">
<div id="wayfinding-breadcrumbs_feature_div"><ul><li><a href="/x/y/z">A</a></li><li><a href="../K%C3%BCche+Bad/b/ref=dp_1?node=7/8">B</a></li></ul></div>
<div id="corePrice_feature_div"><div><div><span><span><span>1.299,00 €</span></span></span></div></div></div>
<span id="social-proofing-faceout-title-tk_bought"><span>2K+ bought</span> in past month</span>
<span id="acrPopover"><a><span> 4,5 von 5 </span></a></span><span id="acrCustomerReviewText">87 Bewertungen</span><a id="bylineInfo">Brand: Acme</a>
<table id="productDetails_detailBullets_sections1"><tr><td><span><span> Nr. 12 in Spielzeug (Top 100)</span></span></td></tr><tr><td>5. März 2021</td></tr></table>
<div class="offer-display-feature-text" offer-display-feature-name="desktop-fulfiller-info"><span>Amazon</span></div></html>"""
BARE = '<html><span id="productTitle">Cup</span><div id="wayfinding-breadcrumbs_feature_div"><ul><li><a href="/b">B</a></li></ul></div></html>'
SEARCH = '<html><div role="listitem" data-asin="B000000001" class="s-result-item"></div><div role="listitem" data-asin="B000000002" class="s-result-item"></div></html>'


def tables(spark):
    pages = {f"{SITE}/dp/B000000001": FULL, f"{SITE}/dp/B000000002": BARE, f"{SITE}/dp/B000000003": "<html>gone</html>", f"{SITE}/s?k=ring&page=7": SEARCH}
    captures = spark.createDataFrame([(n, u, AT, AT, 200, h) for n, (u, h) in enumerate(pages.items())], schemas.PAGE_CAPTURES)
    terms = spark.createDataFrame([(1, "amazon", "ring", "DE", AT), (2, "amazon", "ring", "US", AT)], schemas.SEARCH_TERMS)
    return terms, captures, spark.createDataFrame([], schemas.IMAGE_FETCHES)


def test_fields_stay_as_the_page_prints_them(spark):
    rows = {r.url[-1]: r for r in amazon.amazon_page_text_details(tables(spark)[1]).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].asDict() == {
        "url": f"{SITE}/dp/B000000001", "title": "Small ring", "price_text": "1.299,00 €", "category": "Küche+Bad", "review_text": "87 Bewertungen", "rating_text": "4,5 von 5",
        "brand": "Acme", "rank_text": "Nr. 12 in Spielzeug", "listed_text": "5. März 2021", "variant_count": 1, "fulfilment": "FBA", "bought_text": "2K+ bought in past month",
    }
    assert [rows["2"][c] for c in ("title", "price_text", "category", "rank_text", "listed_text", "bought_text", "fulfilment")] == ["Cup", None, None, None, None, None, "FBM"]


def test_the_older_report_has_page_texts(spark):
    rows = {r.title: r for r in amazon.amazon_keyword_report_v1(*tables(spark)).collect()}
    assert set(rows) == {"Small ring", "Cup"}
    ring = rows["Small ring"]
    assert (ring.price_text, ring.category, ring.bsr_rank, ring.rating, ring.review_count) == ("1.299,00 €", "Küche+Bad", "Nr. 12 in Spielzeug", "4,5 von 5", "87 Bewertungen")
    assert (ring.listed_text, ring.bought_past_month, ring.image_path, ring.country, ring.page_no, ring.pos) == ("5. März 2021", "2K+ bought in past month", "downloaded_images/r.jpg", "DE", 7, 0)
