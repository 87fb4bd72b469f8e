"""Properties: parsing markup we did not write, arbitrary text, and independence from partitioning."""

from __future__ import annotations

from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from shelfwise.operators import extract as E
from shelfwise.operators import html as H
from shelfwise.operators.specs import ALLEGRO_LISTING, AMAZON_DETAIL, EMAG_LISTING
from shelfwise.plans import amazon, custom
from shelfwise.schemas import PAGE_CAPTURES
from shelfwise.sources import tables as T


class _LinkCounter(HTMLParser):
    """An independent count: anchor start tags with an href."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self.links += 1

    handle_startendtag = handle_starttag


def test_generic_pages_parse_like_an_independent_parser(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    as_captures = pages.select(
        F.col("page_id").alias("capture_id"), "url", F.current_timestamp().alias("captured_at"),
        F.current_timestamp().alias("ingested_at"), F.lit(200).alias("http_status"), "html",
    )
    links = custom.custom_selector_extraction(spark.createDataFrame(as_captures.rdd, PAGE_CAPTURES))
    got = {r.url: r.n for r in links.groupBy("url").agg(F.count("*").alias("n")).collect()}
    want = {}
    for r in pages.select("url", "html").collect():
        counter = _LinkCounter()
        counter.feed(r.html or "")
        counter.close()
        if counter.links:
            want[r.url] = want.get(r.url, 0) + counter.links
    latest = {}
    for r in pages.select("url").collect():
        latest[r.url] = latest.get(r.url, 0) + 1
    # a url captured more than once keeps one page: compare urls with one page only
    single = {u for u, n in latest.items() if n == 1}
    assert {u: n for u, n in got.items() if u in single} == {u: n for u, n in want.items() if u in single}


_PIECES = list("<>/=\"' abcdivspan#.-&;!\n") + ["<div", "</div>", "<a href=", "<li>", "<!--", "-->", "<script>", "</script>", "&amp;"]
markup = st.lists(st.sampled_from(_PIECES), max_size=200).map("".join)


@settings(max_examples=300, deadline=None)
@given(markup)
def test_arbitrary_markup_never_raises(text):
    for spec in (AMAZON_DETAIL, ALLEGRO_LISTING, EMAG_LISTING):
        E.evaluate(text, spec)
    H.parse(text)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_selectors_compile_or_fail_cleanly(selector):
    try:
        H.compile_selector(selector)
    except (H.SelectorError, ValueError):
        pass


def test_results_do_not_depend_on_partitioning(spark, sf001):
    captures = T.read_captures(spark, sf001)
    one = spark_rows(amazon.amazon_product_details(captures.coalesce(1)))
    many = spark_rows(amazon.amazon_product_details(captures.repartition(13)))
    assert one == many
    terms = T.read_search_terms(spark, sf001)
    assert spark_rows(amazon.amazon_search_stage(terms.repartition(5), captures.repartition(7))) == spark_rows(
        amazon.amazon_search_stage(terms.coalesce(1), captures.coalesce(1))
    )


def test_left_joins_keep_rows(spark, sf001):
    from shelfwise import jobs

    listing = jobs.emag_listing_stage(spark, sf001)
    assert jobs.emag_detail_stage(spark, sf001).count() == listing.count()


def _walk_select(scope, selector):
    """Plain full walk: every descendant element checked against every alternative."""
    alternatives = H.compile_selector(selector)
    return [el for el in H.iter_elements(scope) if any(H._chain_ok(el, c, len(c) - 1, {}) for c in alternatives)]


SELECTORS = [
    "#productTitle", "#corePrice_feature_div>div>div>span>span", "table#productDetails_detailBullets_sections1 td",
    "#a li", "#a #b span", "div #b", "li, #a span", "#missing li", "span", "#b", "#a > span, #b span",
]
# made-up markup: repeated and nested ids, anchors outside a container, unclosed tags
EDGE_PAGES = [
    '<div id="a"><ul><li>1</li><li>2<div id="a"><li>3</li></div></li></ul></div><div id="a"><span>x</span></div>',
    '<div id="b"><span>1</span></div><section><div id="b"><p><span>2</span></p></div></section>',
    '<div id="a"><div id="b"><span>in</span></div></div><div id="b"><span>out</span></div>',
    '<p id="a">unclosed <span>one<div id="b"><span>two',
]


def test_indexed_selection_equals_full_walk(spark, sf001):
    htmls = [r.html for r in T.read_captures(spark, sf001).filter(F.col("url").contains("/dp/")).select("html").limit(200).collect()]
    for html in htmls + EDGE_PAGES:
        root = H.parse(html)
        scopes = [root] + [el for el in H.iter_elements(root) if el.tag in ("div", "ul")][:5]
        for scope in scopes:
            for sel in SELECTORS:
                assert [e.seq for e in H.select(scope, sel)] == [e.seq for e in _walk_select(scope, sel)], (sel, html[:80])
