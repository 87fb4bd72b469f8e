"""Link resolution and the link graph, against the rules of RFC 3986 and a plain version."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.urls import resolve_url
from shelfwise.plans.links import page_link_graph

# section 5.4 of the RFC; "http:g" stays as written
EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x",
    "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/",
    "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
    "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x", "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g",
}


def test_links_resolve_as_the_rfc_says(spark):
    rows = spark.createDataFrame([(h, "http://a/b/c/d;p?q") for h in EXAMPLES], "href string, base string")
    found = rows.select("href", resolve_url(F.col("href"), F.col("base")).alias("url")).collect()
    assert {r.href: r.url for r in found} == EXAMPLES


@pytest.mark.parametrize("base, href, url", [("https://x.example", "a", "https://x.example/a"), ("https://x.example?q", "../a/", "https://x.example/a/"), ("https://x.example/a", None, None)])
def test_bases_without_a_path(spark, base, href, url):
    assert spark.createDataFrame([(href,)], "href string").select(resolve_url(F.col("href"), base)).first()[0] == url


def test_link_graph_of_small_pages(spark):
    hrefs = {
        "https://shop.example/a/b?x=1": ["c", " ../c ", "/a/c#top", "https://shop.example/a/c", "?x=2", "?x=1#here", "mailto:me@shop.example", "//cdn.example/i?a=1&amp;b=2", "#"],
        "https://shop.example/a/c": ["./b?x=1", "b?x=1"], "https://shop.example/a/d": [],
    }
    at = dt.datetime(2026, 3, 1)
    page = lambda links: "<html>" + "".join(f'<a href="{h}">x</a>' for h in links) + "<a>none</a></html>"
    rows = [(n, url, at, at, 200, page(links)) for n, (url, links) in enumerate(hrefs.items())]
    older = (90, "https://shop.example/a/c", at - dt.timedelta(1), at, 200, page(["/old"]))
    failed = (91, "https://shop.example/c", at, at, 404, page(["/gone"]))
    captures = spark.createDataFrame([*rows, rows[0], older, failed], schemas.PAGE_CAPTURES)
    expected = Counter()
    for source, links in hrefs.items():
        for href in links:
            target = urljoin(source, href.strip().replace("&amp;", "&")).split("#")[0]
            if target.startswith("http") and target != source:
                expected[source, target, target in hrefs] += 1
    assert {(r.source_url, r.target_url, r.captured): r.links for r in page_link_graph(captures).collect()} == expected
