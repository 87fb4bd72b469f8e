"""Marketplace URL rules as native Column expressions.

Request URLs are built exactly as a browser would have been sent: keywords
are inserted unescaped and untrimmed, so the captured ``url`` of a page is
the URL as requested and requests join captures on plain string equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMAZON_SEARCH_URL = r"(?s)^https://www\.amazon\.[^/]+/s\?k=(.*)&page=([0-9]+)$"
AMAZON_PRODUCT_URL = r"^https://www\.amazon\.(?:com|co\.uk|de|fr|it|es)/dp/([^/?#]+)$"
ALLEGRO_LISTING_PREFIX = "https://allegro.pl/listing?"
ALLEGRO_OFFER_PREFIX = "https://allegro.pl/oferta/"
EMAG_SEARCH_PREFIX = "https://www.emag.ro/search/"
EMAG_HOST_PREFIX = "https://www.emag.ro/"
TEMU_BESTSELLER_URL = "https://www.temu.com/bestseller-channel.html"
AMAZON_PREFIX = "https://www.amazon."


def amazon_site(country: Column) -> Column:
    """``US`` -> amazon.com, ``UK`` -> amazon.co.uk, else amazon.<lower-case code>.

    The test is case-sensitive, as the keyword sheets are: ``us`` gives
    ``https://www.amazon.us``.
    """
    return (
        F.when(country == "US", F.lit("https://www.amazon.com"))
        .when(country == "UK", F.lit("https://www.amazon.co.uk"))
        .otherwise(F.concat(F.lit("https://www.amazon."), F.lower(country)))
    )


def amazon_search_url(site: Column, keyword: Column, page_no: Column) -> Column:
    return F.concat(site, F.lit("/s?k="), keyword, F.lit("&page="), page_no.cast("string"))


def product_link(site: Column, product_id: Column) -> Column:
    return F.concat(site, F.lit("/dp/"), product_id)


def allegro_listing_url(keyword: Column, page_no: Column, product_type: str | None = None) -> Column:
    query = keyword if product_type is None else F.concat(F.lit(f"{product_type} "), keyword)
    return F.concat(F.lit("https://allegro.pl/listing?string="), query, F.lit("&p="), page_no.cast("string"))


def emag_search_url(keyword: Column, page_no: Column) -> Column:
    return F.concat(F.lit("https://www.emag.ro/search/"), keyword, F.lit("/p"), page_no.cast("string"))


def bestseller_page_url(category_url: Column, page_no: Column) -> Column:
    n = page_no.cast("string")
    return F.concat(category_url, F.lit("/ref=zg_bs_pg_"), n, F.lit("?_encoding=UTF8&pg="), n)


def is_amazon_search(url: Column) -> Column:
    return url.startswith(AMAZON_PREFIX) & url.rlike(AMAZON_SEARCH_URL)


def is_amazon_product(url: Column) -> Column:
    return url.startswith(AMAZON_PREFIX) & url.rlike(AMAZON_PRODUCT_URL)


def is_allegro_listing(url: Column) -> Column:
    return url.startswith(ALLEGRO_LISTING_PREFIX)


def is_allegro_offer(url: Column) -> Column:
    return url.startswith(ALLEGRO_OFFER_PREFIX)


def is_emag_search(url: Column) -> Column:
    return url.startswith(EMAG_SEARCH_PREFIX)


def is_emag_product(url: Column) -> Column:
    return url.startswith(EMAG_HOST_PREFIX) & url.contains("/pd/")


def amazon_product_id(url: Column) -> Column:
    return F.regexp_extract(url, AMAZON_PRODUCT_URL, 1)


def query_param(url: Column, name: str) -> Column:
    """Raw (undecoded) value of a query parameter; NULL when absent."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def after_last(col: Column, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(col, sep, -1)


def without_dot_segments(path: Column) -> Column:
    """A path that starts with ``/``, its ``.`` and ``..`` segments followed: a stack takes each segment in turn and ``..`` takes the last one off."""
    segments = F.split(path, "/", -1)

    def step(stack: Column, segment: Column) -> Column:
        up = F.slice(stack, F.lit(1), F.greatest(F.size(stack) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", stack).otherwise(F.array_append(stack, segment))

    kept = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"), step)
    folder = F.when(F.element_at(segments, -1).isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    return F.concat(F.lit("/"), F.array_join(folder, "/"))


def resolve_url(href: Column, base: Column | str) -> Column:
    """The address that a link on the page ``base`` leads to, by the rules of RFC 3986.

    Absolute links stay as written; nothing is escaped or unescaped.  NULL links give NULL.
    """
    base = F.lit(base) if isinstance(base, str) else base
    part = lambda text, pattern: F.regexp_extract(text, pattern, 1)
    scheme = part(base, r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*:)")
    site = part(base, r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?)")
    page = part(base, r"(?s)^([^?#]*)")
    base_path = F.substring(page, F.length(site) + 1, F.length(page))
    path, rest = part(href, r"(?s)^([^?#]*)"), part(href, r"(?s)^[^?#]*(.*)$")
    merged = F.concat(F.when(base_path == "", "/").otherwise(part(base_path, r"(?s)^(.*/)")), path)
    return (
        F.when(href.isNull(), F.lit(None))
        .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, href))
        .when(href.startswith("?"), F.concat(page, href))
        .when(path == "", F.concat(part(base, r"(?s)^([^#]*)"), rest))
        .otherwise(F.concat(site, without_dot_segments(F.when(href.startswith("/"), path).otherwise(merged)), rest))
    )
