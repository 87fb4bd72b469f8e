"""Amazon jobs: keyword search to product report, product details, best-sellers.

Flow (keyword report)::

    seeds -> request URLs (site x pages) -> join current search pages
          -> hits in page order -> join current product details -> image status

Search pages are read with native regex; product pages go through the one
Python stage (:data:`shelfwise.operators.specs.AMAZON_DETAIL`).  Every usable
capture is parsed where it is read and the *current* capture of each URL is
chosen afterwards on the small parsed rows, so HTML never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import numbers as N
from shelfwise.functions import urls as U
from shelfwise.functions.dates import first_date_text, listed_text, to_listed_date
from shelfwise.functions.text import url_host, url_site, ustrip
from shelfwise.operators import hits as HITS
from shelfwise.operators.extract import extract
from shelfwise.operators.images import with_image_status
from shelfwise.operators.pages import latest_parsed, latest_per_key, one_row_per, usable_pages
from shelfwise.operators.specs import AMAZON_DETAIL, AMAZON_VARIATION_BLOCKS
from shelfwise.plans import seeds as S

HIT_COLUMNS = ["keyword", "country", "page_no", "pos", "product_id", "url"]
DETAIL_COLUMNS = [
    "url", "product_id", "site", "captured_at", "title", "image_url", "price_text", "price",
    "review_count", "rating", "brand", "bsr_rank", "category", "listed_text", "listed_date",
    "variant_count", "fulfilment", "bought_past_month",
]
FIELD_COLUMNS = [
    "url", "brand", "bsr_rank", "category", "listed_text", "listed_date",
    "variant_count", "fulfilment", "bought_past_month",
]
STAGE_DETAIL_COLUMNS = [
    "title", "image_url", "price_text", "price", "category", "review_count", "rating", "brand",
    "bsr_rank", "listed_text", "listed_date", "variant_count", "fulfilment", "bought_past_month",
]
REPORT_COLUMNS = [
    "image_path", "product_id", "url", "country", "keyword", "title", "price_text", "category",
    "review_count", "rating", "brand", "bsr_rank", "listed_text", "variant_count", "fulfilment",
    "bought_past_month",
]
REPORT_V1_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("country", "keyword")]

AMAZON_SITES = r"^https://www\.amazon\.(?:com|co\.uk|de|fr|it|es)/"

# Sales-rank line: optional "Nr." / "nº" / "n." / "#", a number grouped by ',' or
# '.', then "in" or "en", then the category.
RANK_LINE = r"(?Us)^(?:Nr\.|nº|n\.|#)?\s*(\d{1,3}(?:[,.]\d{3})*)\s*(?:in|en)\s*(.*)$"


# ------------------------------------------------------------------ search


def search_requests(seeds: DataFrame, pages: int = 7) -> DataFrame:
    """Seeds (keyword, country, site, ...) x page 1..pages -> request URLs."""
    req = seeds.select("*", S.pages_range(pages))
    return req.withColumn("url", U.amazon_search_url(F.col("site"), F.col("keyword"), F.col("page_no")))


def amazon_search_requests(terms: DataFrame, captures: DataFrame, pages: int = 7) -> DataFrame:
    """Planned search page requests of the valid Amazon seeds, flagged when already captured."""
    seeds = S.ok_seeds(terms, "amazon").withColumn("site", U.amazon_site(F.col("country")))
    req = search_requests(seeds, pages)
    flagged = S.flag_captured(req, captures, U.is_amazon_search(F.col("url")))
    return flagged.select("term_id", "keyword", "country", F.col("page_no").cast("int"), "url", "captured")


def search_pages(captures: DataFrame) -> DataFrame:
    """Current Amazon search pages with their result slots (adverts as '')."""
    pages = usable_pages(captures, U.is_amazon_search(F.col("url")))
    parsed = pages.select("url", "capture_id", "captured_at", HITS.search_slots(F.col("html")).alias("slots"))
    return latest_per_key(parsed)


def _explode_hits(df: DataFrame) -> DataFrame:
    hits = F.filter(F.col("slots"), lambda x: x != "")
    return df.select("*", F.posexplode(hits).alias("pos", "product_id")).drop("slots")


def amazon_search_stage(terms: DataFrame, captures: DataFrame, pages: int = 7) -> DataFrame:
    """Ordered search hits per seed: (keyword, country, page_no, pos, product_id, url)."""
    req = search_requests(S.amazon_seeds(terms), pages)
    current = search_pages(captures).select("url", "slots")
    joined = req.join(current, "url")
    hits = _explode_hits(joined)
    return hits.select(
        "keyword",
        "country",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        "product_id",
        U.product_link(F.col("site"), F.col("product_id")).alias("url"),
    )


def amazon_search_hits_all(captures: DataFrame) -> DataFrame:
    """Hits of every current Amazon search page, seeded or not."""
    current = search_pages(captures)
    hits = _explode_hits(current.select("url", "captured_at", "slots"))
    site = url_site(F.col("url"))
    return hits.select(
        site.alias("site"),
        F.regexp_extract("url", U.AMAZON_SEARCH_URL, 1).alias("keyword"),
        F.regexp_extract("url", U.AMAZON_SEARCH_URL, 2).try_cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        "product_id",
        U.product_link(site, F.col("product_id")).alias("url"),
        F.col("url").alias("page_url"),
        F.col("captured_at").alias("page_captured_at"),
    )


def keyword_trend(captures: DataFrame, top: int = 10) -> DataFrame:
    """Per site, keyword and day, the first ``top`` distinct products and how they differ from the previous day's.

    A day counts when its first result page was captured with hits; each page is the day's latest such capture.
    No page adds more than its own first ``top`` products, so only those are kept while choosing.
    """
    pages = usable_pages(captures, U.is_amazon_search(F.col("url")) & F.col("url").rlike(AMAZON_SITES))
    ids = F.slice(F.array_distinct(HITS.search_hits(F.col("html"))), 1, top)
    parsed = pages.select("url", "capture_id", "captured_at", F.to_date("captured_at").alias("day"), ids.alias("ids"))
    current = latest_per_key(parsed.filter(F.size("ids") > 0), ["url", "day"]).select(
        url_site(F.col("url")).alias("site"),
        F.regexp_extract("url", U.AMAZON_SEARCH_URL, 1).alias("keyword"),
        F.regexp_extract("url", U.AMAZON_SEARCH_URL, 2).try_cast("int").alias("page_no"),
        "day",
        "ids",
    )
    in_order = F.sort_array(F.collect_list(F.struct("page_no", "ids")))
    days = current.groupBy("site", "keyword", "day").agg(in_order.alias("pages"), F.bool_or(F.col("page_no") == 1).alias("complete"))
    days = days.filter("complete").select("site", "keyword", "day", F.slice(F.array_distinct(F.flatten("pages.ids")), 1, top).alias("ids"))
    by_day = Window.partitionBy("site", "keyword").orderBy("day")
    days = days.select("*", F.lag("day").over(by_day).alias("prev_day"), F.lag("ids").over(by_day).alias("before"))
    return days.select(
        "site",
        "keyword",
        "day",
        "prev_day",
        F.size("ids").alias("products"),
        F.array_except("ids", "before").alias("entered"),
        F.array_except("before", "ids").alias("dropped"),
        F.when(F.col("before").isNotNull(), F.size(F.array_intersect("ids", "before"))).alias("kept"),
    )


def keyword_market(details: DataFrame) -> DataFrame:
    """Price level, competition, demand and its concentration among the distinct products of each keyword and country."""
    wanted = details.select("keyword", "country", "url", "price", "review_count", "bought_past_month", "fulfilment")
    products = one_row_per(wanted, ["keyword", "country", "url"])
    bought = F.col("bought_past_month")
    return products.groupBy("keyword", "country").agg(
        F.count("*").alias("products"),
        F.median("price").cast("double").alias("median_price"),
        F.median("review_count").cast("double").alias("median_reviews"),
        F.sum(bought).alias("purchases"),
        F.sum(F.col("price") * bought).cast("decimal(38,2)").alias("revenue"),
        (F.max(bought) / F.nullif(F.sum(bought), F.lit(0))).alias("leader_share"),
        F.avg(F.coalesce(F.col("fulfilment") == "FBA", F.lit(False)).cast("int")).alias("fba_share"),
    )


def sponsored_slots(captures: DataFrame) -> DataFrame:
    """Advert slots, organic hits and repeated products per current search page."""
    current = search_pages(captures).select("url", "slots")
    slots = current.select("url", F.posexplode("slots").alias("i", "asin"))
    organic = slots.filter(F.col("asin") != "")
    per_product = organic.groupBy("url", "asin").agg(F.count("*").alias("n"))
    repeats = per_product.groupBy("url").agg(F.sum(F.col("n") - 1).alias("repeats"), F.count("*").alias("distinct_products"))
    base = current.select(
        F.col("url").alias("page_url"),
        F.size(F.filter("slots", lambda x: x == "")).cast("int").alias("ad_slots"),
        F.size(F.filter("slots", lambda x: x != "")).cast("int").alias("hits"),
    )
    out = base.join(repeats.withColumnRenamed("url", "page_url"), "page_url", "left")
    return out.select(
        "page_url",
        "ad_slots",
        "hits",
        F.coalesce(F.col("repeats"), F.lit(0)).cast("int").alias("repeats"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("int").alias("distinct_products"),
    )


# ------------------------------------------------------------------ details


def parse_details(pages: DataFrame) -> DataFrame:
    """The raw fields of product pages."""
    return extract(pages, AMAZON_DETAIL, keep=["url", "capture_id", "captured_at"])


def detail_captures(captures: DataFrame) -> DataFrame:
    """Every usable capture of an Amazon product page, parsed (one row per capture)."""
    return parse_details(usable_pages(captures, U.is_amazon_product(F.col("url"))))


def _variant_count() -> Column:
    total = F.lit(1).cast("long")
    for name in AMAZON_VARIATION_BLOCKS:
        total = total * F.greatest(F.col(f"{name}_lis"), F.col(f"{name}_options"), F.lit(1).cast("long"))
    return total


def brand_name(raw: Column) -> Column:
    """``Visit the X Store`` -> X; text containing ``Brand:`` -> what follows, stripped; else as is."""
    visit = ustrip(F.regexp_extract(raw, r"(?s)^Visit the(.*?)(?:\s+Store)?\s*$", 1))
    after_brand = ustrip(F.regexp_extract(raw, r"(?s)Brand:(.*)$", 1))
    return F.when(raw.startswith("Visit the"), visit).when(raw.contains("Brand:"), after_brand).otherwise(raw)


def monthly_purchases(raw: Column) -> Column:
    """First integer of the bought text, x1000 when the unit K/k follows it or when it is 1-49."""
    pattern = r"(\d+)\s*([Kk](?!\p{L}))?"
    n = F.regexp_extract(raw, pattern, 1).try_cast("long")
    thousands = (F.regexp_extract(raw, pattern, 2) != "") | n.between(1, 49)
    return F.when(raw.isNotNull() & raw.rlike(pattern), F.when(thousands, n * 1000).otherwise(n))


def date_candidates() -> Column:
    """The texts of a parsed product page that may hold its listing date."""
    return F.concat(F.coalesce("date_cells", F.array()), F.coalesce("date_bullets", F.array()))


def fulfilment(raw: Column) -> Column:
    return F.when(F.coalesce(raw, F.lit("")).contains("Amazon"), F.lit("FBA")).otherwise(F.lit("FBM"))


def typed_details(raw: DataFrame) -> DataFrame:
    """Type the raw fields of parsed product pages (all native expressions)."""
    rank_text = ustrip(F.substring_index(F.col("rank_raw"), "(", 1))
    rank_ok = rank_text.rlike(RANK_LINE)
    listed = listed_text(date_candidates())
    return raw.select(
        "url",
        U.amazon_product_id(F.col("url")).alias("product_id"),
        url_host(F.col("url")).alias("site"),
        "capture_id",
        "captured_at",
        (~F.col("has_title") & ~F.col("has_price_block")).alias("delisted"),
        ustrip(F.col("title_text")).alias("title"),
        "image_url",
        N.normalized_price_text(F.col("price_raw")).alias("price_text"),
        N.price_value(F.col("price_raw")).alias("price"),
        F.coalesce(N.grouped_long(F.col("reviews_raw")), F.lit(0).cast("long")).alias("review_count"),
        N.decimal_comma_double(F.col("rating_raw"), anchored=True).alias("rating"),
        brand_name(F.col("brand_raw")).alias("brand"),
        F.when(rank_ok, N.digits_only(F.regexp_extract(rank_text, RANK_LINE, 1)).try_cast("long")).alias("bsr_rank"),
        F.when(rank_ok, F.regexp_extract(rank_text, RANK_LINE, 2)).alias("category"),
        listed.alias("listed_text"),
        to_listed_date(listed).alias("listed_date"),
        _variant_count().alias("variant_count"),
        fulfilment(F.col("fulfiller_raw")).alias("fulfilment"),
        monthly_purchases(F.col("bought_raw")).alias("bought_past_month"),
        # Older layouts keep some fields as page text.
        F.col("reviews_raw").alias("review_text"),
        F.col("popover_rating_raw").alias("rating_text"),
        F.col("bought_html_text").alias("bought_text"),
        F.col("breadcrumbs"),
    )


def current_details(captures: DataFrame, urls: DataFrame | None = None, keep_delisted: bool = False) -> DataFrame:
    """Typed details of each product URL's current page, the only one of its captures that is parsed."""
    current = typed_details(latest_parsed(captures, U.is_amazon_product(F.col("url")), parse_details, urls))
    return current if keep_delisted else current.filter(~F.col("delisted"))


def amazon_product_details(captures: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """One typed detail row per current, non-delisted Amazon product page."""
    return current_details(captures, urls).select(*DETAIL_COLUMNS)


def amazon_detail_fields(captures: DataFrame) -> DataFrame:
    """The shared field rules per current product page, delisted pages kept."""
    return current_details(captures, keep_delisted=True).select(*FIELD_COLUMNS)


def delisted_products(captures: DataFrame) -> DataFrame:
    """Products listed in search whose current product page is delisted."""
    hits = amazon_search_hits_all(captures)
    listed = hits.groupBy("url").agg(
        F.count("*").alias("hit_count"), F.max("page_captured_at").alias("last_listed")
    )
    pages = current_details(captures, urls=listed, keep_delisted=True).filter(F.col("delisted"))
    return listed.join(pages.select("url", "product_id", F.col("captured_at").alias("page_captured_at")), "url").select(
        "url", "product_id", "hit_count", "last_listed", "page_captured_at"
    )


# ------------------------------------------------------------------ stages


def enrich_hits(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of hits with details on url: each surviving hit keeps its row."""
    d = details.select("url", *STAGE_DETAIL_COLUMNS)
    h = hits.select(*[c for c in hits.columns if c not in STAGE_DETAIL_COLUMNS])
    return h.join(d, "url").select(*HIT_COLUMNS, *STAGE_DETAIL_COLUMNS)


def amazon_detail_stage(terms: DataFrame, captures: DataFrame, pages: int = 7) -> DataFrame:
    """Search hits enriched with their product page fields (missing or delisted pages dropped)."""
    hits = amazon_search_stage(terms, captures, pages)
    details = amazon_product_details(captures, urls=hits)
    return enrich_hits(hits, details)


def image_path(image_url: Column) -> Column:
    return F.when(image_url.isNotNull(), F.concat(F.lit("downloaded_images/"), F.substring_index(image_url, "/", -1)))


def amazon_report(enriched: DataFrame, fetches: DataFrame, sort: bool = False) -> DataFrame:
    """The 16-column report plus image status and the hit position."""
    with_status = with_image_status(enriched.withColumn("image_path", image_path(F.col("image_url"))), fetches)
    out = with_status.select(*REPORT_COLUMNS, "image_status", "page_no", "pos")
    return out.orderBy("country", "keyword", "page_no", "pos") if sort else out


def amazon_keyword_report(terms: DataFrame, captures: DataFrame, fetches: DataFrame, pages: int = 7, sort: bool = False) -> DataFrame:
    """Seeds to the final report in one plan, with no intermediate writes."""
    return amazon_report(amazon_detail_stage(terms, captures, pages), fetches, sort=sort)


# ------------------------------------------------------------------ older flow

# Pages per country site in the older per-country flow.
V1_PAGES = {"US": 4, "UK": 4, "DE": 7, "FR": 7, "IT": 7, "ES": 5}


PAGE_TEXT_COLUMNS = [
    "url", "title", "price_text", "category", "review_text", "rating_text", "brand", "rank_text", "listed_text", "variant_count", "fulfilment", "bought_text",
]


def breadcrumb_category(breadcrumbs: Column, page: Column) -> Column:
    """The category named in the address of the last breadcrumb: the third piece of its path from the end."""
    link = U.resolve_url(F.try_element_at(breadcrumbs, F.lit(-1)), page)
    pieces = F.split(F.regexp_extract(link, r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1), "/", -1)
    piece = F.try_element_at(pieces, F.lit(-3))
    return F.when(F.size(pieces) > 3, F.coalesce(F.try_url_decode(F.replace(piece, F.lit("+"), F.lit("%2B"))), piece))


def page_texts(captures: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The fields of each current product page as the page prints them, with its image; delisted pages are left out."""
    raw = latest_parsed(captures, U.is_amazon_product(F.col("url")), parse_details, urls)
    return raw.filter(F.col("has_title") | F.col("has_price_block")).select(
        "url",
        ustrip(F.col("title_text")).alias("title"),
        "image_url",
        F.col("price_raw").alias("price_text"),
        breadcrumb_category(F.col("breadcrumbs"), F.col("url")).alias("category"),
        F.col("reviews_raw").alias("review_text"),
        ustrip(F.col("popover_rating_raw")).alias("rating_text"),
        brand_name(F.col("brand_raw")).alias("brand"),
        ustrip(F.substring_index("rank_raw", "(", 1)).alias("rank_text"),
        first_date_text(date_candidates()).alias("listed_text"),
        _variant_count().alias("variant_count"),
        fulfilment(F.col("fulfiller_raw")).alias("fulfilment"),
        F.col("bought_html_text").alias("bought_text"),
    )


def amazon_page_text_details(captures: DataFrame) -> DataFrame:
    """The older detail extraction: one row per current, non-delisted product page with its fields as page text."""
    return page_texts(captures).select(*PAGE_TEXT_COLUMNS)


def amazon_keyword_report_v1(terms: DataFrame, captures: DataFrame, fetches: DataFrame) -> DataFrame:
    """The older per-country flow: fixed page counts per site, fields kept as page text.

    Each known country site searches its own number of pages.  The report has
    14 columns (no country or keyword) and keeps price, review count, rating,
    sales rank, listing date and monthly purchases as the page printed them;
    the category comes from the breadcrumb trail.
    """
    seeds = S.amazon_seeds(terms).filter(F.col("country").isin(*V1_PAGES))
    pages_for = F.create_map(*[F.lit(x) for kv in V1_PAGES.items() for x in kv])
    req = seeds.select("*", F.explode(F.sequence(F.lit(1), F.element_at(pages_for, F.col("country")))).alias("page_no"))
    req = req.withColumn("url", U.amazon_search_url(F.col("site"), F.col("keyword"), F.col("page_no")))
    hits = _explode_hits(req.join(search_pages(captures).select("url", "slots"), "url")).select(
        "keyword", "country", F.col("page_no").cast("int"), F.col("pos").cast("int"), "product_id",
        U.product_link(F.col("site"), F.col("product_id")).alias("url"),
    )
    texts = page_texts(captures, urls=hits)
    d = texts.withColumnsRenamed({"review_text": "review_count", "rating_text": "rating", "rank_text": "bsr_rank", "bought_text": "bought_past_month"})
    rows = hits.join(d, "url").withColumn("image_path", image_path(F.col("image_url")))
    rows = with_image_status(rows, fetches)
    return rows.select(*REPORT_V1_COLUMNS, "image_status", "country", "keyword", "page_no", "pos")


# ------------------------------------------------------------------ best-sellers


def bestseller_requests(categories: DataFrame, pages: int | None = 2) -> DataFrame:
    """Category x page 1..pages request URLs; ``pages=None`` requests the URL as stored."""
    if pages is None:
        return categories.select("category_id", "category_name", F.lit(1).alias("page_no"), F.col("url").alias("request_url"))
    req = categories.select("category_id", "category_name", "url", S.pages_range(pages))
    return req.select(
        "category_id", "category_name", "page_no", U.bestseller_page_url(F.col("url"), F.col("page_no")).alias("request_url")
    )


def bestseller_pages(captures: DataFrame, request_urls: DataFrame, limit: int | None = 50) -> DataFrame:
    """Current pages of the requested best-seller URLs with their first ``limit`` ids.

    The category list is small and fixed, so the semi-join that restricts
    the scan to requested URLs is planned as a broadcast.
    """
    pages = usable_pages(captures).join(request_urls.select(F.col("request_url").alias("url")).distinct(), "url", "left_semi")
    parsed = pages.select("url", "capture_id", "captured_at", HITS.bestseller_asins(F.col("html"), limit).alias("asins"))
    return latest_per_key(parsed)


def amazon_bestseller_asins(categories: DataFrame, captures: DataFrame, pages: int | None = 2, limit: int = 50,
                            base: str = "https://www.amazon.com") -> DataFrame:
    """First ``limit`` ASINs of each category page, with product links."""
    req = bestseller_requests(categories, pages)
    current = bestseller_pages(captures, req, limit).select(F.col("url").alias("request_url"), "asins")
    joined = req.join(current, "request_url")
    rows = joined.select("category_id", "category_name", "page_no", F.posexplode("asins").alias("pos", "product_id"))
    return rows.select(
        "category_id",
        "category_name",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        "product_id",
        U.product_link(F.lit(base), F.col("product_id")).alias("product_url"),
    )


def amazon_bestseller_first_page(categories: DataFrame, captures: DataFrame, limit: int = 50) -> DataFrame:
    return amazon_bestseller_asins(categories, captures, pages=None, limit=limit).drop("page_no")


def amazon_bestseller_details(categories: DataFrame, captures: DataFrame, pages: int = 2) -> DataFrame:
    """Best-seller rows joined with their current product details (inner)."""
    rows = amazon_bestseller_asins(categories, captures, pages)
    details = amazon_product_details(captures, urls=rows.select(F.col("product_url").alias("url")))
    d = details.select(
        F.col("url").alias("product_url"), "title", "price", "rating", "review_count", "brand", "bsr_rank",
        "category", "bought_past_month",
    )
    return rows.join(d, "product_url").select(
        "category_id", "category_name", "page_no", "pos", "product_id", "product_url", "title", "price",
        "rating", "review_count", "brand", "bsr_rank", "category", "bought_past_month",
    )

