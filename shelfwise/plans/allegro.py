"""Allegro jobs: keyword listings, offer details, demand filter and reports.

Flow (keyword report)::

    keywords -> listing requests (30 pages) -> join current listing pages
             -> cards with purchase counts -> keep >= 5 purchases
             -> parse only those offers' pages -> left join -> image status

Listing pages and offer pages each pass the Python stage once; the demand
filter and a semi-join run before the offer pages are parsed, since filters
are not pushed through a Python stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers as N
from shelfwise.functions import urls as U
from shelfwise.functions.text import ustrip
from shelfwise.operators.extract import extract
from shelfwise.operators.images import with_image_status
from shelfwise.operators.pages import latest_parsed, one_row_per, usable_pages
from shelfwise.operators.sequence import competition_rank, previous_non_null
from shelfwise.operators.specs import ALLEGRO_LISTING, ALLEGRO_OFFER
from shelfwise.plans import seeds as S
from shelfwise.sources.stages import require_columns

CARD_COLUMNS = ["url", "title", "image_url", "purchase_text", "purchase_count", "product_id"]
LISTING_COLUMNS = ["keyword", "page_no", "pos", *CARD_COLUMNS]
OFFER_COLUMNS = ["url", "captured_at", "price", "rating", "rating_count", "review_count", "shop_name", "shop_url", "is_smart"]
DETAIL_STAGE_COLUMNS = [
    "keyword", "page_no", "pos", "url", "title", "image_url", "image_path", "purchase_count", "product_id",
    "price", "rating", "rating_count", "review_count", "shop_name", "shop_url", "is_smart",
]
REPORT_COLUMNS = [
    "image_path", "url", "title", "purchase_count", "keyword", "price", "rating", "rating_count",
    "review_count", "shop_name", "shop_url", "is_smart",
]
LEGACY_REPORT_COLUMNS = [
    "image_path", "url", "title", "purchase_count", "price", "rating", "rating_count", "review_count",
    "shop_name", "is_smart", "shop_url",
]
# Cell order of the older enriched workbooks.
LEGACY_CELLS = [
    "image_path", "url", "title", "purchase_text", "price", "rating", "rating_comments", "shop_name", "is_smart",
]
# The label older workbooks hold where a value could not be read.
UNAVAILABLE = "无法获取"

_SPACED = r"(\d+(?:[ \x{A0}\x{202F}]\d{3})*)"
_GAP = r"[\s\x{A0}\x{202F}]*"
RATING_COUNT = _SPACED + _GAP + r"ocen(?:a|y)?"
REVIEW_COUNT = _SPACED + _GAP + r"recenz(?:ji|ja|je)"
OFFER_PRICE = r"^cena" + _GAP + _SPACED + r"(?:,(\d+))?"


# ------------------------------------------------------------------ normalisation


def purchase_count(text: Column) -> Column:
    """First number, digit groups split by space or NBSP joined; 0 when none."""
    return F.coalesce(N.grouped_long(text, N.SPACED_COUNT), F.lit(0).cast("long"))


def purchase_count_first_token(text: Column) -> Column:
    """Older rule: the first white-space token when it is all digits, else 0."""
    first = F.try_element_at(F.split(ustrip(text), r"(?U)\s+"), F.lit(1))
    return F.coalesce(F.when(first.rlike(r"^[0-9]+$"), first.try_cast("long")), F.lit(0).cast("long"))


def rating_counts(text: Column) -> tuple[Column, Column]:
    """Polish "N ocen i M recenzji" -> (N, M); an absent part is 0."""
    zero = F.lit(0).cast("long")
    return (
        F.coalesce(N.grouped_long(text, RATING_COUNT), zero),
        F.coalesce(N.grouped_long(text, REVIEW_COUNT), zero),
    )


def offer_price(label: Column) -> Column:
    """``cena 1 299,00 zł`` -> 1299.00: groups joined, comma as decimal point."""
    return N.price_value(label, OFFER_PRICE)


def shop_url(shop_name: Column) -> Column:
    return F.when(shop_name.isNotNull(), F.concat(F.lit("https://allegro.pl/uzytkownik/"), shop_name, F.lit("/sklep")))


def offer_id(url: Column) -> Column:
    """Text after the last '-' of an offer URL, query string included."""
    return U.after_last(url, "-")


# ------------------------------------------------------------------ listings


def listing_pages(captures: DataFrame) -> DataFrame:
    """Current Allegro listing pages with their cards (one row per URL)."""
    return latest_parsed(captures, U.is_allegro_listing(F.col("url")), lambda pages: extract(pages, ALLEGRO_LISTING))


def _cards(df: DataFrame) -> DataFrame:
    rows = df.select("*", F.posexplode("cards").alias("pos", "card")).drop("cards")
    return rows.select(
        *[c for c in rows.columns if c not in ("card", "pos")],
        F.col("pos").cast("int").alias("pos"),
        F.col("card.url").alias("url_card"),
        F.col("card.title").alias("title"),
        F.col("card.image_url").alias("image_url"),
        F.col("card.purchase_text").alias("purchase_text"),
    )


def _typed_cards(df: DataFrame) -> DataFrame:
    return df.withColumn("purchase_count", purchase_count(F.col("purchase_text"))).withColumn(
        "product_id", offer_id(F.col("url"))
    )


def allegro_search_requests(terms: DataFrame, captures: DataFrame, pages: int = 30, product_type: str | None = None) -> DataFrame:
    """Listing requests of the valid Allegro seeds, flagged when already captured."""
    seeds = S.ok_seeds(terms, "allegro")
    req = seeds.select("term_id", "keyword", S.pages_range(pages))
    req = req.withColumn("url", U.allegro_listing_url(F.col("keyword"), F.col("page_no"), product_type))
    flagged = S.flag_captured(req, captures, U.is_allegro_listing(F.col("url")))
    return flagged.select("term_id", "keyword", F.col("page_no").cast("int"), "url", "captured")


def allegro_listing_stage(terms: DataFrame, captures: DataFrame, pages: int = 30, product_type: str | None = None) -> DataFrame:
    """Listing cards of each distinct stripped keyword, in page and document order."""
    seeds = S.distinct_keywords(terms, "allegro")
    req = seeds.select("keyword", S.pages_range(pages))
    req = req.withColumn("page_url", U.allegro_listing_url(F.col("keyword"), F.col("page_no"), product_type))
    current = listing_pages(captures).select(F.col("url").alias("page_url"), "cards")
    cards = _cards(req.join(current, "page_url")).withColumnRenamed("url_card", "url")
    cards = _typed_cards(cards)
    return cards.select("keyword", F.col("page_no").cast("int").alias("page_no"), "pos", *CARD_COLUMNS)


def allegro_listing_cards(captures: DataFrame) -> DataFrame:
    """Cards of every current listing page captured, seeded or not."""
    return cards_of_pages(listing_pages(captures))


def cards_of_pages(pages: DataFrame) -> DataFrame:
    """The cards of parsed listing pages (url, cards), typed."""
    current = pages.select(F.col("url").alias("page_url"), "cards")
    cards = _typed_cards(_cards(current).withColumnRenamed("url_card", "url"))
    return cards.select(
        "page_url",
        U.query_param(F.col("page_url"), "string").alias("keyword"),
        U.query_param(F.col("page_url"), "p").try_cast("int").alias("page_no"),
        "pos",
        *CARD_COLUMNS,
    )


# ------------------------------------------------------------------ offers


def offer_captures(captures: DataFrame) -> DataFrame:
    """Every usable capture of an offer page, parsed and typed (one row per capture)."""
    return parse_offers(usable_pages(captures, U.is_allegro_offer(F.col("url"))))


def parse_offers(pages: DataFrame) -> DataFrame:
    return typed_offers(extract(pages, ALLEGRO_OFFER, keep=["url", "capture_id", "captured_at"]))


def typed_offers(raw: DataFrame) -> DataFrame:
    """Type the raw fields of parsed offer pages."""
    ratings, reviews = rating_counts(F.col("reviews_text"))
    return raw.select(
        "url",
        "capture_id",
        "captured_at",
        offer_price(F.col("price_label")).alias("price"),
        N.decimal_comma_double(F.col("rating_text")).alias("rating"),
        ratings.alias("rating_count"),
        reviews.alias("review_count"),
        F.col("shop_name"),
        shop_url(F.col("shop_name")).alias("shop_url"),
        F.col("is_smart"),
    )


def allegro_price_history(captures: DataFrame) -> DataFrame:
    """Price of each offer over all its usable captures, with the previous priced capture's price.

    One row per distinct capture of an offer page, in (captured_at,
    capture_id) order per url; the look-back works within day buckets and
    carries across them, so an offer captured very often is not sorted in
    one task.
    """
    rows = one_row_per(offer_captures(captures).select("url", "capture_id", "captured_at", "price"), ["capture_id"])
    with_prev = previous_non_null(
        rows, key="url", order=["captured_at", "capture_id"], value="price",
        bucket=F.date_trunc("day", F.col("captured_at")), out="prev_price",
    )
    change = F.when(
        F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("prev_price") != 0),
        (F.col("price") - F.col("prev_price")).cast("double") * 100.0 / F.col("prev_price").cast("double"),
    )
    return with_prev.select("url", "capture_id", "captured_at", "price", "prev_price", change.alias("change_pct"))


def allegro_offer_details(captures: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Price, rating, counts, shop and Smart flag of each current offer page."""
    return latest_parsed(captures, U.is_allegro_offer(F.col("url")), parse_offers, urls).select(*OFFER_COLUMNS)


def image_path(product_id: Column, image_url: Column) -> Column:
    return F.when(image_url.isNotNull(), F.concat(F.lit("Allegro_images/"), product_id, F.lit(".jpg")))


def enrich_cards(cards: DataFrame, offers: DataFrame) -> DataFrame:
    """Left join of cards with offer details: each card keeps one row, defaults when missing."""
    o = offers.select("url", "price", "rating", "rating_count", "review_count", "shop_name", "shop_url", "is_smart")
    j = cards.join(o, "url", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "keyword", "page_no", "pos", "url", "title", "image_url",
        image_path(F.col("product_id"), F.col("image_url")).alias("image_path"),
        "purchase_count", "product_id", "price", "rating",
        F.coalesce("rating_count", zero).alias("rating_count"),
        F.coalesce("review_count", zero).alias("review_count"),
        "shop_name", "shop_url",
        F.coalesce("is_smart", F.lit(False)).alias("is_smart"),
    )


def allegro_detail_stage(terms: DataFrame, captures: DataFrame, minimum: int = 5, pages: int = 30) -> DataFrame:
    """In-demand cards (>= ``minimum`` purchases) with their offer details and image path."""
    cards = allegro_listing_stage(terms, captures, pages).filter(F.col("purchase_count") >= minimum)
    offers = allegro_offer_details(captures, urls=cards.filter(F.col("url").isNotNull()))
    return enrich_cards(cards, offers)


def allegro_report(enriched: DataFrame, fetches: DataFrame) -> DataFrame:
    """The 12-column report with page_no, pos and image status, from enriched rows."""
    require_columns(enriched, DETAIL_STAGE_COLUMNS, "Allegro enriched stage")
    out = with_image_status(enriched, fetches)
    return out.select(*REPORT_COLUMNS, "page_no", "pos", "image_status")


def allegro_keyword_report(terms: DataFrame, captures: DataFrame, fetches: DataFrame, minimum: int = 5) -> DataFrame:
    return allegro_report(allegro_detail_stage(terms, captures, minimum), fetches)


# ------------------------------------------------------------------ demand summaries


def _offers_per_keyword(listing: DataFrame) -> DataFrame:
    cards = listing.filter(F.col("url").isNotNull())
    return cards.groupBy("keyword", "url").agg(
        F.count("*").alias("cards"),
        F.max("purchase_count").alias("purchase_count"),
        F.min_by("title", F.struct("page_no", "pos")).alias("title"),
    )


def allegro_keyword_demand(listing: DataFrame) -> DataFrame:
    """Cards, distinct offers, offers with >= 5 purchases and purchases per keyword."""
    per_offer = _offers_per_keyword(listing)
    return per_offer.groupBy("keyword").agg(
        F.sum("cards").alias("cards"),
        F.count("*").alias("offers"),
        F.count_if(F.col("purchase_count") >= 5).alias("offers_min5"),
        F.sum("purchase_count").alias("purchases"),
    )


def allegro_top_sellers(listing: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` offers of each keyword by purchases (ties by url).

    The ranking window runs over one row per offer of a keyword, which the
    request plan bounds (pages x cards per page).
    """
    from pyspark.sql import Window

    per_offer = _offers_per_keyword(listing)
    w = Window.partitionBy("keyword").orderBy(F.col("purchase_count").desc(), F.col("url").asc())
    ranked = per_offer.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("keyword", F.col("rank").cast("int"), "url", "title", "purchase_count")


def allegro_shop_leaderboard(captures: DataFrame) -> DataFrame:
    """Shops ranked by the purchases of their offers seen in listings."""
    offers = allegro_offer_details(captures).filter(F.col("shop_name").isNotNull())
    seen = allegro_listing_cards(captures).filter(F.col("url").isNotNull())
    purchases = seen.groupBy("url").agg(F.max("purchase_count").alias("purchases"))
    o = offers.join(purchases, "url", "left").withColumn("purchases", F.coalesce("purchases", F.lit(0).cast("long")))
    shops = o.groupBy("shop_name").agg(
        F.count("*").alias("offers"),
        F.sum("purchases").alias("purchases"),
        F.count_if(F.col("is_smart")).alias("smart_offers"),
        F.avg("rating").alias("avg_rating"),
    )
    return competition_rank(shops, "purchases").select("shop_name", "offers", "purchases", "smart_offers", "avg_rating", "rank")


# ------------------------------------------------------------------ legacy workbooks


def _cell(i: int) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(i))


def workbook_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of workbook files (no lock files, no header), repeats counted once."""
    name = F.substring_index(F.col("sheet_path"), "/", -1)
    sheets = sheet_rows.filter(F.col("sheet_path").endswith(".xlsx") & ~name.startswith("~$"))
    return sheets.filter(F.col("row_no") > 1).dropDuplicates(["sheet_path", "row_no"])


def _whole_number(cell: Column, to: str) -> Column:
    ok = cell.rlike(r"^\s*[0-9]+(?:[.,][0-9]+)?\s*$")
    return F.when(ok, F.translate(F.trim(cell), ",", ".").try_cast(to))


def allegro_legacy_report(sheet_rows: DataFrame) -> DataFrame:
    """Older enriched workbooks cleaned into the 11-column report (>= 1 purchase)."""
    rows = workbook_rows(sheet_rows).filter(F.size("cells") >= 8)
    cells = {name: _cell(i + 1) for i, name in enumerate(LEGACY_CELLS)}
    shop = F.when(cells["shop_name"] != UNAVAILABLE, cells["shop_name"])
    ratings, reviews = rating_counts(cells["rating_comments"])
    typed = rows.select(
        "sheet_path",
        "row_no",
        cells["image_path"].alias("image_path"),
        cells["url"].alias("url"),
        cells["title"].alias("title"),
        purchase_count_first_token(cells["purchase_text"]).alias("purchase_count"),
        _whole_number(cells["price"], "decimal(12,2)").alias("price"),
        _whole_number(cells["rating"], "double").alias("rating"),
        ratings.alias("rating_count"),
        reviews.alias("review_count"),
        shop.alias("shop_name"),
        F.coalesce(F.lower(cells["is_smart"]) == "true", F.lit(False)).alias("is_smart"),
        shop_url(shop).alias("shop_url"),
    )
    return typed.filter(F.col("purchase_count") >= 1)


def legacy_sheet_audit(sheet_rows: DataFrame) -> DataFrame:
    """Shape of each legacy workbook: lock file, header, data, narrow, blank and repeated rows."""
    header = F.array(*[F.lit(c) for c in LEGACY_CELLS])
    per_row = sheet_rows.groupBy("sheet_path", "row_no").agg(
        F.count("*").alias("copies"),
        F.first("cells").alias("cells"),
    )
    blank = F.forall(F.col("cells"), lambda c: c.isNull() | (c == ""))
    name = F.substring_index(F.col("sheet_path"), "/", -1)
    audit = per_row.groupBy("sheet_path").agg(
        F.max(F.when(F.col("row_no") == 1, F.col("cells") == header)).alias("header_ok"),
        F.count_if(F.col("row_no") > 1).alias("data_rows"),
        F.count_if((F.col("row_no") > 1) & (F.size("cells") < 8)).alias("narrow_rows"),
        F.count_if(blank).alias("blank_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_rows"),
    )
    return audit.select(
        "sheet_path",
        name.startswith("~$").alias("lock_file"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "data_rows",
        "narrow_rows",
        "blank_rows",
        "repeated_rows",
    )


def sheet_quarantine(audit: DataFrame) -> DataFrame:
    return audit.filter(F.col("lock_file") | ~F.col("header_ok"))
