"""Table-level jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs with their declared schemas and returns the job's result as a lazy
DataFrame; writers for the persisted stages live next to the plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import pages
from shelfwise.functions.labels import to_labels
from shelfwise.plans import allegro, amazon, analytics, custom, emag, extraction, incremental, links, matching, models, quality, seeds, temu, versions
from shelfwise.session import ensure_checkpoint_dir, scratch_path
from shelfwise.streaming import captures as SC
from shelfwise.streaming import products as SP
from shelfwise.sources import tables as T


def _terms_captures(spark: SparkSession, root: str):
    return T.read_search_terms(spark, root), T.read_captures(spark, root)


# ------------------------------------------------------------------ Amazon


def amazon_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search page URLs (site x pages 1-7) of every valid Amazon seed, flagged when already captured."""
    return amazon.amazon_search_requests(*_terms_captures(spark, root))


def amazon_search_stage(spark: SparkSession, root: str) -> DataFrame:
    """Ordered search hits (page, position, ASIN, product link) of every valid Amazon keyword and country."""
    return amazon.amazon_search_stage(*_terms_captures(spark, root))


def amazon_search_hits_all(spark: SparkSession, root: str) -> DataFrame:
    """Ordered hits of every current Amazon search page captured, whether or not a seed asked for it."""
    hits = amazon.amazon_search_hits_all(T.read_captures(spark, root))
    return hits.select("site", "keyword", "page_no", "pos", "product_id", "url")


def amazon_keyword_trend(spark: SparkSession, root: str) -> DataFrame:
    """How the ten top-ranked products of each followed keyword change from one capture day to the next."""
    return amazon.keyword_trend(T.read_watch_captures(spark, root))


def amazon_product_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history of every Amazon listing as dated versions."""
    return versions.versions(versions.listing_states(T.read_captures(spark, root)))


def amazon_keyword_market(spark: SparkSession, root: str) -> DataFrame:
    """Price level, competition and demand per searched keyword and country, to choose what to sell."""
    return amazon.keyword_market(amazon_detail_stage(spark, root))


def sponsored_slots(spark: SparkSession, root: str) -> DataFrame:
    """Per current Amazon search page: advert slots, organic hits and products shown more than once."""
    return amazon.sponsored_slots(T.read_captures(spark, root))


def amazon_product_details(spark: SparkSession, root: str) -> DataFrame:
    """One typed detail row per current Amazon product page; delisted pages are left out."""
    return amazon.amazon_product_details(T.read_captures(spark, root))


def amazon_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """Brand, sales rank, listing date, variants, fulfilment and monthly purchases per current product page."""
    return amazon.amazon_detail_fields(T.read_captures(spark, root))


def amazon_detail_stage(spark: SparkSession, root: str) -> DataFrame:
    """Search hits joined to their product page details; hits without a live page are dropped."""
    return amazon.amazon_detail_stage(*_terms_captures(spark, root))


def amazon_report_stage(spark: SparkSession, root: str) -> DataFrame:
    """The 16-column Amazon report with each row's local image path and image status."""
    enriched = amazon.amazon_detail_stage(*_terms_captures(spark, root))
    return amazon.amazon_report(enriched, T.read_image_fetches(spark, root))


def amazon_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Amazon seeds to the final 16-column report in one plan."""
    terms, captures = _terms_captures(spark, root)
    return amazon.amazon_keyword_report(terms, captures, T.read_image_fetches(spark, root))


def amazon_keyword_report_v1(spark: SparkSession, root: str) -> DataFrame:
    """The older per-country Amazon flow: fixed page counts per site, 14 columns, fields as page text."""
    terms, captures = _terms_captures(spark, root)
    return amazon.amazon_keyword_report_v1(terms, captures, T.read_image_fetches(spark, root))


def amazon_bestseller_asins(spark: SparkSession, root: str) -> DataFrame:
    """First 50 ASINs of pages 1 and 2 of each best-seller category, with product links."""
    return amazon.amazon_bestseller_asins(T.read_categories(spark, root), T.read_captures(spark, root))


def amazon_bestseller_first_page(spark: SparkSession, root: str) -> DataFrame:
    """First 50 ASINs of each best-seller category URL as stored."""
    return amazon.amazon_bestseller_first_page(T.read_categories(spark, root), T.read_captures(spark, root))


def amazon_bestseller_details(spark: SparkSession, root: str) -> DataFrame:
    """Best-seller ASINs with the details of their current product pages."""
    return amazon.amazon_bestseller_details(T.read_categories(spark, root), T.read_captures(spark, root))


def product_snapshot_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the captured product pages into the keyed snapshot at ``target`` and read it back.

    Without ``target`` a new snapshot folder is made under the checkpoint folder.
    """
    target = target or scratch_path(spark, "product_snapshot")
    incremental.merge_product_snapshot(spark, target, T.read_captures(spark, root))
    return incremental.read_product_snapshot(spark, target)


def amazon_detail_resume(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Complete the enriched hit table at ``target`` (new when not given) and read it back."""
    target = target or scratch_path(spark, "amazon_enriched")
    incremental.resume_detail_stage(spark, *_terms_captures(spark, root), target)
    return incremental.read_enriched(spark, target)


def delisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Products listed in search whose current product page is delisted."""
    return amazon.delisted_products(T.read_captures(spark, root))


# ------------------------------------------------------------------ captures and seeds


def custom_selector_extraction(spark: SparkSession, root: str, spec: dict = custom.PAGE_LINKS) -> DataFrame:
    """Records from current pages by a user-given container and field selector specification."""
    return custom.custom_selector_extraction(T.read_captures(spark, root), spec)


def amazon_page_text_details(spark: SparkSession, root: str) -> DataFrame:
    """Amazon product pages with price, reviews, rating, rank and listing date as the page prints them."""
    return amazon.amazon_page_text_details(T.read_captures(spark, root))


def page_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Which current page links to which address, how often, and whether that address is captured too."""
    return links.page_link_graph(T.read_captures(spark, root))


def marketplace_extraction_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All current pages parsed in one pass, every record table written under ``target``; one row a page tells how that went.

    Without ``target`` the tables go to a new folder under the checkpoint folder.
    """
    tables = T.read_categories(spark, root), T.read_captures(spark, root)
    return extraction.run(*tables, target or scratch_path(spark, "extraction"))


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page every extraction reads: per URL, the latest usable capture with its HTML."""
    return pages.current_pages(T.read_captures(spark, root))


def capture_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every capture classified as usable or not, with the first reason it is not."""
    return pages.validate_captures(T.read_captures(spark, root))


def seed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every seed keyword with its cleaned form and whether it is kept or why it is rejected."""
    return seeds.validate_seeds(T.read_search_terms(spark, root))


def allegro_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Listing page URLs of every valid Allegro keyword, flagged when already captured."""
    return allegro.allegro_search_requests(*_terms_captures(spark, root))


def emag_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search page URLs of every valid eMAG keyword, flagged when already captured."""
    return emag.emag_search_requests(*_terms_captures(spark, root))


def capture_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Captures, usable captures, URLs and late arrivals per host and day."""
    return quality.capture_volume_daily(T.read_captures(spark, root))


def missing_captures(spark: SparkSession, root: str) -> DataFrame:
    """Product pages that listings point to but that have no usable capture: a re-fetch queue."""
    return quality.missing_captures(*_terms_captures(spark, root))


def stale_captures(spark: SparkSession, root: str) -> DataFrame:
    """Product pages whose latest usable capture is older than a cutoff: a re-capture queue."""
    return quality.stale_captures(T.read_captures(spark, root))


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct image files the reports need, with each platform's target path."""
    return quality.image_manifest(*_terms_captures(spark, root))


def image_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every image URL in captured pages checked against the fetched images: state and format."""
    return quality.image_audit(T.read_captures(spark, root), T.read_image_fetches(spark, root))


# ------------------------------------------------------------------ Allegro


def allegro_listing_stage(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards of every valid Allegro keyword with purchase counts and offer ids."""
    return allegro.allegro_listing_stage(*_terms_captures(spark, root))


def allegro_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of every current Allegro listing page captured, seeded or not."""
    return allegro.allegro_listing_cards(T.read_captures(spark, root))


def allegro_offer_details(spark: SparkSession, root: str) -> DataFrame:
    """Price, rating, rating and review counts, shop and Smart flag of each current offer page."""
    return allegro.allegro_offer_details(T.read_captures(spark, root))


def allegro_detail_stage(spark: SparkSession, root: str) -> DataFrame:
    """Cards with at least five purchases, with their offer details and image path."""
    return allegro.allegro_detail_stage(*_terms_captures(spark, root))


def allegro_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Allegro keywords to the 12-column report of in-demand offers with image status."""
    terms, captures = _terms_captures(spark, root)
    return allegro.allegro_keyword_report(terms, captures, T.read_image_fetches(spark, root))


def allegro_report_stage(spark: SparkSession, root: str) -> DataFrame:
    """The 12-column Allegro report with image status, from enriched cards."""
    terms, captures = _terms_captures(spark, root)
    return allegro.allegro_report(allegro.allegro_detail_stage(terms, captures), T.read_image_fetches(spark, root))


def allegro_legacy_report(spark: SparkSession, root: str) -> DataFrame:
    """Older enriched Allegro workbooks cleaned into the 11-column report (one purchase or more)."""
    return allegro.allegro_legacy_report(T.read_sheet_rows(spark, root))


def legacy_sheet_audit(spark: SparkSession, root: str) -> DataFrame:
    """Shape checks of each older workbook: header, narrow rows, repeated rows, lock files."""
    return allegro.legacy_sheet_audit(T.read_sheet_rows(spark, root))


def report_missing_labels(spark: SparkSession, root: str) -> DataFrame:
    """The Allegro enriched stage as people read it: missing values and flags as labels."""
    return to_labels(allegro.allegro_detail_stage(*_terms_captures(spark, root)), "allegro")


def allegro_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price of each Allegro offer over all its usable captures, with the change from the previous one."""
    return allegro.allegro_price_history(T.read_captures(spark, root))


def allegro_keyword_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per Allegro keyword: cards, distinct offers, offers in demand and purchases."""
    return allegro.allegro_keyword_demand(allegro.allegro_listing_stage(*_terms_captures(spark, root)))


def allegro_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten offers with the most purchases for each Allegro keyword."""
    return allegro.allegro_top_sellers(allegro.allegro_listing_stage(*_terms_captures(spark, root)))


def allegro_shop_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Allegro shops ranked by the purchases of their offers seen in listings."""
    return allegro.allegro_shop_leaderboard(T.read_captures(spark, root))


# ------------------------------------------------------------------ eMAG


def emag_listing_stage(spark: SparkSession, root: str) -> DataFrame:
    """Numbered listing cards of every valid eMAG keyword with price text."""
    return emag.emag_listing_stage(*_terms_captures(spark, root))


def emag_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of every current eMAG search page captured."""
    return emag.emag_listing_cards(T.read_captures(spark, root))


def emag_price_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Listing prices of eMAG products as numbers, per capture."""
    return emag.emag_prices(T.read_captures(spark, root))


def emag_product_details(spark: SparkSession, root: str) -> DataFrame:
    """Rating, recommendation rate, verified reviews and stock flag of each current eMAG product page."""
    return emag.emag_product_details(T.read_captures(spark, root))


def emag_detail_stage(spark: SparkSession, root: str) -> DataFrame:
    """Every eMAG card with its product page fields (a card without a page keeps its row)."""
    return emag.emag_detail_stage(*_terms_captures(spark, root)).drop("has_page")


def emag_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """eMAG keywords to the 8-column report of cards with details and image paths."""
    return emag.emag_keyword_report(*_terms_captures(spark, root))


def emag_report_stage(spark: SparkSession, root: str) -> DataFrame:
    """The 8-column eMAG report from enriched cards."""
    return emag.emag_report(emag.emag_detail_stage(*_terms_captures(spark, root)))


def emag_stock_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Stock availability of listed eMAG products per keyword."""
    return emag.emag_stock_by_keyword(emag.emag_detail_stage(*_terms_captures(spark, root)))


# ------------------------------------------------------------------ Temu


def temu_bestseller_report(spark: SparkSession, root: str) -> DataFrame:
    """The current Temu best-seller cards as the 5-column report with image paths."""
    return temu.temu_bestseller_report(T.read_captures(spark, root))


def temu_sold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Temu sold counts read as numbers over all captures: each product's latest and highest."""
    return temu.temu_sold_counts(T.read_captures(spark, root))


# ------------------------------------------------------------------ Amazon summaries


def amazon_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price of each Amazon product over all its usable captures, with the change from the previous one."""
    return analytics.price_history(T.read_captures(spark, root))


def amazon_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """First, last and best sales rank of each Amazon product over its captures."""
    return analytics.rank_summary(T.read_captures(spark, root))


def cross_site_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """A product's current price on each euro Amazon site that lists it."""
    return analytics.cross_site_price_comparison(amazon.amazon_product_details(T.read_captures(spark, root)))


def fulfilment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of Amazon-fulfilled products per site and category."""
    return analytics.fulfilment_mix(amazon.amazon_product_details(T.read_captures(spark, root)))


def rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rating, review and price profile of Amazon products per site and category."""
    return analytics.rating_by_category(amazon.amazon_product_details(T.read_captures(spark, root)))


def listing_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Amazon products by first-listed year, per site."""
    return analytics.listing_age_profile(amazon.amazon_product_details(T.read_captures(spark, root)))


def brand_share_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brand among the enriched hits of each Amazon keyword and country."""
    return analytics.brand_share_by_keyword(amazon.amazon_detail_stage(*_terms_captures(spark, root)))


def product_keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each product found by Amazon search: how many keywords find it and its best position."""
    return analytics.product_keyword_coverage(amazon.amazon_search_stage(*_terms_captures(spark, root)))


def keyword_page_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per Amazon seed: search pages captured, pages with hits and the deepest such page."""
    return analytics.keyword_page_depth(*_terms_captures(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products per Amazon keyword and country, estimated from mergeable sketches."""
    return analytics.approx_distinct_products(amazon.amazon_search_stage(*_terms_captures(spark, root)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per Amazon site and category."""
    return analytics.approx_price_quantiles(amazon.amazon_product_details(T.read_captures(spark, root)))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding the largest shares of all Amazon search hits."""
    return analytics.approx_top_products(amazon.amazon_search_hits_all(T.read_captures(spark, root)))


# ------------------------------------------------------------------ matching


def listing_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (platform, url, title) of Amazon product pages and Allegro, eMAG and Temu listings."""
    captures = T.read_captures(spark, root)
    return matching.title_items(
        {
            "amazon": amazon.amazon_product_details(captures),
            "allegro": allegro.allegro_listing_cards(captures),
            "emag": emag.emag_listing_cards(captures),
            "temu": temu.temu_bestseller_report(captures),
        }
    )


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of listings on different marketplaces whose titles are nearly the same."""
    return matching.near_duplicate_titles(listing_titles(spark, root), threshold)


def product_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Amazon product pages grouped into clusters of the same item across sites."""
    return matching.product_identity_clusters(amazon.amazon_product_details(T.read_captures(spark, root)))


# ------------------------------------------------------------------ learned estimates


def monthly_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated monthly purchases of the product pages that show none."""
    ensure_checkpoint_dir(spark)
    return models.estimate_monthly_purchases(amazon.amazon_product_details(T.read_captures(spark, root)).checkpoint())


def category_from_title(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of the product pages whose rank line names none."""
    ensure_checkpoint_dir(spark)
    return models.predict_categories(amazon.amazon_product_details(T.read_captures(spark, root)).checkpoint())


# ------------------------------------------------------------------ streaming
#
# Each job streams the capture files at the table's path, processes all that
# is available and returns the table it keeps.  ``target`` names the output
# folder (its stream checkpoint lives inside it); a new folder under the
# checkpoint folder is used when it is not given.


def capture_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the capture files into a de-duplicated capture table partitioned by host and day."""
    target = target or scratch_path(spark, "captures")
    SC.ingest_captures(spark, T.table_path(root, "page_captures"), target)
    return SC.read_ingested(spark, target)


def streaming_current_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the capture files and keep the current page per URL up to date."""
    target = target or scratch_path(spark, "current_pages")
    SC.maintain_current_pages(spark, T.table_path(root, "page_captures"), target)
    return SC.read_current_pages(spark, target)


def capture_counts_hourly(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the capture files and keep distinct capture counts per host and capture hour."""
    target = target or scratch_path(spark, "capture_counts_hourly")
    SC.maintain_hourly_counts(spark, T.table_path(root, "page_captures"), target)
    return SC.read_hourly_counts(spark, target)


def streaming_product_details(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the capture files and keep the current details of every Amazon product page."""
    target = target or scratch_path(spark, "product_details")
    SP.maintain_product_details(spark, T.table_path(root, "page_captures"), target)
    return SP.read_product_details(spark, target).select(*SP.STREAM_DETAIL_COLUMNS)


def price_change_alerts(spark: SparkSession, root: str, target: str | None = None, threshold_pct: float = 20.0) -> DataFrame:
    """Stream the capture files and keep alerts of Amazon price moves of at least 20 percent."""
    target = target or scratch_path(spark, "price_alerts")
    SP.maintain_price_alerts(spark, T.table_path(root, "page_captures"), target, threshold_pct)
    return SP.read_price_alerts(spark, target)


def allegro_price_alerts(spark: SparkSession, root: str, target: str | None = None, threshold_pct: float = 20.0) -> DataFrame:
    """Stream the capture files and keep alerts of Allegro offer price moves of at least 20 percent."""
    target = target or scratch_path(spark, "allegro_price_alerts")
    SP.maintain_price_alerts(spark, T.table_path(root, "page_captures"), target, threshold_pct, priced_rows=SP.allegro_priced)
    return SP.read_price_alerts(spark, target)
