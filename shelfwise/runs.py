"""Persisted runs: compute a job and write its stage in the layout the next stage reads.

Every writer uses :func:`shelfwise.sources.stages.write_stage`: output is
partitioned by the stage's keys and written with dynamic partition
overwrite, so each written partition is replaced as a whole when the job
commits, other partitions are left alone, and a failed job leaves the
previous output untouched (files are staged and moved only at commit).
Seeds that produced no rows still replace their partition with an empty
one.  Enrichment stages read the stored stage with each row's file of
origin and write a sibling ``updated_<name>`` stage with the same
partitions.

Functions take the session, the folder holding the input tables and the
output folders, and return nothing; read results back with
:func:`shelfwise.sources.stages.read_stage`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import pages as P
from shelfwise.plans import allegro, amazon, emag, seeds, temu
from shelfwise.sources import tables as T
from shelfwise.sources.stages import SOURCE_FILE, read_stage, require_columns, write_stage

AMAZON_KEYS = ["country", "keyword"]
KEYWORD_KEY = ["keyword"]


def updated_path(stage_path: str) -> str:
    """``.../name`` -> ``.../updated_name``: where an enrichment of a stage is written."""
    head, name = posixpath.split(stage_path.rstrip("/"))
    return posixpath.join(head, f"updated_{name}")


def source_name(source_file: F.Column) -> F.Column:
    """The partition folder a stored row came from (``keyword=...``), naming its source."""
    return F.regexp_extract(source_file, r"([^/]+)/[^/]+$", 1)


def _stored(spark: SparkSession, path: str, keys: list[str], columns: list[str], what: str) -> tuple[DataFrame, DataFrame]:
    """(rows, every partition) of a stored stage; a partition emptied since still has to replace its results."""
    rows = require_columns(read_stage(spark, path, text_keys=keys), columns, what)
    return rows, read_stage(spark, path, text_keys=keys, keep_markers=True)


def _sources(stored: DataFrame) -> DataFrame:
    return stored.select(source_name(F.col(SOURCE_FILE)).alias("source"))


# ------------------------------------------------------------------ captures and seeds


def run_capture_validation(spark: SparkSession, root: str, quarantine_path: str, clean_path: str) -> None:
    P.write_validated(P.validate_captures(T.read_captures(spark, root)), quarantine_path, clean_path)


def run_current_pages(spark: SparkSession, root: str, path: str, buckets: int | None = None, table: str | None = None) -> None:
    P.write_current_pages(P.current_pages(T.read_captures(spark, root)), path, buckets, table)


def run_seed_validation(spark: SparkSession, root: str, quarantine_path: str) -> None:
    rejected = seeds.seed_quarantine(seeds.validate_seeds(T.read_search_terms(spark, root)))
    rejected.write.mode("overwrite").parquet(quarantine_path)


# ------------------------------------------------------------------ Amazon


def run_amazon_search_stage(spark: SparkSession, root: str, out: str, pages: int = 7) -> None:
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    hits = amazon.amazon_search_stage(terms, captures, pages)
    wanted = seeds.amazon_seeds(terms).select(*AMAZON_KEYS)
    write_stage(hits, out, AMAZON_KEYS, partitions=wanted, sort_by=["page_no", "pos"])


def run_amazon_detail_stage(spark: SparkSession, root: str, hits_path: str, out: str | None = None) -> str:
    """Enrich a stored hits stage; each input partition gets its ``updated_`` partition."""
    hits, stored = _stored(spark, hits_path, AMAZON_KEYS, amazon.HIT_COLUMNS, "Amazon hits stage")
    captures = T.read_captures(spark, root)
    enriched = amazon.enrich_hits(hits, amazon.amazon_product_details(captures, urls=hits))
    out = out or updated_path(hits_path)
    write_stage(enriched, out, AMAZON_KEYS, partitions=stored, sort_by=["page_no", "pos"])
    return out


def run_amazon_report_stage(spark: SparkSession, root: str, enriched_path: str, out: str) -> None:
    enriched, stored = _stored(spark, enriched_path, AMAZON_KEYS, amazon.HIT_COLUMNS + amazon.STAGE_DETAIL_COLUMNS, "Amazon enriched stage")
    report = amazon.amazon_report(enriched.drop(SOURCE_FILE), T.read_image_fetches(spark, root))
    write_stage(report, out, AMAZON_KEYS, partitions=stored, sort_by=["page_no", "pos"])


def run_amazon_keyword_report(spark: SparkSession, root: str, out: str, pages: int = 7) -> None:
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    report = amazon.amazon_keyword_report(terms, captures, T.read_image_fetches(spark, root), pages)
    wanted = seeds.amazon_seeds(terms).select(*AMAZON_KEYS)
    write_stage(report, out, AMAZON_KEYS, partitions=wanted, sort_by=["page_no", "pos"])


def run_amazon_product_details(spark: SparkSession, root: str, out: str) -> None:
    write_stage(amazon.amazon_product_details(T.read_captures(spark, root)), out, ["site"], sort_by=["url"])


def run_amazon_bestsellers(spark: SparkSession, root: str, out: str, details: bool = False) -> None:
    """Best-seller ASINs (or ASINs with details), one output per category."""
    categories, captures = T.read_categories(spark, root), T.read_captures(spark, root)
    rows = (amazon.amazon_bestseller_details if details else amazon.amazon_bestseller_asins)(categories, captures)
    write_stage(rows, out, ["category_id"], partitions=categories.select("category_id"), sort_by=["page_no", "pos"])


# ------------------------------------------------------------------ Allegro


def run_allegro_listing_stage(spark: SparkSession, root: str, out: str, pages: int = 30, product_type: str | None = None) -> None:
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    cards = allegro.allegro_listing_stage(terms, captures, pages, product_type)
    wanted = seeds.distinct_keywords(terms, "allegro").select(*KEYWORD_KEY)
    write_stage(cards, out, KEYWORD_KEY, partitions=wanted, sort_by=["page_no", "pos"])


def run_allegro_detail_stage(spark: SparkSession, root: str, listing_path: str, out: str | None = None, minimum: int = 5) -> str:
    """Keep stored cards with at least ``minimum`` purchases and add offer details, per keyword."""
    cards, stored = _stored(spark, listing_path, KEYWORD_KEY, allegro.LISTING_COLUMNS, "Allegro listing stage")
    wanted = cards.filter(F.col("purchase_count") >= minimum).drop(SOURCE_FILE)
    offers = allegro.allegro_offer_details(T.read_captures(spark, root), urls=wanted.filter(F.col("url").isNotNull()))
    out = out or updated_path(listing_path)
    write_stage(allegro.enrich_cards(wanted, offers), out, KEYWORD_KEY, partitions=stored, sort_by=["page_no", "pos"])
    return out


def run_allegro_report_stage(spark: SparkSession, root: str, enriched_path: str, out: str) -> None:
    """One report per stored source file, columns checked by name."""
    enriched, stored = _stored(spark, enriched_path, KEYWORD_KEY, allegro.DETAIL_STAGE_COLUMNS, "Allegro enriched stage")
    report = allegro.allegro_report(enriched, T.read_image_fetches(spark, root))
    with_source = report.join(
        enriched.select("keyword", "page_no", "pos", source_name(F.col(SOURCE_FILE)).alias("source")).distinct(),
        ["keyword", "page_no", "pos"],
    )
    write_stage(with_source, out, ["source"], partitions=_sources(stored), sort_by=["page_no", "pos"])


def run_allegro_keyword_report(spark: SparkSession, root: str, out: str, minimum: int = 5) -> None:
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    report = allegro.allegro_keyword_report(terms, captures, T.read_image_fetches(spark, root), minimum)
    wanted = seeds.distinct_keywords(terms, "allegro").select(*KEYWORD_KEY)
    write_stage(report, out, KEYWORD_KEY, partitions=wanted, sort_by=["page_no", "pos"])


def run_allegro_legacy_report(spark: SparkSession, root: str, out: str, quarantine_path: str | None = None) -> None:
    """Clean older workbooks: one output per workbook; lock files and sheets without a header quarantined."""
    rows = T.read_sheet_rows(spark, root)
    report = allegro.allegro_legacy_report(rows).withColumn("workbook", F.col("sheet_path"))
    write_stage(report.drop("sheet_path", "row_no"), out, ["workbook"])
    if quarantine_path:
        allegro.sheet_quarantine(allegro.legacy_sheet_audit(rows)).write.mode("overwrite").parquet(quarantine_path)


def run_legacy_sheet_audit(spark: SparkSession, root: str, audit_path: str, quarantine_path: str) -> None:
    """Write the shape audit of every older workbook, and quarantine lock files and sheets without a header."""
    audit = allegro.legacy_sheet_audit(T.read_sheet_rows(spark, root))
    audit.write.mode("overwrite").parquet(audit_path)
    stored = spark.read.parquet(audit_path)
    allegro.sheet_quarantine(stored).write.mode("overwrite").parquet(quarantine_path)


# ------------------------------------------------------------------ eMAG and Temu


def run_emag_listing_stage(spark: SparkSession, root: str, out: str, pages: int = 1) -> None:
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    wanted = seeds.distinct_keywords(terms, "emag").select(*KEYWORD_KEY)
    write_stage(emag.emag_listing_stage(terms, captures, pages), out, KEYWORD_KEY, partitions=wanted, sort_by=["ordinal"])


def run_emag_detail_stage(spark: SparkSession, root: str, listing_path: str, out: str | None = None) -> str:
    """Add product page fields to every stored card (left join), per keyword."""
    cards, stored = _stored(spark, listing_path, KEYWORD_KEY, emag.LISTING_COLUMNS, "eMAG listing stage")
    cards = cards.drop(SOURCE_FILE)
    products = emag.emag_product_details(T.read_captures(spark, root), urls=cards.filter(F.col("url").isNotNull()))
    out = out or updated_path(listing_path)
    enriched = emag.enrich_cards(cards, products).drop("has_page")
    write_stage(enriched, out, KEYWORD_KEY, partitions=stored, sort_by=["ordinal"])
    return out


def run_emag_report_stage(spark: SparkSession, enriched_path: str, out: str) -> None:
    """One report per stored source file, columns selected by name."""
    enriched, stored = _stored(spark, enriched_path, KEYWORD_KEY, emag.DETAIL_STAGE_COLUMNS, "eMAG enriched stage")
    sources = enriched.select("keyword", "page_no", "pos", source_name(F.col(SOURCE_FILE)).alias("source")).distinct()
    report = emag.emag_report(enriched).join(sources, ["keyword", "page_no", "pos"])
    write_stage(report, out, ["source"], partitions=_sources(stored), sort_by=["page_no", "pos"])


def run_emag_keyword_report(spark: SparkSession, root: str, enriched_out: str, report_out: str, pages: int = 1) -> None:
    """Write the enriched stage, then the report read from it, both per keyword."""
    terms, captures = T.read_search_terms(spark, root), T.read_captures(spark, root)
    wanted = seeds.distinct_keywords(terms, "emag").select(*KEYWORD_KEY)
    enriched = emag.emag_detail_stage(terms, captures, pages).drop("has_page")
    write_stage(enriched, enriched_out, KEYWORD_KEY, partitions=wanted, sort_by=["ordinal"])
    stored = read_stage(spark, enriched_out, text_keys=KEYWORD_KEY).drop(SOURCE_FILE)
    write_stage(emag.emag_report(stored), report_out, KEYWORD_KEY, partitions=wanted, sort_by=["page_no", "pos"])


def run_temu_report(spark: SparkSession, root: str, out: str) -> None:
    temu.temu_bestseller_report(T.read_captures(spark, root)).select(*temu.REPORT_COLUMNS).write.mode("overwrite").parquet(out)
