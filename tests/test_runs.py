"""Persisted runs: stages round-trip, enrichment reads stored stages, partitions are replaced whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from shelfwise import jobs, runs
from shelfwise.sources.stages import SOURCE_FILE, read_stage


def _stored(spark, path, columns):
    return spark_rows(read_stage(spark, path).select(*columns))


def test_amazon_stages_round_trip(spark, sf001, scratch):
    hits_path = f"{scratch}/amazon_hits"
    runs.run_amazon_search_stage(spark, sf001, hits_path)
    want_hits = jobs.amazon_search_stage(spark, sf001)
    assert _stored(spark, hits_path, want_hits.columns) == spark_rows(want_hits)
    stored = read_stage(spark, hits_path)
    assert stored.filter(F.col(SOURCE_FILE).isNull()).count() == 0

    enriched_path = runs.run_amazon_detail_stage(spark, sf001, hits_path)
    assert os.path.basename(enriched_path) == "updated_amazon_hits"
    want = jobs.amazon_detail_stage(spark, sf001)
    got = _stored(spark, enriched_path, want.columns)
    assert got == spark_rows(want), diff(got, spark_rows(want))

    report_path = f"{scratch}/amazon_report"
    runs.run_amazon_report_stage(spark, sf001, enriched_path, report_path)
    want_report = jobs.amazon_report_stage(spark, sf001)
    assert _stored(spark, report_path, want_report.columns) == spark_rows(want_report)


def test_seed_without_hits_replaces_its_partition(spark, sf001, scratch):
    path = f"{scratch}/hits"
    runs.run_amazon_search_stage(spark, sf001, path)
    runs.run_amazon_search_stage(spark, sf001, path)
    raw = read_stage(spark, path, keep_markers=True)
    seeds = jobs.seed_validation(spark, sf001).filter((F.col("status") == "ok") & (F.col("platform") == "amazon"))
    assert raw.select("country", "keyword").distinct().count() == seeds.select("country", "clean_keyword").distinct().count()
    assert read_stage(spark, path).count() == jobs.amazon_search_stage(spark, sf001).count()


def test_allegro_stages_round_trip(spark, sf001, scratch):
    listing = f"{scratch}/allegro_listing"
    runs.run_allegro_listing_stage(spark, sf001, listing)
    want_listing = jobs.allegro_listing_stage(spark, sf001)
    assert _stored(spark, listing, want_listing.columns) == spark_rows(want_listing)
    enriched = runs.run_allegro_detail_stage(spark, sf001, listing)
    want = jobs.allegro_detail_stage(spark, sf001)
    assert _stored(spark, enriched, want.columns) == spark_rows(want)
    report = f"{scratch}/allegro_report"
    runs.run_allegro_report_stage(spark, sf001, enriched, report)
    want_report = jobs.allegro_report_stage(spark, sf001)
    got = read_stage(spark, report)
    assert spark_rows(got.select(*want_report.columns)) == spark_rows(want_report)
    assert got.filter(~F.col("source").startswith("keyword=")).count() == 0


def test_emag_stages_round_trip(spark, sf001, scratch):
    listing = f"{scratch}/emag_listing"
    runs.run_emag_listing_stage(spark, sf001, listing)
    enriched = runs.run_emag_detail_stage(spark, sf001, listing)
    want = jobs.emag_detail_stage(spark, sf001)
    assert _stored(spark, enriched, want.columns) == spark_rows(want)
    report = f"{scratch}/emag_report"
    runs.run_emag_report_stage(spark, enriched, report)
    want_report = jobs.emag_report_stage(spark, sf001)
    assert _stored(spark, report, want_report.columns) == spark_rows(want_report)
    runs.run_emag_keyword_report(spark, sf001, f"{scratch}/emag_enriched", f"{scratch}/emag_kw_report")
    assert _stored(spark, f"{scratch}/emag_kw_report", want_report.columns) == spark_rows(want_report)


def test_other_outputs(spark, sf001, scratch):
    runs.run_amazon_product_details(spark, sf001, f"{scratch}/details")
    want = jobs.amazon_product_details(spark, sf001)
    assert _stored(spark, f"{scratch}/details", want.columns) == spark_rows(want)
    runs.run_amazon_bestsellers(spark, sf001, f"{scratch}/bestsellers")
    want = jobs.amazon_bestseller_asins(spark, sf001)
    assert _stored(spark, f"{scratch}/bestsellers", want.columns) == spark_rows(want)
    runs.run_allegro_legacy_report(spark, sf001, f"{scratch}/legacy", f"{scratch}/legacy_quarantine")
    want = jobs.allegro_legacy_report(spark, sf001).drop("sheet_path", "row_no")
    assert _stored(spark, f"{scratch}/legacy", want.columns) == spark_rows(want)
    runs.run_capture_validation(spark, sf001, f"{scratch}/quarantine", f"{scratch}/clean")
    total = spark.read.parquet(f"{scratch}/quarantine").count() + spark.read.parquet(f"{scratch}/clean").count()
    assert total == jobs.capture_validation(spark, sf001).count()
    runs.run_seed_validation(spark, sf001, f"{scratch}/seed_quarantine")
    runs.run_temu_report(spark, sf001, f"{scratch}/temu")
    assert spark.read.parquet(f"{scratch}/temu").count() == jobs.temu_bestseller_report(spark, sf001).count()


def test_read_stage_skips_lock_files_and_keeps_file_of_origin(spark, scratch):
    import shutil

    path = f"{scratch}/stage"
    spark.createDataFrame([("k", 1)], "keyword string, n int").coalesce(1).write.parquet(path)
    data = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    # a made-up editor lock file: a copy of a data file under a lock-file name
    shutil.copy(f"{path}/{data}", f"{path}/~$locked.parquet")
    rows = read_stage(spark, path).collect()
    assert len(rows) == 1 and rows[0][SOURCE_FILE].endswith(data)


def test_rerun_replaces_only_written_partitions(spark, sf001, scratch):
    from shelfwise.plans import allegro
    from shelfwise.sources import tables as T
    from shelfwise.sources.stages import write_stage

    terms, captures = T.read_search_terms(spark, sf001), T.read_captures(spark, sf001)
    cards = allegro.allegro_listing_stage(terms, captures)
    keywords = sorted(r.keyword for r in cards.select("keyword").distinct().collect())
    assert len(keywords) >= 2
    first, rest = keywords[:1], keywords[1:]
    path = f"{scratch}/listing"
    write_stage(cards, path, ["keyword"])
    # a later run for one keyword finds only its first page: that keyword's partition is replaced whole
    fewer = cards.filter(F.col("keyword").isin(first) & (F.col("page_no") == 1))
    write_stage(fewer, path, ["keyword"])
    stored = read_stage(spark, path).drop(SOURCE_FILE)
    cols = cards.columns
    assert spark_rows(stored.filter(F.col("keyword").isin(first)), cols) == spark_rows(fewer, cols)
    assert spark_rows(stored.filter(F.col("keyword").isin(rest)), cols) == spark_rows(cards.filter(F.col("keyword").isin(rest)), cols)


def test_legacy_audit_quarantines_lock_files_and_headless_sheets(spark, sf001, scratch):
    runs.run_legacy_sheet_audit(spark, sf001, f"{scratch}/audit", f"{scratch}/quarantine")
    audit = spark.read.parquet(f"{scratch}/audit")
    held = {r.sheet_path for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    want = {r.sheet_path for r in audit.filter(F.col("lock_file") | ~F.col("header_ok")).collect()}
    assert held == want


def test_emptied_keyword_leaves_no_old_rows_and_numbers_stay_text(spark, sf001, scratch):
    from shelfwise.sources.stages import write_stage

    hits = jobs.amazon_search_stage(spark, sf001).orderBy("country", "keyword", "page_no", "pos").limit(6)
    hits = hits.withColumn("country", F.lit("US")).withColumn("keyword", F.when(F.col("pos") % 2 == 0, "007").otherwise("008"))
    path, keys = f"{scratch}/hits", ["country", "keyword"]
    both = hits.select(*keys).distinct()
    write_stage(hits, path, keys, partitions=both)
    updated = runs.run_amazon_detail_stage(spark, sf001, path)
    runs.run_amazon_report_stage(spark, sf001, updated, f"{scratch}/report")
    write_stage(hits.filter("keyword = '008'"), path, keys, partitions=both)
    runs.run_amazon_detail_stage(spark, sf001, path)
    runs.run_amazon_report_stage(spark, sf001, updated, f"{scratch}/report")
    for stage in (path, updated, f"{scratch}/report"):
        assert {r.keyword for r in read_stage(spark, stage, text_keys=keys).select("keyword").collect()} == {"008"}


def test_keys_longer_than_a_folder_name(spark, scratch):
    from shelfwise.sources.stages import write_stage

    # made-up keywords: over 255 bytes as such, or once their characters are escaped, and two with the same beginning
    keywords = ["short", "long " * 80 + "a", "long " * 80 + "b", "50% / " * 30, "ș" * 200]
    rows = spark.createDataFrame([("DE", k, i) for i, k in enumerate(keywords)], "country string, keyword string, pos int")
    path, keys = f"{scratch}/stage", ["country", "keyword"]
    write_stage(rows, path, keys)
    write_stage(rows.filter("pos = 1").withColumn("pos", F.lit(7)), path, keys)
    for text_keys in (None, keys):
        stored = read_stage(spark, path, text_keys=text_keys).drop(SOURCE_FILE)
        assert sorted(stored.columns) == ["country", "keyword", "pos"]
        assert {r.pos: r.keyword for r in stored.collect()} == {7 if i == 1 else i: k for i, k in enumerate(keywords)}
