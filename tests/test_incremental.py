"""Keyed snapshot merges, resumable enrichment, report labels and custom extraction."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff, spark_rows
from shelfwise import jobs
from shelfwise.functions.labels import from_labels, to_labels
from shelfwise.plans import allegro, amazon, custom, incremental
from shelfwise.sources import tables as T
from shelfwise.sources.stages import write_stage


def _expected_snapshot(spark, captures):
    """Brute force: latest non-delisted details plus counts over every usable capture."""
    details = amazon.amazon_product_details(captures)
    usable = captures.filter((F.col("http_status") == 200) & (F.col("html") != "")).select("url", "capture_id", "captured_at")
    stats = usable.groupBy("url").agg(F.count_distinct("capture_id").alias("capture_count"), F.min("captured_at").alias("first_seen"))
    return details.join(stats, "url").select(*incremental.SNAPSHOT_COLUMNS)


def test_snapshot_is_independent_of_batches_and_idempotent(spark, sf001, scratch):
    captures = T.read_captures(spark, sf001)
    month = F.month("ingested_at")
    batches = [captures.filter(month >= 5), captures.filter(month == 4), captures.filter(month <= 3)]
    want = spark_rows(_expected_snapshot(spark, captures))
    for compact_every in (16, 2):
        target = f"{scratch}/snap{compact_every}"
        for batch in batches + [batches[1]]:
            incremental.merge_product_snapshot(spark, target, batch, compact_every=compact_every)
        got = spark_rows(incremental.read_product_snapshot(spark, target))
        assert got == want, diff(got, want)
    incremental.compact_product_snapshot(spark, target)
    assert spark_rows(incremental.read_product_snapshot(spark, target)) == want


def test_snapshot_on_odd_rows(spark, odd_dir, scratch):
    captures = T.read_captures(spark, odd_dir)
    target = f"{scratch}/snap"
    incremental.merge_product_snapshot(spark, target, captures)
    incremental.merge_product_snapshot(spark, target, captures)
    got = spark_rows(incremental.read_product_snapshot(spark, target))
    want = spark_rows(_expected_snapshot(spark, captures))
    assert got == want, diff(got, want)


def test_resume_after_interruption_adds_exactly_the_missing_rows(spark, sf001, scratch):
    terms, captures = T.read_search_terms(spark, sf001), T.read_captures(spark, sf001)
    stage = amazon.amazon_detail_stage(terms, captures)
    target = f"{scratch}/enriched"
    # an earlier run of the stage job that stopped after writing part of the rows
    write_stage(stage.filter(F.col("page_no") <= 3), target, ["country", "keyword"], partitions=stage.select("country", "keyword"))
    incremental.resume_detail_stage(spark, terms, captures, target)
    incremental.resume_detail_stage(spark, terms, captures, target)
    got = spark_rows(incremental.read_enriched(spark, target))
    want = spark_rows(stage.select(*incremental.STAGE_COLUMNS))
    assert got == want, diff(got, want)


def test_resume_with_a_keyword_longer_than_a_folder_name(spark, sf0001, scratch):
    terms, captures = T.read_search_terms(spark, sf0001), T.read_captures(spark, sf0001)
    first = amazon.amazon_detail_stage(terms, captures).select("keyword", "country").first()
    longer = first.keyword + " set" * 80  # made up
    renamed = F.when(F.col("keyword") == first.keyword, F.lit(longer)).otherwise(F.col("keyword"))
    # its search pages are captured under its own address
    old, new = (amazon.U.amazon_search_url(amazon.U.amazon_site(F.lit(first.country)), F.lit(k), F.lit("")) for k in (first.keyword, longer))
    terms, captures = terms.withColumn("keyword", renamed), captures.withColumn("url", F.replace("url", old, new))
    for _ in range(2):
        incremental.resume_detail_stage(spark, terms, captures, f"{scratch}/enriched")
    got = spark_rows(jobs.incremental.read_enriched(spark, f"{scratch}/enriched"))
    want = spark_rows(amazon.amazon_detail_stage(terms, captures).select(*incremental.STAGE_COLUMNS))
    assert got == want, diff(got, want)
    assert any(longer in row for row in got)


def test_labels_round_trip(spark, sf001):
    stage = allegro.allegro_detail_stage(T.read_search_terms(spark, sf001), T.read_captures(spark, sf001))
    labelled = to_labels(stage, "allegro")
    assert all(t == "string" for c, t in labelled.dtypes if c in ("price", "rating", "is_smart"))
    assert labelled.filter(F.col("is_smart").isNull() | F.col("rating").isNull()).count() == 0
    back = from_labels(labelled, "allegro", stage.schema)
    assert spark_rows(back) == spark_rows(stage)


def test_labels_of_flags_and_odd_values(spark):
    df = spark.createDataFrame(
        [(True, None, "x"), (False, 1.5, None), (None, None, None)], "in_stock boolean, rating_text double, title string"
    )
    labelled = to_labels(df, "emag").collect()
    assert [r.in_stock for r in labelled] == ["有存货", "无存货", None]
    assert [r.title for r in labelled] == ["x", "No title available", "No title available"]
    back = from_labels(to_labels(df, "emag"), "emag", {"rating_text": "double"}).collect()
    assert [r.rating_text for r in back] == [None, 1.5, None]


def test_custom_spec_matches_built_in_listing_job(spark, sf001):
    captures = T.read_captures(spark, sf001)
    spec = {
        "url_pattern": r"^https://allegro\.pl/listing\?",
        "container": "article[data-analytics-view-custom-index0]",
        "fields": [{"name": "link", "selector": "h2 > a", "mode": "attr", "attr": "href"}],
    }
    got = custom.custom_selector_extraction(captures, spec).select("url", F.col("record_no").alias("pos"), "link")
    cards = allegro.allegro_listing_cards(captures)
    want = cards.select(F.col("page_url").alias("url"), "pos", F.col("url").alias("link"))
    assert spark_rows(got) == spark_rows(want)


def test_custom_spec_rejects_unknown_modes():
    import pytest

    with pytest.raises(ValueError):
        custom.spec_from_dict({"fields": [{"name": "a", "selector": "p", "mode": "nope"}]})


def test_page_links_job_runs(spark, sf0001):
    df = jobs.custom_selector_extraction(spark, sf0001)
    assert df.filter(F.col("href").isNull()).count() == 0
