"""The extraction of all kinds of pages in one pass gives what the jobs for single kinds give, and reports bad pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from shelfwise import jobs, schemas
from shelfwise.operators import extract as E
from shelfwise.operators.pages import latest_pages
from shelfwise.operators.specs import ALLEGRO_OFFER
from shelfwise.plans import allegro, amazon

AT = dt.datetime(2026, 3, 1)


def captures(spark, pages, status=200):
    return spark.createDataFrame([(n, url, AT, AT, status, html) for n, (url, html) in enumerate(pages)], schemas.PAGE_CAPTURES)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_pass_equals_the_jobs_for_each_kind(spark, data_dir, scratch, tables):
    root = f"{data_dir}/{tables}"
    pages = {r.url: r for r in jobs.marketplace_extraction_run(spark, root, scratch).collect()}
    assert {(u, r.capture_id) for u, r in pages.items()} == {(r.url, r.capture_id) for r in jobs.current_pages(spark, root).drop("html").collect()}
    counted = {"allegro_listing_cards": "page_url", "emag_listing_cards": "page_url", "amazon_product_details": "url", "allegro_offer_details": "url", "emag_product_details": "url"}
    for name, url in counted.items():
        single, stored = getattr(jobs, name)(spark, root), spark.read.parquet(f"{scratch}/{name}")
        assert spark_rows(stored.select(*single.columns)) == spark_rows(single)
        assert {r[0]: r[1] for r in single.groupBy(url).count().collect()} == {u: r.records for u, r in pages.items() if r.record_table == name and r.records}
    for name in ("temu_bestseller_report", "amazon_search_hits_all"):
        assert spark.read.parquet(f"{scratch}/{name}").count() == getattr(jobs, name)(spark, root).count() == sum(r.records for r in pages.values() if r.record_table == name)
    reasons = {r.capture_id: r.reason for r in jobs.capture_validation(spark, root).collect()}
    for r in pages.values():
        none = None if r.record_table is None or r.records else "delisted" if r.record_table == "amazon_product_details" else "no_records"
        assert r.problem == (reasons[r.capture_id] or none)
    held = {r.url for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert held == {u for u, r in pages.items() if r.problem not in (None, "delisted")}


def test_an_odd_page_costs_no_other_row(spark):
    good = '<html><span id="productTitle">Ring</span></html>'
    odd = f'<html><span id="productTitle">Cup &#{"9" * 5000};</span></html>'
    rows = amazon.amazon_product_details(captures(spark, [("https://www.amazon.de/dp/B000000001", good), ("https://www.amazon.de/dp/B000000002", odd)])).collect()
    titles = {r.product_id: r.title for r in rows}
    assert titles["B000000001"] == "Ring" and titles["B000000002"].startswith("Cup &#999")


def test_pages_that_cannot_be_read_are_told(monkeypatch):
    def fails(html):
        if html:
            raise RuntimeError("made up")
        return plain(html)

    plain = E.H.parse
    monkeypatch.setattr(E.H, "parse", fails)
    record, fault = E.evaluate_or_report("<html>", ALLEGRO_OFFER)
    assert fault == "RuntimeError: made up" and record == E.evaluate(None, ALLEGRO_OFFER)


def test_only_the_latest_capture_of_wanted_urls_is_read(spark):
    urls = [f"https://allegro.pl/oferta/a-{n}" for n in range(300)]
    rows = [(100 * n + k, url, AT + dt.timedelta(hours=k), AT, 200 if k < 7 else 500, f"<html>{k}</html>") for n, url in enumerate(urls) for k in range(9)]
    table = spark.createDataFrame(rows, schemas.PAGE_CAPTURES)
    wanted = spark.createDataFrame([(u,) for u in urls[:100]], "url string")
    read = latest_pages(table, F.lit(True), wanted).collect()
    assert {(r.url, r.html) for r in read} >= {(u, "<html>6</html>") for u in urls[:100]} and len(read) <= 102
    assert allegro.allegro_offer_details(table, wanted).count() == 100
