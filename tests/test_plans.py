"""Physical plans: Python only where pages are parsed, and HTML dropped by the parse."""

from __future__ import annotations

import re

import pytest

from shelfwise import jobs

PYTHON_STAGES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")

# Jobs that read search pages with native regexes, or only seeds and capture metadata.
NATIVE = [
    "amazon_search_requests", "amazon_search_stage", "amazon_search_hits_all", "sponsored_slots",
    "keyword_page_depth", "amazon_bestseller_asins", "amazon_bestseller_first_page", "seed_validation",
    "capture_validation", "capture_volume_daily", "current_pages", "allegro_search_requests",
    "emag_search_requests", "product_keyword_coverage", "approx_distinct_products", "allegro_legacy_report",
    "legacy_sheet_audit", "stale_captures",
]

# Jobs that parse exactly one kind of page.
ONE_PAGE_KIND = ["amazon_product_details", "allegro_offer_details", "emag_product_details", "temu_bestseller_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_stage(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(stage in plan for stage in PYTHON_STAGES), plan


@pytest.mark.parametrize("name", ONE_PAGE_KIND)
def test_one_python_stage_and_no_html_after_it(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert plan.count("MapInArrow") == 1, plan
    above_parse = plan.split("MapInArrow")[0]
    assert re.search(r"\bhtml#", above_parse) is None, above_parse


@pytest.mark.parametrize("name", ["amazon_price_history", "amazon_rank_summary", "capture_validation", "temu_sold_counts"])
def test_outputs_survive_set_operations(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df.exceptAll(df).count() == 0
