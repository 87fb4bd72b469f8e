"""Record extraction from captured pages with a user-given specification.

The specification is plain data (a dict, e.g. loaded from JSON)::

    {
      "url_pattern": "^https://allegro\\.pl/listing",     # optional Java regex on the URL
      "container": "article",                             # optional: one record per match
      "fields": [
        {"name": "link", "selector": "h2 > a", "mode": "attr", "attr": "href"},
        {"name": "title", "selector": "h2 > a", "mode": "text"}
      ]
    }

Modes are those of :mod:`shelfwise.operators.extract`.  Each URL's current
page (latest usable capture) is read; with a container the result has one
row per container element, numbered from 0 in document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extract import Field, PageSpec, extract
from shelfwise.operators.pages import latest_per_key, usable_pages

# Every link of every page: its target and its text.
PAGE_LINKS = {
    "container": "a[href]",
    "fields": [
        {"name": "href", "mode": "attr", "attr": "href"},
        {"name": "text", "mode": "text"},
    ],
}


def spec_from_dict(spec: dict) -> PageSpec:
    """Build and check a :class:`PageSpec` from plain data."""
    fields = tuple(
        Field(
            name=f["name"],
            selector=f.get("selector"),
            mode=f.get("mode", "text"),
            attr=f.get("attr"),
            within=f.get("within"),
        )
        for f in spec["fields"]
    )
    if not fields:
        raise ValueError("a specification needs at least one field")
    return PageSpec(fields=fields, container=spec.get("container"))


def custom_selector_extraction(captures: DataFrame, spec: dict = PAGE_LINKS) -> DataFrame:
    """Apply ``spec`` to the current page of every matching URL.

    Pages are parsed where they are read and the current capture is chosen
    on the parsed rows, so HTML is never shuffled.
    """
    page_spec = spec_from_dict(spec)
    url_filter = F.col("url").rlike(spec["url_pattern"]) if spec.get("url_pattern") else None
    pages = usable_pages(captures, url_filter)
    parsed = latest_per_key(extract(pages, page_spec, keep=["url", "capture_id", "captured_at"]))
    names = [f.name for f in page_spec.fields]
    if page_spec.container is None:
        return parsed.select("url", "capture_id", "captured_at", *names)
    rows = parsed.select(
        "url", "capture_id", "captured_at", F.posexplode(page_spec.records_column).alias("record_no", "_r")
    )
    return rows.select(
        "url", "capture_id", "captured_at", F.col("record_no").cast("int"), *[F.col(f"_r.{n}").alias(n) for n in names]
    )
