"""Listing versions on states made up for the tests, against a plain walk through each product's captures."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from shelfwise.plans.versions import versions


def test_versions_match_a_walk_through_the_captures(spark):
    rnd = random.Random(5)
    begin = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        listed = rnd.random() > 0.2
        state = (listed, rnd.choice(["a", None]) if listed else None, None, None, None, "FBA" if listed else None)
        rows.append((rnd.choice(["u", "u", "v"]), i, begin + dt.timedelta(hours=rnd.randrange(300)), state))
    fields = "listed boolean, title string, price decimal(12,2), brand string, category string, fulfilment string"
    frame = spark.createDataFrame(rows, f"url string, capture_id bigint, captured_at timestamp, state struct<{fields}>")
    want = []
    for url in "uv":
        mine = sorted((r for r in rows if r[0] == url), key=lambda r: (r[2], r[1]))
        runs = [list(g) for _, g in groupby(mine, key=lambda r: r[3])]
        ends = [r[0][2] for r in runs[1:]] + [None]
        want += [(url, n, r[0][2], end, len(r), *r[0][3]) for n, (r, end) in enumerate(zip(runs, ends, strict=True), 1)]
    assert [tuple(r) for r in versions(frame).orderBy("url", "version_no").collect()] == want
