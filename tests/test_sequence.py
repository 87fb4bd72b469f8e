"""Ordered operators against brute force: competition rank and previous non-NULL value."""

from __future__ import annotations

import random

from shelfwise.operators.sequence import competition_rank


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    values = [rnd.choice([None, 0, 1, 5, 5, 7, 100]) for _ in range(300)] + [42] * 500 + [rnd.randint(0, 10_000) for _ in range(400)]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, purchases bigint")
    got = {r.id: r.rank for r in competition_rank(df, "purchases", buckets=7).collect()}
    known = [v for v in values if v is not None]
    want = {i: (1 + sum(1 for u in known if u > v)) if v is not None else len(known) + 1 for i, v in rows}
    assert got == want


def test_competition_rank_single_value(spark):
    df = spark.createDataFrame([(1, 3), (2, 3)], "id int, v bigint")
    assert sorted(r.rank for r in competition_rank(df, "v").collect()) == [1, 1]


def test_shop_leaderboard_ranks(spark, sf001):
    from shelfwise import jobs

    rows = jobs.allegro_shop_leaderboard(spark, sf001).collect()
    assert len({r.shop_name for r in rows}) == len(rows)
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.purchases > r.purchases)


def test_allegro_price_history_matches_brute_force(spark, sf001):
    from shelfwise import jobs
    from shelfwise.plans import allegro
    from shelfwise.sources import tables as T

    got = {r.capture_id: (r.url, r.price, r.prev_price) for r in jobs.allegro_price_history(spark, sf001).collect()}
    parsed = allegro.offer_captures(T.read_captures(spark, sf001)).select("url", "capture_id", "captured_at", "price").collect()
    per_url = {}
    for r in {r.capture_id: r for r in parsed}.values():
        per_url.setdefault(r.url, []).append(r)
    want = {}
    for rows in per_url.values():
        prev = None
        for r in sorted(rows, key=lambda r: (r.captured_at, r.capture_id)):
            want[r.capture_id] = (r.url, r.price, prev)
            if r.price is not None:
                prev = r.price
    assert got == want
