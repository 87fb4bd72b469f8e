"""Near-duplicate title pairs and identity clusters against brute force."""

from __future__ import annotations

import itertools
import re
import unicodedata
from shelfwise.sources import tables as T

_TOKEN = re.compile(r"[^\W_]+")


def _pairs(title):
    tokens = _TOKEN.findall(unicodedata.normalize("NFKC", title).lower())
    return set(tokens) if len(tokens) == 1 else {f"{a} {b}" for a, b in zip(tokens, tokens[1:])}


def _brute_pairs(items, threshold):
    out = {}
    for (pa, ua, ta), (pb, ub, tb) in itertools.combinations(items, 2):
        sa, sb = _pairs(ta), _pairs(tb)
        if pa == pb or not sa or not sb:
            continue
        sim = len(sa & sb) / len(sa | sb)
        if sim >= threshold:
            a, b = sorted([(pa, ua), (pb, ub)])
            out[(a, b)] = sim
    return out


def test_near_duplicates_on_listing_tables(spark, sf001):
    from shelfwise import jobs

    items = [tuple(r) for r in jobs.listing_titles(spark, sf001).collect()]
    got = {((r.platform_a, r.url_a), (r.platform_b, r.url_b)) for r in jobs.near_duplicate_titles(spark, sf001).collect()}
    want = _brute_pairs(items, 0.6)
    strong = {k for k, v in want.items() if v >= 0.8}
    assert got <= set(want)
    assert len(strong & got) >= 0.9 * len(strong)


def _brute_clusters(rows):
    parent = {u: u for u, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(t):
        return None if t is None else re.sub(r"\s+", " ", t.strip()).lower()

    for key in (lambda r: r[1], lambda r: r[2], lambda r: norm(r[3])):
        first = {}
        for r in rows:
            k = key(r)
            if k is None:
                continue
            if k in first:
                union(first[k], r[0])
            else:
                first[k] = r[0]
    members = {}
    for u, *_ in rows:
        members.setdefault(find(u), []).append(u)
    return {u: (min(m), len(m)) for m in members.values() for u in m}
