"""Components are complete and take few rounds on long chains."""

from __future__ import annotations

import random

from shelfwise.operators import components


def test_long_chains_in_any_order_are_one_component(spark, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda edges: rounds.append(1) or step(edges))
    draw = random.Random(1)
    for length in (130, 1000):
        names = [f"n{i:05d}" for i in range(length)]
        draw.shuffle(names)
        names.append("a")  # the smallest node stands at the far end
        rounds.clear()
        edges = spark.createDataFrame([*zip(names, names[1:], strict=False), ("x", "y"), ("z", "z")], "src string, dst string")
        labels = {r.src: r.dst for r in components.component_labels(edges).collect()}
        assert labels == {n: "a" for n in names[:-1]} | {"y": "x"}
        assert len(rounds) < 30


def test_no_edges(spark):
    assert components.component_labels(spark.createDataFrame([], "src string, dst string")).count() == 0
