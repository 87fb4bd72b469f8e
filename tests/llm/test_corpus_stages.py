"""Every stage of the corpus pipeline on small tables with repeated and missing ids and awkward column names."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

NAMES = ["_runs", "_hash", "_mark", "_stays", "_found", "_poor", "_row", "_all"]
SCHEMA = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {', '.join(f'{n} string' for n in NAMES)}"


@pytest.fixture(scope="module")
def texts():
    """Poor texts shout; all are made up for the test."""
    draw = random.Random(41)
    word = lambda: "".join(draw.choice(x) for x in ("bdfg", "aeiou", "lnrst"))
    return lambda good, n=120: " ".join(word() if good else f"{word().upper()}!!" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *NAMES) for i, t in rows], SCHEMA)


def test_stages_reject_rows_not_ids(spark, texts, scratch):
    labelled = [(i, texts(i % 2 == 0)) for i in range(200)]
    good, passage, held = texts(True), texts(True, 80), texts(True, 60)
    extra = [
        (900, good), (900, texts(False)), (None, texts(True)), (None, texts(False)), (901, f"{texts(True)}\n{passage}"), (902, f"{texts(True)}\n{passage}"),
        (903, good), (904, f"{texts(True)} {held} {texts(True)}"), (None, f"{texts(True)} {held}"), (905, None), (906, ""),
    ]
    docs = table(spark, labelled + extra)
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, held)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    rows = lambda frame: {(r.doc_id, r.text) for r in frame.collect()}

    kept = stages["quality"](spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {extra[k] for k in (0, 2, 4, 5, 6, 7, 8)} <= rows(kept) and not {extra[1], extra[3]} & rows(kept)
    assert sum(i is not None and i < 200 and i % 2 == 0 for i, _ in rows(kept)) >= 95

    cut = stages["repeated lines"](spark, docs, scratch)
    assert cut.columns == docs.columns and (902, extra[5][1].split("\n")[0]) in rows(cut) and extra[4] in rows(cut)
    assert {r.n_chars for r in cut.filter("doc_id = 902").collect()} == {len(extra[5][1].split("\n")[0])}

    single = stages["near-duplicates"](spark, docs, scratch)
    assert single.columns == docs.columns and extra[0] in rows(single) and extra[6] not in rows(single)

    clean = stages["benchmark passages"](spark, docs, scratch)
    assert clean.columns == docs.columns and not {extra[7], extra[8]} & rows(clean) and {extra[2], extra[3], extra[9]} <= rows(clean)

    packed = stages["packing"](spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == len({i for i, _ in labelled + extra})
    for stage in stages.values():
        assert stage(spark, docs.limit(0), scratch).count() == 0
