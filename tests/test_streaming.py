"""Streaming jobs equal their batch counterparts, across file batching, re-delivery and restarts.

Each test lays the captures out as a folder of files in ingest order (the
way they arrive), streams the first part, stops, adds the rest plus one
file that re-delivers earlier captures, and streams again from the same
checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from shelfwise import jobs
from shelfwise.operators import pages
from shelfwise.sources import tables as T
from shelfwise.streaming import captures as SC

PARTS = 5


@pytest.fixture(scope="module")
def arrivals(data_dir):
    """The sf0.01 captures cut into files by ingest time, plus a re-delivery file."""
    import tempfile

    table = pq.read_table(f"{data_dir}/sf0.01/page_captures.parquet").sort_by("ingested_at")
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="arrivals-")
    files = []
    for i in range(PARTS):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(part, path)
        files.append(path)
    redelivery = f"{folder}/part-redelivered.parquet"
    pq.write_table(table.slice(0, n // 7), redelivery)
    return files, redelivery


def _stream_in_two_runs(tmp, arrivals, run):
    """Run a job over the first two files, then over all files, from one checkpoint."""
    files, redelivery = arrivals
    source = f"{tmp}/in"
    os.makedirs(source)
    for f in files[:2]:
        os.link(f, f"{source}/{os.path.basename(f)}")
    target = f"{tmp}/out"
    run(source, target)
    for f in files[2:] + [redelivery]:
        os.link(f, f"{source}/{os.path.basename(f)}")
    run(source, target)
    return target


def test_ingest(spark, sf001, scratch, arrivals):
    target = _stream_in_two_runs(scratch, arrivals, lambda s, t: SC.ingest_captures(spark, s, t, max_files_per_trigger=1))
    got = SC.read_ingested(spark, target)
    captures = T.read_captures(spark, sf001).dropDuplicates(["capture_id"])
    want = captures.select(
        "capture_id", "url", F.lower(F.regexp_extract("url", r"^https?://([^/?#]*)", 1)).alias("host"),
        "captured_at", "ingested_at", "http_status", pages.is_usable().alias("usable"),
    )
    assert got.count() == want.count()
    assert spark_rows(got) == spark_rows(want), diff(spark_rows(got), spark_rows(want))
    held = SC.read_ingested(spark, target, with_html=True)
    assert held.filter(F.col("html").isNotNull()).count() > 0


def test_current_pages(spark, sf001, scratch, arrivals):
    target = _stream_in_two_runs(scratch, arrivals, lambda s, t: SC.maintain_current_pages(spark, s, t, 1))
    got = spark_rows(SC.read_current_pages(spark, target))
    want = spark_rows(pages.current_pages(T.read_captures(spark, sf001)).drop("html"))
    assert got == want, diff(got, want)


def test_hourly_counts(spark, sf001, scratch, arrivals):
    target = _stream_in_two_runs(scratch, arrivals, lambda s, t: SC.maintain_hourly_counts(spark, s, t, 1))
    got = spark_rows(SC.read_hourly_counts(spark, target))
    caps = T.read_captures(spark, sf001).dropDuplicates(["capture_id"])
    want = caps.groupBy(
        F.lower(F.regexp_extract("url", r"^https?://([^/?#]*)", 1)).alias("host"),
        F.date_trunc("hour", "captured_at").alias("window_start"),
    ).agg(F.count("*").alias("captures"), F.count_if(pages.is_usable()).alias("usable"))
    assert got == spark_rows(want), diff(got, spark_rows(want))


def test_jobs_over_whole_table(spark, sf0001):
    assert jobs.capture_counts_hourly(spark, sf0001).count() > 0
