"""Streaming jobs over the captures themselves: ingest, current pages, hourly counts.

* :func:`ingest_captures` appends each new capture once to a capture table
  partitioned by host and capture date, html kept.  A capture is new when
  its id is not already in the table; the look-up reads only the date
  partitions the batch touches.  A replayed batch therefore adds nothing,
  and one interrupted while committing adds exactly what it had not
  committed.
* :func:`maintain_current_pages` and :func:`maintain_hourly_counts` are
  streaming aggregations: captures are de-duplicated by id (Spark keeps the
  ids seen in its state store, with no watermark, so a capture arriving
  days late is still counted once) and aggregated per key; the changed keys
  of each micro-batch go to a change log.  HTML is dropped before the first
  shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import url_host
from shelfwise.operators.pages import is_usable
from shelfwise.sources import versioned as V
from shelfwise.streaming.sources import ChangeLog, capture_stream, checkpoint_of, run_until_caught_up

INGESTED_COLUMNS = ["capture_id", "url", "host", "captured_at", "ingested_at", "http_status", "usable"]
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("usable", T.BooleanType()),
        T.StructField("host", T.StringType()),
        T.StructField("capture_date", T.DateType()),
    ]
)


# ------------------------------------------------------------------ ingest


def _prepare(batch: DataFrame) -> DataFrame:
    """One row per capture id, with host, usability and capture date."""
    return batch.dropDuplicates(["capture_id"]).select(
        "capture_id",
        "url",
        "captured_at",
        "ingested_at",
        "http_status",
        "html",
        is_usable().alias("usable"),
        url_host(F.col("url")).alias("host"),
        F.to_date("captured_at").alias("capture_date"),
    )


def read_ingested(spark: SparkSession, target: str, with_html: bool = False) -> DataFrame:
    """The ingested capture table (empty before the first batch)."""
    if not V.path_exists(spark, target) or not V.has_data_files(spark, target):
        rows = spark.createDataFrame([], INGESTED_SCHEMA)
    else:
        rows = spark.read.schema(INGESTED_SCHEMA).parquet(target)
    return rows if with_html else rows.select(*INGESTED_COLUMNS)


def append_new_captures(batch: DataFrame, target: str) -> None:
    """Append the batch's captures whose id the table does not hold yet."""
    spark = batch.sparkSession
    fresh = _prepare(batch).persist()
    try:
        # the capture days of one micro-batch: a short list
        days = [r[0] for r in fresh.select("capture_date").distinct().collect()]
        if not days:
            return
        new = fresh
        if V.has_data_files(spark, target):
            held = spark.read.schema(INGESTED_SCHEMA).parquet(target)
            known = held.filter(F.col("capture_date").isin(days)).select("capture_id")
            new = fresh.join(known, "capture_id", "left_anti")
        # one file per host and day where it fits; AQE splits a hot host-day over tasks
        new.hint("rebalance", "host", "capture_date").write.mode("append").partitionBy("host", "capture_date").parquet(target)
    finally:
        fresh.unpersist()


def ingest_captures(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None):
    """Ingest every capture file available at ``source`` into the table at ``target``."""
    stream = capture_stream(spark, source, max_files_per_trigger)
    return run_until_caught_up(stream, lambda df, _id: append_new_captures(df, target), checkpoint_of(target))


# ------------------------------------------------------------------ current pages

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("capture_count", T.LongType()),
    ]
)


def current_page_changes(captures: DataFrame) -> DataFrame:
    """Streaming aggregate: per url, its newest usable capture and its distinct capture count."""
    ids = captures.select("url", "capture_id", "captured_at", is_usable().alias("usable")).dropDuplicates(["capture_id"])
    newest_usable = F.when(F.col("usable"), F.struct("captured_at", "capture_id"))
    per_url = ids.groupBy("url").agg(
        F.max_by(F.struct("capture_id", "captured_at"), newest_usable).alias("_cur"),
        F.count("*").alias("capture_count"),
    )
    return per_url.select("url", "_cur.capture_id", "_cur.captured_at", "capture_count")


def maintain_current_pages(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None):
    stream = current_page_changes(capture_stream(spark, source, max_files_per_trigger))
    log = current_pages_log(target)
    return run_until_caught_up(stream, lambda df, batch_id: log.write(df, batch_id), checkpoint_of(target), output_mode="update")


def current_pages_log(target: str) -> ChangeLog:
    return ChangeLog(target, CURRENT_SCHEMA, ("url",))


def read_current_pages(spark: SparkSession, target: str) -> DataFrame:
    """One row per url with a usable capture: its current capture and capture count."""
    rows = current_pages_log(target).read(spark)
    return rows.filter(F.col("capture_id").isNotNull()).select(*CURRENT_SCHEMA.fieldNames())


# ------------------------------------------------------------------ hourly counts

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("captures", T.LongType()),
        T.StructField("usable", T.LongType()),
    ]
)


def hourly_count_changes(captures: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct captures and usable ones per host and capture hour."""
    ids = captures.select(
        "capture_id",
        url_host(F.col("url")).alias("host"),
        F.date_trunc("hour", F.col("captured_at")).alias("window_start"),
        is_usable().alias("usable"),
    ).dropDuplicates(["capture_id"])
    return ids.groupBy("host", "window_start").agg(
        F.count("*").alias("captures"), F.count_if(F.col("usable")).alias("usable")
    )


def maintain_hourly_counts(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None):
    stream = hourly_count_changes(capture_stream(spark, source, max_files_per_trigger))
    log = hourly_counts_log(target)
    return run_until_caught_up(stream, lambda df, batch_id: log.write(df, batch_id), checkpoint_of(target), output_mode="update")


def hourly_counts_log(target: str) -> ChangeLog:
    return ChangeLog(target, HOURLY_SCHEMA, ("host", "window_start"))


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return hourly_counts_log(target).read(spark)
