"""Incremental maintenance of Amazon tables: a keyed product snapshot and a
resumable enrichment stage.

**Product snapshot.** One current row per (site, product_id), merged from
batches of captures into versioned tables (:mod:`shelfwise.sources.versioned`).
Merge ``n`` writes only the batch's newest row per key as delta ``n``;
readers combine the newest compacted base with the deltas after it, and a
new base is written every few deltas.  A ledger of (key, capture_id)
pairs, one partition per version, makes the capture counts exact: a pair
already in an older version is not counted again, so applying a batch
twice, or retrying a failed merge (which rewrites its own version),
changes nothing.  The newest capture of a key wins by (captured_at,
capture_id), whatever order batches arrive in; a key whose newest page is
delisted keeps that page as a tombstone and is hidden from readers.

**Resumable enrichment.** The enriched Amazon hit table is its own progress
record: a restart computes the hits, removes those already present by their
identity (keyword, country, page_no, pos) and appends the rest one country
at a time, in the stage's layout (``country=``/``keyword=`` folders).  Each
append commits as one job, and a row is identified by its key, so a stop
at any point followed by any number of restarts ends with every hit
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.operators.pages import latest_per_key, one_row_per
from shelfwise.plans import amazon
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources import versioned as V
from shelfwise.sources.stages import MARKER, read_stage, whole_key_fields, with_folder_names

SNAPSHOT_KEY = ["site", "product_id"]
SNAPSHOT_COLUMNS = [
    "site", "product_id", "url", "captured_at", "first_seen", "capture_count", "title", "price", "rating",
    "review_count", "bsr_rank", "category",
]
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("delisted", T.BooleanType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("capture_count", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", schemas.PRICE),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("bsr_rank", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)
_PAYLOAD = ["url", "capture_id", "captured_at", "delisted", "title", "price", "rating", "review_count", "bsr_rank", "category"]


COMPACT_EVERY = 16


def _paths(target: str) -> tuple[str, str, str]:
    root = target.rstrip("/")
    return f"{root}/deltas", f"{root}/bases", f"{root}/ledger"


def _combine(rows: DataFrame) -> DataFrame:
    """Per key: the newest capture's row, the earliest first_seen and the summed capture counts."""
    order = F.struct("captured_at", "capture_id")
    merged = rows.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(F.struct(*_PAYLOAD), order).alias("_row"),
        F.min("first_seen").alias("first_seen"),
        F.sum("capture_count").alias("capture_count"),
    )
    return merged.select(
        *SNAPSHOT_KEY, *[F.col(f"_row.{c}").alias(c) for c in _PAYLOAD], "first_seen", "capture_count"
    ).select(*SNAPSHOT_SCHEMA.fieldNames())


def _stored_rows(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The newest base (older than ``before``) and every delta after it, not yet combined."""
    deltas_path, bases_path, _ = _paths(target)
    base = V.latest_version(spark, bases_path, before)
    rows = V.read_version(spark, bases_path, base, SNAPSHOT_SCHEMA) if base is not None else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    for version in V.list_versions(spark, deltas_path):
        if (base is None or version > base) and (before is None or version < before):
            rows = rows.unionByName(V.read_version(spark, deltas_path, version, SNAPSHOT_SCHEMA))
    return rows


def _next_version(spark: SparkSession, target: str) -> int:
    deltas_path, bases_path, _ = _paths(target)
    return max(V.latest_version(spark, deltas_path) or 0, V.latest_version(spark, bases_path) or 0) + 1


def merge_product_snapshot(spark: SparkSession, target: str, captures: DataFrame, compact_every: int = COMPACT_EVERY) -> int:
    """Merge the Amazon product pages among ``captures`` into the snapshot at ``target``.

    Writes the batch's newest row per key, with its new-capture counts, as
    delta version ``n`` (merge on read: the cost is the batch, not the
    table).  Every ``compact_every`` deltas the combined table is written
    as a base, which readers start from.  Returns the version written.
    Every usable capture is parsed once; HTML is dropped by the parse,
    before any shuffle.
    """
    deltas_path, bases_path, ledger_path = _paths(target)
    version = _next_version(spark, target)
    parsed = amazon.typed_details(amazon.detail_captures(captures)).select(*SNAPSHOT_KEY, *_PAYLOAD)

    pairs = one_row_per(parsed.select(*SNAPSHOT_KEY, "capture_id", "captured_at"), [*SNAPSHOT_KEY, "capture_id"])
    known = V.read_partitions_before(spark, ledger_path, version, LEDGER_SCHEMA).select(*SNAPSHOT_KEY, "capture_id")
    V.write_version(pairs.join(known, [*SNAPSHOT_KEY, "capture_id"], "left_anti"), ledger_path, version)
    new_pairs = V.read_version(spark, ledger_path, version, LEDGER_SCHEMA)
    increments = new_pairs.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("capture_count"), F.min("captured_at").alias("first_seen")
    )

    newest = latest_per_key(parsed, SNAPSHOT_KEY)
    delta = newest.join(increments, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY, *_PAYLOAD, "first_seen", F.coalesce("capture_count", F.lit(0).cast("long")).alias("capture_count")
    )
    V.write_version(delta.select(*SNAPSHOT_SCHEMA.fieldNames()), deltas_path, version)

    base = V.latest_version(spark, bases_path) or 0
    if len([v for v in V.list_versions(spark, deltas_path) if v > base]) >= compact_every:
        compact_product_snapshot(spark, target)
    return version


def compact_product_snapshot(spark: SparkSession, target: str) -> int:
    """Write the combined snapshot as a new base version; readers then skip the older deltas."""
    _, bases_path, _ = _paths(target)
    version = _next_version(spark, target)
    V.write_version(_combine(_stored_rows(spark, target, before=version)), bases_path, version)
    return version


def read_product_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """Current rows of the snapshot, delisted tombstones hidden."""
    return _combine(_stored_rows(spark, target)).filter(~F.col("delisted")).select(*SNAPSHOT_COLUMNS)


# ------------------------------------------------------------------ resumable enrichment

RESUME_KEY = ["keyword", "country", "page_no", "pos"]
STAGE_KEYS = ["country", "keyword"]
STAGE_COLUMNS = amazon.HIT_COLUMNS + amazon.STAGE_DETAIL_COLUMNS


def _stage_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], schemas.SEARCH_TERMS)
    caps = spark.createDataFrame([], schemas.PAGE_CAPTURES)
    return amazon.amazon_detail_stage(empty, caps).schema


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """The enriched hit table at ``target`` (empty if nothing was written yet).

    Read like any stored stage: declared column types, partition folders
    ``country=``/``keyword=``, marker rows of empty partitions dropped.
    """
    schema = _stage_schema(spark)
    if not V.has_data_files(spark, target):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType()), *whole_key_fields(STAGE_KEYS)])
    return read_stage(spark, target, schema=stored).select(*STAGE_COLUMNS)


def resume_detail_stage(
    spark: SparkSession, terms: DataFrame, captures: DataFrame, target: str, pages: int = 7
) -> list[str]:
    """Add to ``target`` exactly the enriched hits it lacks; returns the countries written.

    The work list (hits not yet present) is checkpointed once, then each
    country's rows are parsed, joined and appended as one committed job.
    """
    ensure_checkpoint_dir(spark)
    hits = amazon.amazon_search_stage(terms, captures, pages)
    present = read_enriched(spark, target).select(*RESUME_KEY)
    pending = hits.join(present, RESUME_KEY, "left_anti").checkpoint()
    # seed countries: a short list
    countries = sorted(r[0] for r in pending.select("country").distinct().collect())
    for country in countries:
        batch = pending.filter(F.col("country") == country)
        details = amazon.amazon_product_details(captures, urls=batch)
        rows = amazon.enrich_hits(batch, details)
        # the stage's own layout, so a target first written by the stage job can be completed
        with_folder_names(rows, STAGE_KEYS).hint("rebalance", *STAGE_KEYS).write.mode("append").partitionBy(*STAGE_KEYS).parquet(target)
    return countries
