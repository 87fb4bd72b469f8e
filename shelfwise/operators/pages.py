"""Capture selection: which stored page each extraction reads.

A URL may be captured many times (re-captures, re-deliveries, failures).
The *current page* of a URL is its latest usable capture: HTTP 200 with
non-empty HTML, greatest ``captured_at``, ties to the larger ``capture_id``.

The choice is made with ``max_by`` inside a hash aggregation, which combines
map-side before the shuffle, so a URL holding a large share of all captures
never lands whole in one task.  It works on narrow rows; HTML is then read for
the chosen captures only (:func:`latest_pages`) and stays in the task that
reads it, until the parse has made small rows of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import url_host

CAPTURE_ORDER = ("captured_at", "capture_id")


def is_usable(status: Column | None = None, html: Column | None = None) -> Column:
    status = F.col("http_status") if status is None else status
    html = F.col("html") if html is None else html
    return (status == 200) & html.isNotNull() & (html != "")


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where a key's rows are copies (any of them is kept).

    A grouped ``any_value`` (combined map-side) rather than ``dropDuplicates``
    on a column subset, which can trip a Spark optimizer error when the
    result later goes through ``exceptAll``.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def usable_captures(captures: DataFrame) -> DataFrame:
    return captures.filter(is_usable())


def latest_per_key(df: DataFrame, keys: list[str] | str = "url", order: tuple = CAPTURE_ORDER) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (default captured_at, capture_id).

    All other columns ride along in the ``max_by`` payload.  Exact repeated
    rows are harmless: they carry equal values.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in df.columns if c not in keys]
    chosen = F.max_by(F.struct(*payload), F.struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in payload])


#: session setting: number of partitions that page scans are dealt to before parsing; not set, pages are parsed as read
PARSE_PARTITIONS = "shelfwise.parse.partitions"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Deal pages to the number of partitions that the session sets in ``PARSE_PARTITIONS``.

    Parsing is Python work per page, so a table stored as a few large row groups would keep few cores busy.
    The setting shuffles HTML; leave it out for tables with many row groups.
    """
    wanted = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted and not df.isStreaming else df


def usable_pages(captures: DataFrame, url_filter: Column | None = None, keep: tuple = ()) -> DataFrame:
    """Usable captures restricted by a URL predicate, with the columns a parse needs."""
    pages = usable_captures(captures)
    if url_filter is not None:
        pages = pages.filter(url_filter)
    return spread_for_parsing(pages.select("url", "capture_id", "captured_at", *keep, "html"))


#: 64-bit words of the filter that tells chosen captures from others while pages are read.  At this size, 16 MB when
#: sent to the executors, it lets under 1 in 50 other pages through with 6 million chosen ones; with more of them more
#: pages are parsed in vain, with the same results.
FILTER_WORDS = 1 << 20


def _marks(capture_id: Column) -> tuple[Column, Column]:
    """(word of the filter, four bits in it) of a capture."""
    code = F.xxhash64(capture_id)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, at).bitwiseAND(F.lit(63)).cast("int")) for at in (40, 46, 52, 58)]
    return F.pmod(code.bitwiseAND(F.lit((1 << 40) - 1)), F.lit(FILTER_WORDS)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def latest_pages(captures: DataFrame, url_filter: Column, urls: DataFrame | None = None, spread: bool = True) -> DataFrame:
    """(url, capture_id, captured_at, html) of each URL's latest usable capture, for a parse that follows.

    The captures are chosen on rows without HTML, also where only the addresses in ``urls`` are wanted.  Their ids form a
    Bloom filter of fixed size, which every task that reads pages gets; so pages are not shuffled, and older captures are
    dropped before the parse.  The filter lets a few other captures through: apply :func:`latest_per_key` to the parsed
    rows, and join them with ``urls``.
    """
    usable = usable_captures(captures).filter(url_filter)
    rows = usable.select("url", "capture_id", "captured_at")
    if urls is not None:
        rows = rows.join(urls.select("url").distinct(), "url", "left_semi")
    chosen = rows.groupBy("url").agg(F.max(F.struct(*CAPTURE_ORDER)).alias("_last"))
    word, bits = _marks(F.col("_last.capture_id"))
    words = chosen.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    word, bits = _marks(F.col("capture_id"))
    pages = usable.select("url", "capture_id", "captured_at", "html", word.alias("_at"), bits.alias("_own"))
    pages = pages.join(F.broadcast(words), (F.col("_at") == F.col("_word")) & (F.col("_bits").bitwiseAND(F.col("_own")) == F.col("_own")), "left_semi")
    pages = pages.select("url", "capture_id", "captured_at", "html")
    return spread_for_parsing(pages) if spread else pages


def latest_parsed(captures: DataFrame, url_filter: Column, parse: Callable[[DataFrame], DataFrame], urls: DataFrame | None = None) -> DataFrame:
    """One row per URL: what ``parse`` makes of its latest usable capture; it keeps url, capture_id and captured_at."""
    parsed = latest_per_key(parse(latest_pages(captures, url_filter, urls)))
    return parsed if urls is None else parsed.join(urls.select("url").distinct(), "url", "left_semi")


def current_pages(captures: DataFrame) -> DataFrame:
    """One row per URL with a usable capture: the latest one, with its HTML.

    ``capture_count`` counts the URL's distinct capture ids over all rows,
    whatever their status.  It is computed on (url, capture_id) only, and the
    two aggregations are both hash-partitioned by url, so the join adds no
    further exchange.
    """
    chosen = latest_per_key(latest_pages(captures, F.lit(True), spread=False))
    counts = (
        captures.select("url", "capture_id")
        .distinct()
        .groupBy("url")
        .agg(F.count("*").alias("capture_count"))
    )
    return chosen.join(counts, "url").select("url", "capture_id", "captured_at", "html", "capture_count")


def write_current_pages(pages: DataFrame, path: str, buckets: int | None = None, table: str | None = None) -> None:
    """Store chosen pages keyed by url.

    With ``table`` and ``buckets`` the result is saved as a table bucketed and
    sorted by url, so later joins on url read it without a shuffle; otherwise
    it is written as Parquet files sorted within partitions by url.
    """
    if table and buckets:
        (pages.write.mode("overwrite").option("path", path).bucketBy(buckets, "url").sortBy("url").saveAsTable(table))
    else:
        pages.sortWithinPartitions("url").write.mode("overwrite").parquet(path)


# ------------------------------------------------------------ validation

REASONS = ("http_error", "no_html", "empty", "robot_check", "truncated")


def capture_reason(status: Column | None = None, html: Column | None = None) -> Column:
    """Why a capture is unusable, first that applies; NULL when it is usable."""
    status = F.col("http_status") if status is None else status
    html = F.col("html") if html is None else html
    ends_with_html = html.rlike(r"(?iU)</html>[\s\x{1C}-\x{1F}]*\z")
    return (
        F.when(status.isNull() | (status != 200), F.lit("http_error"))
        .when(html.isNull(), F.lit("no_html"))
        .when(html == "", F.lit("empty"))
        .when(html.contains("validateCaptcha"), F.lit("robot_check"))
        .when(~ends_with_html, F.lit("truncated"))
    )


def validate_captures(captures: DataFrame) -> DataFrame:
    """One row per distinct capture id with its host, usability and reason."""
    checked = one_row_per(
        captures.select(
            "capture_id",
            "url",
            url_host(F.col("url")).alias("host"),
            "captured_at",
            capture_reason().alias("reason"),
        ),
        ["capture_id"],
    )
    return checked.select("capture_id", "url", "host", "captured_at", F.col("reason").isNull().alias("usable"), "reason")


def write_validated(validated: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Split validated captures: unusable ones with reasons, usable capture ids.

    The checked rows are written once to a staging folder under the clean
    output, and both outputs are cut from that copy, so every capture lands
    in exactly one of them even if tasks are retried.
    """
    staging = clean_path.rstrip("/") + "__validated"
    validated.write.mode("overwrite").parquet(staging)
    staged = validated.sparkSession.read.parquet(staging)
    staged.filter(~F.col("usable")).write.mode("overwrite").parquet(quarantine_path)
    staged.filter(F.col("usable")).select("capture_id", "url", "captured_at").write.mode("overwrite").parquet(clean_path)
