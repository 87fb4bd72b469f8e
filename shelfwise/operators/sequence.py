"""Per-key sequences that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task;
a product URL re-captured millions of times would then sort in one task.
:func:`previous_non_null` splits each key's rows into time buckets, works
within (key, bucket), and carries the last value across buckets through a
small per-bucket table, so the largest unit of work is one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_non_null(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    bucket: Column,
    out: str = "prev_value",
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` before each row within ``key`` by ``order``.

    ``bucket`` must be monotone in ``order`` (a time truncation of the first
    order column).  Rows with equal keys and orders keep a deterministic
    order when ``order`` ends with a unique column.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    within = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_bucket", F.last(value, ignorenulls=True).over(within))

    ordering = F.struct(*order)
    last_in_bucket = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(key, b)
        .agg(F.max_by(value, ordering).alias("_last"))
    )
    buckets = rows.select(key, b).distinct().join(last_in_bucket, [key, b], "left")
    across = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(key, b, F.last("_last", ignorenulls=True).over(across).alias("_carry"))

    joined = rows.join(carry, [key, b], "left")
    return joined.withColumn(out, F.coalesce("_prev_in_bucket", "_carry")).drop(b, "_prev_in_bucket", "_carry")


def competition_rank(df: DataFrame, value: str, name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Standard competition rank of ``value`` descending (ties share a rank, gaps follow).

    Rank is 1 + the number of rows with a greater value.  It is computed on
    the histogram of distinct values, split into value ranges at approximate
    quantiles (a list of at most ``buckets`` boundaries on the driver): each
    range sums its own rows in a window partitioned by range, and adds the
    rows of all higher ranges from a table of one total per range.  No
    window runs over the whole table.  NULL values rank after all others.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.groupBy(value).agg(F.count("*").alias("_n"))
    known = hist.filter(F.col(value).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(x for x in known.approxQuantile(value, probs, 0.001) if x is not None))
    range_no = F.lit(0)
    for cut in cuts:
        range_no = range_no + (F.col(value) > F.lit(cut)).cast("int")
    ranged = known.withColumn("_range", range_no)
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    # one row per range: a bounded window
    higher = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_range", F.coalesce(F.sum("_total").over(higher), F.lit(0)).alias("_carry"))
    within = Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(carry, "_range")
    ranks = ranks.select(value, (F.col("_carry") + F.col("_within") + 1).cast("int").alias(name))
    all_known = known.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_all"))
    null_rank = all_known.select(F.lit(None).cast(df.schema[value].dataType).alias(value), (F.col("_all") + 1).cast("int").alias(name))
    ranks = ranks.unionByName(null_rank).withColumnRenamed(value, "_v")
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_v"))).drop("_v")
