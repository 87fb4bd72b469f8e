"""Stage datasets: intermediate and report tables, partitioned by their keys.

A stage is written with ``partitionBy`` and dynamic partition overwrite:
each written partition (a keyword, a country and keyword, a category) is
replaced as a whole when the job commits, others are left alone, and a
failed job leaves the previous partitions in place.

A seed that produced no rows still has to replace its old partition.  The
writer therefore adds one *marker row* per empty partition, with every
non-key column NULL and ``_marker`` true; :func:`read_stage` drops marker
rows, so readers see the empty partition.

File systems take folder names of 255 bytes at most.  A longer key is stored in a
folder named after its beginning and its hash, and whole in a column of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_marker"
SOURCE_FILE = "source_file"
#: before a key's name: the column that holds the keys too long for a folder name
WHOLE = "_whole_"
NAME_BYTES = 255


def with_empty_partitions(rows: DataFrame, partitions: DataFrame, by: list[str]) -> DataFrame:
    """Add a marker row for each key in ``partitions`` that has no row in ``rows``."""
    missing = partitions.select(*by).distinct().join(rows.select(*by).distinct(), by, "left_anti")
    fill = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in by]
    markers = missing.select(*by, *fill, F.lit(True).alias(MARKER))
    return rows.withColumn(MARKER, F.lit(False)).unionByName(markers.select(*rows.columns, MARKER))


def with_folder_names(df: DataFrame, by: list[str]) -> DataFrame:
    """Text keys as they can name folders; those too long for it stand in a column of their own too."""
    for c in by:
        if df.schema[c].dataType == T.StringType():
            # Spark writes these characters as three in a folder name
            name = F.regexp_replace(c, r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", "%00")
            long = F.octet_length(name) > NAME_BYTES - len(c.encode()) - 1
            short = F.concat(F.left(c, F.lit(30)), F.lit("~"), F.sha2(c, 256))
            df = df.withColumn(WHOLE + c, F.when(long, F.col(c))).withColumn(c, F.when(long, short).otherwise(F.col(c)))
    return df


def with_whole_keys(df: DataFrame) -> DataFrame:
    """The keys as they were before :func:`with_folder_names`."""
    for whole in [c for c in df.columns if c.startswith(WHOLE)]:
        key = whole.removeprefix(WHOLE)
        if df.schema[key].dataType == T.StringType():  # keys read as numbers are short
            df = df.withColumn(key, F.coalesce(whole, key))
        df = df.drop(whole)
    return df


def whole_key_fields(by: list[str]) -> list[T.StructField]:
    return [T.StructField(WHOLE + c, T.StringType()) for c in by]


def write_stage(
    df: DataFrame,
    path: str,
    by: list[str],
    fmt: str = "parquet",
    partitions: DataFrame | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by ``by``, replacing exactly the partitions written.

    ``partitions`` lists keys that must be replaced even when they have no
    rows (seeds without hits).  ``sort_by`` orders rows inside each file.
    """
    out = with_empty_partitions(df, partitions, by) if partitions is not None else df
    out = with_folder_names(out, by)
    # few files per output partition; AQE splits a hot partition (one keyword) over several tasks
    out = out.hint("rebalance", *by)
    if sort_by:
        out = out.sortWithinPartitions(*by, *sort_by)
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    keep_markers: bool = False,
    text_keys: list[str] | None = None,
) -> DataFrame:
    """Read a stage folder, keeping each row's file of origin in ``source_file``.

    ``file_glob`` restricts the files read (``*.parquet``); partition columns
    are discovered from the folder names.  Marker rows and rows of editor
    lock files (``~$...``) are dropped.  ``text_keys`` names partition columns
    that are text even where every value looks like a number (keyword ``007``).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.load(path)
    if text_keys and schema is None:
        typed = [T.StructField(f.name, T.StringType() if f.name in text_keys else f.dataType) for f in df.schema]
        typed += [f for f in whole_key_fields(text_keys) if f.name not in df.columns]  # a stage may have files without them
        df = reader.schema(T.StructType(typed)).load(path)
    df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    # editor lock files ("~$name") sit beside the data files and are never data
    df = df.filter(~F.col("_metadata.file_name").startswith("~$"))
    if MARKER in df.columns:
        if not keep_markers:
            df = df.filter(~F.coalesce(F.col(MARKER), F.lit(False)))
        df = df.drop(MARKER)
    return with_whole_keys(df)


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> DataFrame:
    """Fail with a clear message when a stored stage lacks required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {df.columns}")
    return df
