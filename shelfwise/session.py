"""Spark session helpers.

Jobs never assume a machine-local folder: anything written to cut lineage
goes to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfwise") -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UTC, no UI).

    On a cluster the session comes from the submitter; this is for local
    runs and tests.  A checkpoint folder is set only when none is configured.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``checkpoint()`` writes to, taken from the session.

    ``spark.checkpoint.dir`` names a folder shared by the cluster.  Only a
    local session without one gets a temporary folder (tests, local runs);
    on a cluster a missing setting is an error, never a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frames made and run inside leave no shuffle files behind.

    Otherwise they stay until the JVM happens to collect garbage, which for jobs of many small rounds is too late.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: rows that a checkpoint file may hold where the number of rows is known
ROWS_A_FILE = 200_000


def checkpointed(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """The frame written once to the checkpoint folder, without the shuffle files that led to it.

    ``rows`` is the most rows it can have, if known: a small frame then takes no more files than there are cores.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    if rows is not None:
        frame = frame.coalesce(max(frame.sparkSession.sparkContext.defaultParallelism, rows // ROWS_A_FILE + 1))
    with brief_shuffles(frame.sparkSession):
        return frame.select("*").checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder, for a job's own state."""
    import uuid

    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
