"""From raw documents to packed training sequences, one written table per stage.

``run(spark, folder)`` applies ``STAGES`` in order.  Every stage gets the documents that the one before kept, writes its
result as Parquet under the session's checkpoint folder and hands on what it reads back.

Stages reject rows by id and text together: where an id is repeated or NULL, a clean text stays although another one of
that id goes.  Columns beyond those of ``documents`` are kept up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import one_of_each
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality_model import learn_quality, score_quality
from shelfwise.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents whose learned quality score is under 0.5."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = score_quality(docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text"), model, "_row")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_all"), F.xxhash64("doc_id", "text").alias("_row"))
    return rows.join(scores.filter("score < 0.5").select("_row").distinct(), "_row", "left_anti").select("_all.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has already are cut from the texts; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    target = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
