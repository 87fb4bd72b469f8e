"""Judging urls: rules on host and path first, a learned model for urls that no rule covers.

The model is a logistic regression over hashed character n-grams of host and path, trained on a small table
of labelled urls (at most ``MOST_LABELS`` of each verdict, chosen by a hash of the url).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.linear import fit_logistic, gram_shares, margins
from shelfwise.llm.texts import id_type, map_batches, sample_by_class, sigmoid, text_bytes

MOST_LABELS = 3_000
GRAM, WIDTH = 4, 1024
CHUNK_ROWS = 2_000
ALLOW, BLOCK = "allow", "block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host with A-Z in lower case; both empty for NULL or without ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, found, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, found, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path prefix``) that covers a url; subdomains are covered too.  NULL if none does."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits wins
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        choice = F.when(fits, F.lit(rule)).otherwise(choice)
    return choice


def _grams(host: pa.Array, path: pa.Array) -> np.ndarray:
    """N-gram rows of host and path side by side, each marked at its ends."""
    sides = [pa.array([f"^{x or ''}$" for x in side.to_pylist()]) for side in (host, path)]
    return np.hstack([gram_shares(*text_bytes(s), GRAM, WIDTH) for s in sides]) / np.float32(2**0.5)


def learn_urls(labelled: DataFrame, url_col: str = "url", verdict_col: str = "verdict") -> np.ndarray | float:
    """Weights of the model from a table of urls with verdicts ``allow`` or ``block``.

    With one verdict only, or none, that constant chance of blocking (0.5 for none) is returned instead.
    """
    host, path = url_parts(F.col(url_col))
    parts = labelled.select(host.alias("host"), path.alias("path"), F.col(verdict_col).alias("verdict")).filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
    rows = sorted(map(tuple, sample_by_class(parts.withColumn("_key", F.concat("host", "path")), "_key", "verdict", MOST_LABELS).select("host", "path", "verdict").collect()))
    y = np.array([[r[2] == BLOCK] for r in rows])
    if not len(rows) or y.all() or not y.any():
        return float(y.mean()) if len(rows) else 0.5
    return fit_logistic(_grams(pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows])), y)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: np.ndarray | float, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, block_score) of every row.

    ``verdict`` is the rule's where one fits, else ``block`` when the model's ``block_score`` is over 0.5.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(id_col, host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def score(host: pa.Array, path: pa.Array) -> np.ndarray:
            return np.full(len(host), model) if isinstance(model, float) else sigmoid(margins(_grams(host, path), model))[:, 0]

        def step(batch):
            chunks = range(0, batch.num_rows, CHUNK_ROWS)
            scores = np.concatenate([score(batch.column(1)[i : i + CHUNK_ROWS], batch.column(2)[i : i + CHUNK_ROWS]) for i in chunks])
            return [*batch.columns, scores.astype(float)]

        return step

    scored = map_batches(parts, f"{id_col} {id_type(pages, id_col)}, host string, path string, rule string, block_score double", start)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    learned = F.when(F.col("block_score") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return scored.select(id_col, "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "block_score")
