"""Quality rules that vote, weighed by weak supervision.

Every rule votes for a document, against it, or abstains.  Expectation-maximisation over all documents
estimates how often each rule is right, given that the truth is hidden, and a document is judged by its
posterior probability of being good.  Rules see only counts, so documents with the same votes are alike:
Spark counts the vote patterns (at most 3 to the power of the number of rules) and the estimation works on
those counts alone.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import id_type, kept, map_batches, texts_of, utf8

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SYMBOL_RUNS = re.compile(rb"[#*$%&|<>]+").findall
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_same_next", "n_stops", "n_symbol_runs")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text, the first one included."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        mixed = (mixed ^ codes[k : len(codes) - window + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; words are runs of anything but ASCII white space."""
    words = text.split()
    if not words:
        return (0,) * len(COUNTS)
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(joined.decode()),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        sum(map(bytes.__eq__, words[1:], words)),
        joined.count(b".") + joined.count(b"?"),
        len(SYMBOL_RUNS(text)),
    )


def count_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, the columns of ``COUNTS``) of every row; a NULL text has none of anything."""

    def start():
        def step(batch):
            counts = np.array([text_counts(t) for t in utf8(batch.column(1))], np.int64)
            return [batch.column(0), *counts.T]

        return step

    fields = ", ".join(f"{c} bigint" for c in COUNTS)
    return map_batches(texts_of(documents, id_col, text_col), f"{id_col} {id_type(documents, id_col)}, {fields}", start)


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains.

    Estimation trusts what several rules agree on, so each kind of fault has more than one rule that sees it.
    """
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")

    chars = F.greatest(F.col("word_chars"), F.lit(1))
    per_word = F.col("word_chars") / words
    return {
        "length": rule(F.col("n_words") >= 50, F.col("n_words") < 20),
        "word_length": rule(per_word.between(3, 10), (per_word < 2) | (per_word > 15)),
        "symbols": rule(F.col("n_symbols") / words < 0.02, F.col("n_symbols") / words > 0.2),
        "symbol_share": rule(F.col("n_symbols") / chars < 0.005, F.col("n_symbols") / chars > 0.05),
        "symbol_runs": rule(F.col("n_symbol_runs") / words < 0.02, F.col("n_symbol_runs") / words > 0.15),
        "lines": rule(F.col("n_dup_lines") == 0, F.col("n_dup_lines") / lines > 0.3),
        "repeats": rule(F.col("n_repeat_words") / words < 0.05, F.col("n_repeat_words") / words > 0.3),
        "capitals": rule(F.col("n_upper") / words < 0.1, F.col("n_upper") / words > 0.4),
        "stutter": rule(F.col("n_same_next") / words < 0.05, F.col("n_same_next") / words > 0.2),
        "sentences": rule(F.col("n_stops") / words > 0.01, (F.col("n_stops") == 0) & (F.col("n_words") >= 50)),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good of each vote pattern, by expectation-maximisation.

    Hidden truth, and for each rule and truth how often it votes good, bad or abstains.  The first guess trusts every
    vote against; weak prior counts in favour of right votes keep the two truths from changing places.
    """
    if not len(patterns):
        return np.empty(0)
    total = counts.sum()
    chosen = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)  # pattern, rule, vote
    good = 1.0 / (1.0 + np.exp(4.0 * (patterns == -1).sum(1) - 2.0))
    prior = 0.01 * total * np.array([[0.1, 0.3, 0.6], [0.6, 0.3, 0.1]]) + 0.1  # truth good, truth bad
    for _ in range(rounds):
        weight = np.stack([good, 1.0 - good]) * counts
        tables = np.einsum("tp,prv->trv", weight, chosen) + prior[:, None, :]
        tables /= tables.sum(2, keepdims=True)
        share = (weight.sum(1) + 0.01 * total) / (1.02 * total)
        belief = np.log(share)[:, None] + np.einsum("trv,prv->tp", np.log(tables), chosen)
        new = 1.0 / (1.0 + np.exp(np.clip(belief[1] - belief[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, the columns of ``COUNTS``, the posterior ``quality``) of every row."""
    rules = votes()
    pattern = F.lit(0)
    for vote in rules.values():
        pattern = pattern * 3 + vote + 1
    counted = kept(count_texts(documents, id_col, text_col).withColumn("_pattern", pattern.cast("int")))
    rows = counted.groupBy("_pattern").count().collect()  # at most 3 ** rules
    codes = np.array([r[0] for r in rows], np.int64)
    powers = 3 ** np.arange(len(rules) - 1, -1, -1)
    good = estimate(codes[:, None] // powers % 3 - 1, np.array([r[1] for r in rows], float))
    belief = documents.sparkSession.createDataFrame([(int(c), float(g)) for c, g in zip(codes, good, strict=True)], "_pattern int, quality double")
    return counted.join(F.broadcast(belief), "_pattern", "left").drop("_pattern")
