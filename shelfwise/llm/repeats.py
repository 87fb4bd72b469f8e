"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are equal), at least 24 words and three periods long,
that no neighbouring word extends.  Runs are found at every scale, from one word repeated to pages that recur:

1. Periods are taken by octave.  For the octave's periods a text is cut into overlapping tiles about five times their
   length, one around every boundary, with boundaries as far apart as the octave's smallest period (eight words at
   least).  A run covers a boundary and the whole distance to the next one, so a tile where no two words that far
   apart begin alike holds nothing and is left out.
2. Each tile is solved on its own.  The Z-function of the words after the boundary tells for every period how far
   they repeat, the one of the words before it, read backwards, where that began.
3. The stretches found are shuffled by document and period and stitched where they meet.

Most texts have no tile left, and those never leave the task that reads them.  NULL, empty and blank texts have no
runs.  Rows equal in id and text get equal results; every row has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.texts import id_type, map_batches, spread, text_bytes, utf8, word_codes, written

MIN_WORDS, MIN_PERIODS = 24, 3
#: the least distance between boundaries; runs of all shorter periods are at least two of them longer than the period
LEAST = 8
CHUNK_CHARS = 2_000_000
TILE = "struct<low:int,high:int,stride:int,begin:int,boundary:int,words:array<bigint>>"


def octaves(longest: int) -> list[tuple[int, int, int]]:
    """(first period, one after the last, distance between boundaries) for texts of up to ``longest`` words."""
    out, low = [], 1
    while low * MIN_PERIODS <= longest:
        stride = max(LEAST, low)
        out.append((low, 2 * stride, stride))
        low = 2 * stride
    return out


def open_tiles(codes: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, octave, boundary) of the tiles in which some period may repeat.

    ``codes`` has the words of all texts, ``owner`` the text of each and ``ends`` where each text ends.
    """
    n, sizes = len(codes), np.diff(np.append(0, ends))
    # a code for every eight words in a row
    rolled = np.append(codes, np.zeros(LEAST, np.uint64))
    for step in (1, 2, 4):
        rolled[: len(rolled) - step] = rolled[: len(rolled) - step] * np.uint64(0x9E3779B97F4A7C15) + (rolled[step:] ^ (rolled[step:] >> np.uint64(29)))
    found = []
    for number, (low, high, stride) in enumerate(octaves(int(sizes.max(initial=0)))):
        within = np.arange(n) - (ends - sizes)[owner]
        at = np.flatnonzero((within % stride == 0) & (sizes[owner] - within >= stride + low))
        last = at + stride - LEAST
        alike = np.zeros(len(at), bool)
        for begin in range(0, len(at), max(1, (1 << 20) // high)):
            part = slice(begin, begin + max(1, (1 << 20) // high))
            periods = np.arange(low, high)
            fits = at[part, None] + periods + stride <= ends[owner[at[part]]][:, None]
            there = np.where(fits, at[part, None] + periods, 0)
            same = fits & (rolled[there] == rolled[at[part]][:, None])
            row, column = np.nonzero(same)
            same = rolled[last[part][row] + periods[column]] == rolled[last[part][row]]
            alike[begin + row[same]] = True
        found.append(np.stack([owner[at[alike]], np.full(alike.sum(), number), within[at[alike]]]))
    text, octave, boundary = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.argsort(text, kind="stable")
    return text[order], octave[order], boundary[order]


def z_function(words: list[int]) -> list[int]:
    """How many words from each place on equal those from the start on."""
    n = len(words)
    out, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, out[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        out[i] = k
    return out


def solve(words: list[int], boundary: int, low: int, high: int, stride: int) -> list[tuple[int, int, int]]:
    """(period, begin, end) of the words that equal the one a period later, around the tile's boundary.

    Only periods of the octave that repeat from this boundary to the next are told, and none that a shorter period explains.
    """
    ahead = z_function(words[boundary:])
    periods, explained = [], []
    for q in range(1, min(high, len(ahead))):
        if ahead[q] >= stride and not any(q % b == 0 and ahead[b] + b >= q + stride for b in explained):
            explained.append(q)
            if q >= low:
                periods.append(q)
    if not periods:
        return []
    before = words[:boundary][::-1]
    behind = z_function([*before, -1, *words[: boundary + high][::-1]])[boundary + 1 :]
    top = min(len(words), boundary + high)
    return [(q, boundary - min(boundary, behind[top - boundary - q]), boundary + ahead[q]) for q in periods]


def scan(documents: DataFrame, suspects: bool, id_col: str, text_col: str) -> DataFrame:
    """(_id, _row, _text, _tiles): the rows with tiles that may hold a run, or all others; words are joined by one blank."""

    def start():
        def step(batch):
            starts, owner, codes = word_codes(*text_bytes(batch.column(1)))
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
            text, octave, boundary = open_tiles(codes, owner, ends)
            held = np.bincount(text, minlength=batch.num_rows)
            rows = np.flatnonzero((held > 0) == suspects)
            batch = batch.take(pa.array(rows))
            joined = pa.array([b" ".join(t.split()) for t in utf8(batch.column(1))], pa.binary()).cast(pa.string())
            if not suspects:
                return [batch.column(0), batch.column(2), joined, pa.nulls(len(rows), tile_type)]
            low, high, stride = np.array(octaves(int(np.diff(ends, prepend=0).max(initial=MIN_WORDS)))).T[:, octave]
            begin = np.maximum(0, boundary - stride)
            size = np.minimum(np.diff(ends, prepend=0)[text], boundary + 2 * stride + high) - begin
            words = codes.view(np.int64)[spread((ends - np.diff(ends, prepend=0))[text] + begin, size)]
            numbers = [pa.array(x.astype(np.int32)) for x in (low, high, stride, begin, boundary - begin)]
            words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(words))
            tiles = pa.StructArray.from_arrays([*numbers, words], fields=list(tile_type.value_type))
            return [batch.column(0), batch.column(2), joined, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held[rows])), pa.int32()), tiles)]

        return step

    tile_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("low", "high", "stride", "begin", "boundary")] + [("words", pa.list_(pa.int64()))]))
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(id_col, text_col).alias("_row"))
    return map_batches(rows, f"_id {id_type(documents, id_col)}, _row bigint, _text string, _tiles array<{TILE}>", start, CHUNK_CHARS)


def stitched(tiles: DataFrame) -> DataFrame:
    """(_id, _row, runs): the runs of every text that has one, by start, then period."""

    def start():
        def step(batch):
            row, found = [], []
            for i, t in enumerate(batch.column(2).to_pylist()):
                for q, begin, end in solve(t["words"], t["boundary"], t["low"], t["high"], t["stride"]):
                    row.append(i)
                    found.append((q, t["begin"] + begin, t["begin"] + end))
            periods, begins, ends = np.array(found, np.int64).reshape(-1, 3).T
            return [batch.column(0).take(pa.array(row, pa.int64())), batch.column(1).take(pa.array(row, pa.int64())), periods, begins, ends]

        return step

    pieces = map_batches(tiles, f"_id {id_type(tiles, '_id')}, _row bigint, period bigint, begin bigint, end bigint", start)
    order = Window.partitionBy("_id", "_row", "period").orderBy("begin")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_opens", (F.col("begin") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("_run", F.sum("_opens").over(order))
    runs = pieces.groupBy("_id", "_row", "period", "_run").agg(F.min("begin").alias("start"), (F.max("end") - F.min("begin") + F.col("period")).alias("length"))
    runs = runs.filter((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_PERIODS * F.col("period")))
    return runs.groupBy("_id", "_row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


@F.arrow_udf(StringType())
def without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the words that repeat those of a run's first period."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        words = np.array(text.split(" "), object)
        change = np.zeros(len(words) + 1, np.int64)
        for run in own:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        out.append(" ".join(words[np.cumsum(change[:-1]) == 0]))
    return pa.array(out, pa.string())


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every row.

    ``runs`` lists (start, period, length) in words, by start, then period.  ``collapsed`` is the text with its words
    joined by one blank, each run cut down to its first period; it is empty where there are no words.
    """
    suspects = written(scan(documents, True, id_col, text_col))
    runs = stitched(suspects.select("_id", "_row", F.explode("_tiles").alias("_tile")))
    suspects = suspects.select("_id", "_row", "_text")
    found = suspects.join(runs.select(F.col("_id").alias("_of"), F.col("_row").alias("_of_row"), "runs"), (F.col("_row") == F.col("_of_row")) & F.col("_id").eqNullSafe(F.col("_of")), "left")
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    found = found.withColumn("runs", F.coalesce("runs", none))
    plain = scan(documents, False, id_col, text_col).select(F.col("_id").alias(id_col), none.alias("runs"), F.col("_text").alias("collapsed"))
    return plain.unionByName(found.select(F.col("_id").alias(id_col), "runs", without_repeats("_text", "runs").alias("collapsed")))


def run_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one with the most repeats, and fingerprints of all runs and of the collapsed text.

    The run with the greatest length over period is told (of equal ones the first, then the one of shorter period), NULL where
    there is none.  ``exponent_milli`` is that quotient in thousandths.  ``runs_sha256`` covers a line ``start,length,period`` for every run.
    """
    found = periodic_runs(documents, id_col, text_col)
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("by"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumns({"_top": F.array_max(ranked), "_lines": F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))})
    return found.select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_top.start")).alias("start"), F.col("_top.length").alias("length"), (-F.col("_top.period")).alias("period"),
        F.floor(1000 * F.col("_top.length") / -F.col("_top.period")).alias("exponent_milli"), F.sha2("_lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
