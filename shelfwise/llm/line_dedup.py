"""Removing runs of lines that repeat text from earlier on, by winnowing.

A passage is the shortest run of lines with at least ``words`` words that begins at some line, or that ends at
some line.  Together the two kinds reach every line of a repeated run, from its first to its last.

1. Winnowing selects the line with the smallest hash of every passage as its fingerprint, so equal passages always
   share one.  The fingerprints' positions are joined, and one that lies in a single place ends there.
2. From a fingerprint that lies in several places the match extends both ways: the lines before it and those behind
   it, in their order, have to be the same up to the ends of the passage.
3. Passages that have occurred before, in an earlier document or further up, are deleted, and overlapping ones join into
   one run.  The first occurrence stays, so no line vanishes from the collection.

Everything is DataFrame operations on line hashes; no group of equal lines is ever held together.

Documents are ordered by id, NULL first, rows of one id by a hash of their text; rows equal in both are one
document and get the same result.  A NULL text stays NULL, a text whose lines all go becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.llm.texts import kept

WORDS = 50


def row_hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def line_passages(documents: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(_id, _row, first, last, mark, place, around): every passage with its fingerprint, where that lies, and a hash of the lines around it."""
    lines = documents.select(
        F.col(id_col).alias("_id"), row_hash(id_col, text_col).alias("_row"), F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line")
    ).distinct()
    lines = lines.select("_id", "_row", "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"\S+")).alias("n")).filter("n > 0")
    order = Window.partitionBy("_id", "_row").orderBy("pos")
    lines = lines.withColumns({"upto": F.sum("n").over(order), "number": F.row_number().over(order)}).withColumn("before", F.col("upto") - F.col("n"))

    def passage(run: WindowSpec) -> Column:
        return F.struct(
            F.first("pos").over(run).alias("first"), F.last("pos").over(run).alias("last"), F.first("number").over(run).alias("number"),
            F.collect_list("hash").over(run).alias("lines"), F.sum("n").over(run).alias("n"),
        )

    # less than `words` words lie between the line and any other of its passage: exactly the lines needed
    place = Window.partitionBy("_id", "_row")
    begun, ended = passage(place.orderBy("before").rangeBetween(0, words - 1)), passage(place.orderBy("upto").rangeBetween(1 - words, 0))
    found = lines.select("_id", "_row", F.col("n").alias("_own"), begun.alias("_begun"), ended.alias("_ended"))
    # a passage that is too short without its last line is also the one that begins at its first
    new = F.col("_ended.n") - F.col("_own") >= words
    found = found.select("_id", "_row", F.explode(F.array("_begun", F.when(new, F.col("_ended")))).alias("_passage")).filter(F.col("_passage.n") >= words)
    found = found.select("_id", "_row", "_passage.*", F.array_min("_passage.lines").alias("mark"))
    found = found.withColumn("at", F.array_position("lines", F.col("mark")).cast("int"))
    before, behind = F.slice("lines", F.lit(1), F.col("at") - 1), F.slice("lines", F.col("at") + 1, F.size("lines"))
    return found.select("_id", "_row", "first", "last", "mark", (F.col("number") + F.col("at")).alias("place"), F.xxhash64("at", before, behind).alias("around"))


def repeated_runs(documents: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(_id, _row, runs): the lines to delete of each document, as disjoint ranges of line numbers."""
    passages = kept(line_passages(documents, words, id_col, text_col))
    place = F.struct("_id", "_row", "place")
    shared = passages.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b"))
    matched = passages.join(shared.filter(~F.col("a").eqNullSafe(F.col("b"))).select("mark"), "mark", "left_semi")
    origin = matched.groupBy("mark", "around").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).filter(F.col("origin") < F.col("latest"))
    later = matched.join(origin, ["mark", "around"]).filter(place > F.col("origin")).select("_id", "_row", "first", "last")
    order = Window.partitionBy("_id", "_row").orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("_opens", (F.col("first") > F.coalesce(reached, F.lit(-1)) + 1).cast("int")).withColumn("_run", F.sum("_opens").over(order))
    runs = runs.groupBy("_id", "_row", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("_id", "_row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(documents: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, later repeats of passages of ``words`` words or more cut out of the text.

    ``removed_lines`` tells how many lines went; a column of that name in the input is replaced.
    """
    runs = repeated_runs(documents, words, id_col, text_col)
    columns = [c for c in documents.columns if c != "removed_lines"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_all"), F.col(id_col).alias("_of"), F.col(text_col).alias("_text"), row_hash(id_col, text_col).alias("_hash"))
    joined = rows.join(runs, (F.col("_hash") == F.col("_row")) & F.col("_of").eqNullSafe(F.col("_id")), "left")
    stays = F.filter(F.split("_text", "\n", -1), lambda line, i: ~F.exists("runs", lambda r: (i >= r["first"]) & (i <= r["last"])))
    text = F.when(F.col("runs").isNull(), F.col("_text")).otherwise(F.array_join(stays, "\n"))
    removed = F.aggregate(F.coalesce("runs", F.array()), F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(*(text.alias(c) if c == text_col else F.col(f"_all.`{c}`") for c in columns), removed.alias("removed_lines"))
