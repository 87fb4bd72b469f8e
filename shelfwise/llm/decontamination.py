"""Finding documents that hold passages of benchmark items, by SimHash over item-sized windows.

1. A window of a document is a candidate when it is as long as an item and shares a five-word shingle with one
   at the same place, so that windows of similarity 0 are never built.
2. Windows and items get a 64-bit SimHash of their words.  The bits are cut into six blocks.  Two fingerprints
   that differ in at most ``RADIUS`` = 17 bits have a block that differs in at most two.  One bit is changed on each
   side, so an equi-join of the windows' blocks and their one-bit neighbours with those of the items finds all of them.
3. Pairs within the radius are verified by the exact Jaccard similarity of their shingles, plain and weighted; the
   greater one counts.  In the weighted one shingles that many items share weigh less, so an item is also found
   by what only it says; the plain one finds near copies of items that have most of their text in common.

Words are compared in lower case without punctuation.  Everything is DataFrame operations.  Items of fewer
than five words and NULL texts match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import kept

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 17
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: broadcast the items' shingles up to this number; beyond it Spark joins by shuffling
BROADCAST_SHINGLES = 2_000_000
PUNCTUATION = ".,;:!?\"'()[]"


def words_of(text: Column) -> Column:
    """Words in lower case, without punctuation."""
    plain = F.translate(F.lower(text), "\n\t\r\x0b\x0c" + PUNCTUATION, "     ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def shingle_hashes(words: Column) -> Column:
    """A hash of every run of five words, in order; empty for fewer words."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))


def simhash(words: Column) -> Column:
    """64 bits: each tells whether most of the words' hashes have it."""

    def surplus(bit: Column) -> Column:
        return F.aggregate(words, F.lit(0), lambda n, w: n + F.when(F.getbit(F.xxhash64(w), bit) == 1, 1).otherwise(-1))

    powers = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)])
    bits = F.transform(powers, lambda power, bit: F.when(surplus(bit) > 0, power).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda code, bit: code.bitwiseOR(bit))


def blocks(code: Column) -> Column:
    """(block number, its bits), and every value that differs in one bit."""
    out = []
    for k, (at, width) in enumerate(BLOCKS):
        value = F.shiftrightunsigned(code, at).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        out += [F.struct(F.lit(k).alias("block"), value.bitwiseXOR(F.lit(flip)).alias("bits")) for flip in (0, *(1 << b for b in range(width)))]
    return F.array(*out)


def item_matches(documents: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id: str, item_text: str) -> DataFrame:
    """(_id, _row, _item, similarity) of every window and item whose similarity is 0.8 or more; ``_row`` is a hash of id and text."""
    item = items.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text")).distinct()
    item = item.select("_item", F.xxhash64("_item", "_text").alias("_item_row"), words_of(F.col("_text")).alias("_words")).filter(F.size("_words") >= SHINGLE)
    item = kept(item.withColumns({"_size": F.size("_words"), "_set": shingle_hashes(F.col("_words")), "_code": simhash(F.col("_words"))}))
    shingles = item.select("_size", F.posexplode("_set").alias("_at", "_shingle")).distinct()
    few = shingles.count() <= BROADCAST_SHINGLES

    # candidate windows: where a document's shingle lies in an item of that size
    own = documents.select(F.col(id_col).alias("_id"), F.xxhash64(id_col, text_col).alias("_row"), words_of(F.col(text_col)).alias("_words"))
    placed = own.select("_id", "_row", F.size("_words").alias("_n"), F.posexplode(shingle_hashes(F.col("_words"))).alias("_pos", "_shingle"))
    begin = F.greatest(F.lit(0), F.least(F.col("_pos") - F.col("_at"), F.col("_n") - F.col("_size")))
    windows = placed.join(F.broadcast(shingles) if few else shingles, "_shingle").select("_id", "_row", begin.alias("_begin"), "_size").distinct()
    windows = windows.groupBy("_id", "_row").agg(F.collect_set(F.struct("_begin", "_size")).alias("_windows"))

    held = own.join(windows.select(F.col("_row").alias("_of"), F.col("_id").alias("_of_id"), "_windows"), (F.col("_row") == F.col("_of")) & F.col("_id").eqNullSafe(F.col("_of_id")))
    cut = held.select("_id", "_row", "_words", F.explode("_windows").alias("_place"))
    cut = cut.select("_id", "_row", F.col("_place._size").alias("_size"), F.slice("_words", F.col("_place._begin") + 1, F.col("_place._size")).alias("_cut")).distinct()
    coded = kept(cut.select("_id", "_row", "_size", shingle_hashes(F.col("_cut")).alias("_window"), simhash(F.col("_cut")).alias("_window_code")))

    # only fingerprints are joined; a pair may meet in several blocks
    coded = coded.withColumn("_of", F.xxhash64("_row", "_size", "_window"))
    left = coded.select("_of", "_size", "_window_code", F.explode(blocks(F.col("_window_code"))).alias("_key"))
    right = item.select("_item_row", "_size", "_code", F.explode(blocks(F.col("_code"))).alias("_key"))
    near = left.join(right, ["_key", "_size"]).filter(F.bit_count(F.col("_window_code").bitwiseXOR(F.col("_code"))) <= RADIUS)
    near = near.select("_of", "_item_row").distinct()

    # a shingle weighs one over the number of items that hold it; one that no item holds weighs 1
    shared = item.select("_item_row", F.explode(F.array_distinct("_set")).alias("_shingle"))
    weight = shared.join(shared.groupBy("_shingle").agg((1 / F.count("*")).alias("_weight")), "_shingle")
    weighed = weight.groupBy("_item_row").agg(F.map_from_entries(F.collect_list(F.struct("_shingle", "_weight"))).alias("_weights"))

    def mass(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda n, h: n + F.coalesce(F.try_element_at("_weights", h), F.lit(1.0)))

    both = near.join(coded, "_of").join(item.select("_item", "_item_row", "_set").join(weighed, "_item_row"), "_item_row")
    common, joint = F.array_intersect("_window", "_set"), F.array_union("_window", "_set")
    similarity = F.greatest(F.size(common) / F.size(joint), mass(common) / mass(joint))
    return both.select("_id", "_row", "_item", similarity.alias("similarity")).filter(F.col("similarity") >= SIMILARITY)


def contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item id, similarity) of every document and item of which it holds a window of similarity 0.8 or more.

    Repeated rows count once, also those of ``items``; NULL ids are values like others.
    """
    found = item_matches(documents, items, id_col, text_col, item_id, item_text)
    found = found.groupBy("_id", "_item").agg(F.max("similarity").alias("similarity"))
    return found.select(F.col("_id").alias(id_col), F.col("_item").alias(item_id), "similarity")


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no passage of an item, with all their columns.

    Rows go by id and text together, so a clean text stays where its id is repeated or missing.
    """
    found = item_matches(documents, items, id_col, text_col, item_id, item_text).select("_row").distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_all"), F.xxhash64(id_col, text_col).alias("_row"))
    return rows.join(found, "_row", "left_anti").select("_all.*")
