"""Near-duplicate texts: an n-gram Jaccard join with Bayesian candidate pruning.

Two texts are similar when the Jaccard index of their sets of five-word shingles is 0.8 or more.

1. Texts of equal words are one node, so copies cost nothing beyond their first scan.
2. Each node gets ``BANDS x ROWS`` MinHash values.  Nodes that agree in a band share a bucket; at similarity 0.8 a
   pair shares none with probability 7e-5.
3. Within a bucket MinHash values are compared a few at a time, and a pair is dropped as soon as the posterior
   probability that its similarity reaches 0.8 falls below ``TOLERANCE``.  Nodes that the other pairs connect are a
   group, so a bucket passes on only as many pairs as connect its members.
4. All texts of a group are compared with each other exactly, by their shingles.  Only the number of similar texts and
   the closest one leave the comparison, never all pairs.  Texts that similarity connects are a class.

Large buckets and groups are cut into blocks of which every two meet in a task of their own, so no task holds a whole one.

Texts of one to four words have one shingle, all their words.  Texts without words (NULL, empty, blank) are
similar to nothing, each is a class of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import id_type, kept, map_batches, runs, text_bytes, word_codes
from shelfwise.operators.components import component_labels

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
TOLERANCE = 1e-4
STEP = 12
CHUNK_CHARS = 500_000
#: members of a bucket, and shingles of a group, that one block holds
BUCKET_BLOCK, GROUP_BLOCK = 10_000, 1_000_000
#: what a text counts in a block beside its shingles, so that blocks of short texts are not too many texts
TEXT_WEIGHT = 500
#: shingles in more texts than this are counted by matrix products
FEW = 32
#: rows of two keys each that are sent to every worker at most; more are shuffled
SENT_ROWS = 500_000

_draw = np.random.default_rng(3)
FACTORS = _draw.integers(1, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 2**32, BANDS * ROWS, np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose result looks random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle codes of all texts in order, where each text's begin and the last end, two sums that tell texts apart)."""
    _, owner, codes = word_codes(data, bounds)
    words = np.bincount(owner, minlength=len(bounds) - 1)
    first = np.cumsum(words) - words
    codes = mixed(codes)
    within = np.arange(len(codes)) - np.repeat(first, words)
    sums = np.stack([words.astype(np.uint64), np.zeros(len(words), np.uint64)])
    full = words > 0
    if len(codes):
        for k, salt in enumerate((0x632BE59BD9B4E019, 0x2545F4914F6CDD1D)):
            placed = mixed(codes + (within.astype(np.uint64) + np.uint64(1)) * np.uint64(salt))
            sums[k, full] = np.add.reduceat(placed, first[full])
    ahead = np.append(codes, np.zeros(SHINGLE, np.uint64))
    rolled = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE):
        rolled = mixed(rolled + ahead[k : k + len(codes)])
    for n in range(1, SHINGLE):  # a text under five words has one shingle, all its words
        at = first[words == n]
        whole = np.zeros(len(at), np.uint64)
        for k in range(n):
            whole = mixed(whole + codes[at + k])
        rolled[at] = whole
    keep = (within + SHINGLE <= np.repeat(words, words)) | (within == 0)
    return rolled[keep], np.append(0, np.cumsum(np.where(full, np.maximum(words - SHINGLE + 1, 1), 0))), sums


def signatures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(_id, _row, _node, _size, _marks, _bands) of every row; ``_node`` and ``_marks`` are NULL for texts without words.

    ``_size`` is the number of shingles, ``_marks`` holds one byte of every MinHash value and ``_bands`` a hash of each band.
    """

    def start():
        def step(batch):
            nodes, marks, sizes, bands = [], [], [], []
            for a, b in runs([len(t or "") for t in batch.column(2).to_pylist()], CHUNK_CHARS):
                codes, cuts, sums = shingles(*text_bytes(batch.column(2)[a:b]))
                filled = np.flatnonzero(np.diff(cuts))
                least = np.zeros((b - a, BANDS * ROWS), np.uint32)
                short = (codes >> np.uint64(32)).astype(np.uint32)
                if len(short):
                    for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
                        least[filled, k] = np.minimum.reduceat(short * factor + shift, cuts[filled])
                has = np.diff(cuts) > 0
                nodes += [sums[:, i].tobytes() if has[i] else None for i in range(b - a)]
                marks += [(least[i] >> 8).astype(np.uint8).tobytes() if has[i] else None for i in range(b - a)]
                sizes.append(np.diff(cuts))
                band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (b - a, 1))
                for k in range(ROWS):
                    band = mixed(band + least[:, k::ROWS])
                bands.append(band.view(np.int64).ravel())
            places = pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32())
            return [
                batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), np.concatenate(sizes).astype(np.int64), pa.array(marks, pa.binary()),
                pa.ListArray.from_arrays(places, pa.array(np.concatenate(bands))),
            ]

        return step

    rows = documents.select(F.col(id_col).alias("_id"), F.xxhash64(id_col, text_col).alias("_row"), F.col(text_col).alias("_text"))
    return map_batches(rows, f"_id {id_type(documents, id_col)}, _row bigint, _node binary, _size bigint, _marks binary, _bands array<bigint>", start)


def fewest_matches(compared: int, share: float = SIMILARITY) -> int:
    """The fewest equal values among ``compared`` at which an expected ``share`` of them is not yet ruled out, given a uniform prior."""
    chance = 0.0
    for m in range(compared + 1):
        ways = lgamma(compared + 2) - lgamma(m + 1) - lgamma(compared + 2 - m)
        chance += exp(ways + m * log(share) + (compared + 1 - m) * log(1 - share))
        if chance >= TOLERANCE:
            return m
    return compared


def connected(count: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of the component of each of ``count`` members.

    ``near(some, others)`` tells which of the others are linked with any of some.  Members that are placed already are
    not compared again, so a family of near copies takes few comparisons.
    """
    first, rest = np.zeros(count, np.int64), np.arange(count)
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        first[front] = root
        while len(front) and len(rest):
            linked = near(front, rest)
            front, rest = rest[linked], rest[~linked]
            first[front] = root
    return first


def stretches(keys: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal keys begins and ends."""
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True))


def prune(members: DataFrame) -> DataFrame:
    """(src, dst): pairs that connect the members of a bucket whose ``_marks`` leave a chance of similarity 0.8."""
    needed = [(n, fewest_matches(n)) for n in range(STEP, BANDS * ROWS + 1, STEP)]

    def likely(marks: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        found = np.zeros(len(others), bool)
        width = max(1, 200_000 // len(others))
        for k in range(0, len(some), width):
            left, part = np.flatnonzero(~found), some[k : k + width]
            x, y = np.repeat(part, len(left)), np.tile(left, len(part))
            equal = np.zeros(len(x), np.int64)
            for n, least in needed:
                equal += (marks[x, n - STEP : n] == marks[others[y], n - STEP : n]).sum(1)
                alive = equal >= least
                x, y, equal = x[alive], y[alive], equal[alive]
                if not len(x):
                    break
            found[y] = True
        return found

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_bucket", "ascending"), ("_node", "ascending")])
        marks = np.frombuffer(b"".join(table.column("_marks").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
        first = np.arange(len(marks))
        for a, b in stretches(table.column("_bucket").to_numpy()):
            own = marks[a:b]
            first[a:b] = a + connected(b - a, lambda some, others, own=own: likely(own, some, others))
        linked = np.flatnonzero(first != np.arange(len(first)))
        node = table.column("_node")
        return pa.table({"src": node.take(pa.array(linked)), "dst": node.take(pa.array(first[linked]))})

    return members.groupBy("_part").applyInArrow(step, "src binary, dst binary")


def sender(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Marks frames with at most as many rows as ``keys`` for broadcast if those are few, so that the wide side of a join stays in place."""
    return F.broadcast if keys.count() <= SENT_ROWS else lambda frame: frame


def meeting(members: DataFrame, sizes: DataFrame, group: str, most: int) -> DataFrame:
    """The members dealt to parts (``_part``) such that every two of a group meet in one.

    ``sizes`` has the ``_weight`` of each group.  Groups of up to ``most`` share parts.  A larger one is cut into blocks
    and has a part for every two of them; ``_block`` is the member's, and ``_own`` tells whether members of
    that block are to be compared with each other in this part, which is so in one part only.
    """
    sizes = sizes.select(group, F.ceil(F.col("_weight") / most).alias("_blocks"), "_weight")
    shared = sizes.filter("_blocks = 1").agg(F.sum("_weight")).first()[0] or 0
    blocks, block, other = F.col("_blocks"), F.col("_block"), F.col("_other")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda k: (k != block) | (blocks == 1))
    dealt = members.join(sizes.drop("_weight"), group).withColumn("_block", F.pmod(F.xxhash64("_node"), blocks)).withColumn("_other", F.explode(others))
    small = F.pmod(F.xxhash64(group), F.lit(int(shared // most) + 1))
    part = F.when(blocks == 1, small).otherwise(F.xxhash64(group, F.least(block, other), F.greatest(block, other)))
    return dealt.withColumn("_part", part).withColumn("_own", F.pmod(other - block, blocks) <= 1).drop("_blocks", "_other")


def candidate_groups(nodes: DataFrame, count: int) -> DataFrame:
    """(_node, _group) of those of ``count`` nodes that may be similar to another; similar nodes are in the same group."""
    buckets = nodes.select("_node", F.explode("_bands").alias("_bucket"))
    sizes = buckets.groupBy("_bucket").agg(F.count("*").alias("_weight"), F.bit_xor(F.xxhash64("_node")).alias("_members")).filter("_weight > 1")
    # near copies share many buckets: one of those with the same members will do
    sizes = kept(sizes.groupBy("_weight", "_members").agg(F.min("_bucket").alias("_bucket")).drop("_members"), BANDS * count)
    members = buckets.join(sender(sizes)(sizes.select("_bucket")), "_bucket")
    placed = meeting(members, sizes, "_bucket", BUCKET_BLOCK).select("_part", "_bucket", "_node")
    links = component_labels(prune(placed.join(nodes.select("_node", "_marks"), "_node")), BANDS * count)
    return links.select(F.col("src").alias("_node"), F.col("dst").alias("_group")).unionByName(links.select(F.col("dst").alias("_node"), F.col("dst").alias("_group")).distinct())


def shared_shingles(codes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many shingles every two of ``count`` texts share; ``codes`` has each text's shingles once, text after text."""
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    both = np.zeros((count, count), np.float32)
    times = np.diff(np.append(np.flatnonzero(np.append(True, codes[1:] != codes[:-1])), len(codes)))
    often = np.repeat(times > FEW, times)
    rare, of = codes[~often], owner[~often]
    for apart in range(1, min(FEW, len(rare))):
        same = np.flatnonzero(rare[apart:] == rare[:-apart])
        if not len(same):
            break
        np.add.at(both, (of[same], of[same + apart]), np.float32(1))
    both += both.T
    of, times = owner[often], times[times > FEW]
    column = np.repeat(np.arange(len(times)), times)
    for k in range(0, len(times), 1024):
        a, b = np.searchsorted(column, (k, k + 1024))
        grid = np.zeros((count, 1024), np.float32)
        grid[of[a:b], column[a:b] - k] = 1
        both += grid @ grid.T
    return both


def similar_texts(placed: DataFrame) -> DataFrame:
    """(_node, _links, _closest, _first) of the texts that are similar to others in their part.

    ``_links`` is the number of these, ``_closest`` the most similar one with its similarity, and ``_first`` the first of the
    texts that similarity connects there.
    """

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_group", "ascending"), ("_node", "ascending")]).combine_chunks()
        texts, sets = table.column("_text").combine_chunks(), []
        for a, b in runs([len(t) for t in texts.to_pylist()], CHUNK_CHARS):
            codes, cuts, _ = shingles(*text_bytes(texts[a:b]))
            sets += [np.unique(codes[cuts[i] : cuts[i + 1]]) for i in range(b - a)]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        block, own = table.column("_block").to_numpy(), table.column("_own").to_numpy()
        number, closest, first = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
        share = np.zeros(len(sets))
        for a, b in stretches(table.column("_group").combine_chunks().dictionary_encode().indices.to_numpy()):
            n, size = b - a, sizes[a:b]
            both = shared_shingles(np.concatenate(sets[a:b]), np.repeat(np.arange(n), size), n)
            linked = np.zeros((n, n), bool)
            for i in range(n):
                union = size[i] + size - both[i].astype(np.int64)
                linked[i] = (both[i] >= SIMILARITY * union) & ((block[a:b] != block[a + i]) | own[a + i])
                linked[i, i] = False
                alike = np.where(linked[i], both[i] / union, 0.0)
                last = n - 1 - int(np.argmax(alike[::-1]))
                closest[a + i], share[a + i] = a + last, alike[last]
            number[a:b] = linked.sum(1)
            first[a:b] = a + connected(n, lambda some, others, linked=linked: linked[np.ix_(some, others)].any(0))
        found, node = pa.array(np.flatnonzero(number)), table.column("_node").combine_chunks()
        best = [pa.array(share).take(found), node.take(pa.array(closest)).take(found)]
        return pa.table({
            "_node": node.take(found), "_links": pa.array(number).take(found),
            "_closest": pa.StructArray.from_arrays(best, ["_similarity", "_other"]), "_first": node.take(pa.array(first)).take(found),
        })

    schema = "_node binary, _links bigint, _closest struct<_similarity: double, _other: binary>, _first binary"
    return placed.groupBy("_part").applyInArrow(step, schema)


def linked_nodes(documents: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """((_node, _links, _closest) of all nodes similar to another, (_node, _root) of those with a smaller one in their class)."""
    count = nodes.count()
    members = kept(candidate_groups(nodes, count).join(nodes.select("_node", "_row", (F.col("_size") + TEXT_WEIGHT).alias("_weight")), "_node"), count)
    sizes = members.groupBy("_group").agg(F.sum("_weight").alias("_weight"))
    placed = meeting(members.drop("_weight"), sizes, "_group", GROUP_BLOCK)
    placed = kept(placed, placed.count())
    texts = documents.select(F.xxhash64(id_col, text_col).alias("_row"), F.col(text_col).alias("_text")).join(sender(placed)(placed), "_row")
    # a row can be in the table more than once
    found = kept(similar_texts(texts.repartition("_part").dropDuplicates(["_part", "_group", "_node"])), placed.count())
    classes = component_labels(found.select(F.col("_node").alias("src"), F.col("_first").alias("dst")), found.count())
    links = found.groupBy("_node").agg(F.sum("_links").alias("_links"), F.max("_closest").alias("_closest"))
    return links, classes.select(F.col("src").alias("_node"), F.col("dst").alias("_root"))


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, _row, text_id, class_id, n_links, similar_id, similarity) of every row.

    ``text_id`` is the smallest id of the rows with the same words, ``class_id`` that of all texts that similarity
    connects.  ``n_links`` is the number of different texts that the row's own is similar to, ``similar_id`` the
    ``text_id`` of the most similar one, and ``similarity`` how similar they are; both are NULL for a text that is similar
    to no other.  ``_row`` is a hash of id and text.
    """
    rows = kept(signatures(documents, id_col, text_col))
    of_node = [F.min("_row").alias("_row"), F.min("_id").alias("_text_id"), *(F.first(c).alias(c) for c in ("_size", "_marks", "_bands"))]
    nodes = kept(rows.filter("_node is not null").groupBy("_node").agg(*of_node), rows.count())
    links, classes = linked_nodes(documents, nodes, id_col, text_col)

    names = nodes.select("_node", "_text_id")
    closest = links.select("_node", "_links", "_closest.*").join(names.toDF("_other", "_similar_id"), "_other").drop("_other")
    placed = names.join(classes, "_node", "left").withColumn("_root", F.coalesce("_root", "_node")).join(closest, "_node", "left")
    least = placed.groupBy("_root").agg(F.min("_text_id").alias("_class_id"))
    named = rows.select("_id", "_row", "_node").join(placed.join(least, "_root").drop("_root"), "_node", "left")
    return named.select(
        F.col("_id").alias(id_col), "_row", F.coalesce("_text_id", "_id").alias("text_id"), F.coalesce("_class_id", "_id").alias("class_id"),
        F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"), F.col("_similar_id").alias("similar_id"), F.col("_similarity").alias("similarity"),
    )


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class with all its columns: the one with the smallest id.

    Rows without an id cannot be named and all stay; of rows repeated exactly one stays.
    """
    classes = near_duplicate_classes(documents, id_col, text_col)
    stays = classes.filter(F.col("class_id").isNull() | F.col(id_col).eqNullSafe(F.col("class_id"))).select("_row")
    rows = documents.select(F.xxhash64(id_col, text_col).alias("_row"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_all"))
    return rows.join(stays, "_row", "left_semi").dropDuplicates(["_row"]).select("_all.*")
