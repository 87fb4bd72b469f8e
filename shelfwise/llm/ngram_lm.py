"""Language-model scores from a log-frequency Bloom filter.

A word's probability given the one before interpolates the pair's share of the first word's count with the word's
own share.  Counts are discounted as far as the numbers of n-grams seen once to four times tell that they are chance;
what that frees among single words is the probability of the one outcome "unknown word".  Pairs count by their
level, one more for each doubling of their count.

The logarithm of a text's probability is a sum over its words (their share, and what they leave to words not seen behind
them) and over its known word pairs (what the pair adds to the word's own share).  So it can be gathered from two places:

* Frequent words travel with the tasks, and so does the filter, which holds the levels of pairs of them.  A pair of level q is
  entered once for each level up to q, so its level is read back by probing level after level until one is missing.
* All other words and pairs are joined from tables.  These hold the pairs with a rarer word, and the least frequent
  pairs if the filter would grow beyond ``FILTER_BITS``.

Beside the model's score each text gets a plain add-one unigram score from exact counts.

Texts are lower-cased (A-Z) and split at ASCII white space; every text ends with an end token.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates import mixed
from shelfwise.llm.texts import id_type, map_batches, runs, texts_of, word_codes, written
from shelfwise.session import brief_shuffles

END = " "  # no word holds white space
#: how many words travel with the tasks, and a power of two above it
FREQUENT_WORDS, NUMBERS = 300_000, 1 << 20
#: the filter's largest size; it has ``ENTRY_BITS`` for each entry, with which it takes about one in 40 unseen pairs for seen once
FILTER_BITS, ENTRY_BITS, SEGMENTS, PROBES = 1 << 29, 8, 4096, 4
CHUNK_CHARS = 2_000_000


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all tokens in order, the text number of each), every text closed by the end token."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = lists.flatten(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    there = pc.not_equal(words, "")
    words, owner = words.filter(there), owner[there.to_numpy(zero_copy_only=False)]
    order = np.argsort(np.append(owner, np.arange(len(texts))), kind="stable")
    return pa.concat_arrays([words, pa.array([END] * len(texts), words.type)]).take(pa.array(order)), np.append(owner, np.arange(len(texts)))[order]


def text_runs(texts: pa.Array) -> list[tuple[int, int]]:
    return list(runs(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), CHUNK_CHARS))


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit key of each word; the end token has the key of no word."""
    kind = pa.large_binary()
    lines = pc.binary_join_element_wise(words.cast(kind), pa.scalar(b"", kind), pa.scalar(b"\n", kind))
    ends = np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
    keys = np.zeros(len(words), np.uint64)
    data = np.frombuffer(lines.buffers()[2], np.uint8, ends[-1]) if len(words) else np.empty(0, np.uint8)
    _, owner, codes = word_codes(data, np.append(0, ends))
    keys[owner] = codes
    return mixed(keys + np.uint64(1))


def word_numbers(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """A number for each word: its place among the frequent ones, or a negative one made of its key."""
    numbers = pc.fill_null(pc.index_in(words, value_set=frequent), -1).to_numpy().astype(np.int64)
    rare = np.flatnonzero(numbers < 0)
    numbers[rare] = rare_numbers(words.take(pa.array(rare)))
    return numbers


def rare_numbers(words: pa.Array) -> np.ndarray:
    return (word_keys(words) | np.uint64(1 << 63)).view(np.int64)


def places(pairs: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """Bit places, one row per probe, of pairs of frequent words at a level, within their segment of ``width`` bits."""
    own = mixed(mixed(pairs.astype(np.uint64) + np.uint64(1 << 40)) + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (own >> np.uint64(32)) | np.uint64(1)
    return np.stack([((own + np.uint64(k) * step) % np.uint64(width)).astype(np.int64) for k in range(PROBES)])


def segments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's segment of pairs of words."""
    return (first ^ second) % SEGMENTS


class NgramModel:
    """What travels with the tasks: the filter, and of each frequent word its count, share and room.

    A word's room is the part of its count that it leaves to words not seen behind it.
    """

    def __init__(self, bits: np.ndarray, lowest: int, frequent: pa.Array, counts: np.ndarray, shares: np.ndarray, rooms: np.ndarray, pair_worth: np.ndarray, total: int, distinct: int, unknown: float):
        self.bits, self.lowest, self.frequent, self.counts, self.shares, self.rooms = bits, lowest, frequent, counts, shares, rooms
        self.pair_worth, self.total, self.distinct, self.unknown = pair_worth, total, distinct, unknown
        self.weights = np.log10(shares) + np.log10(rooms / np.maximum(counts, 1))

    def level(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each pair of frequent words; 0 for those that the filter does not hold."""
        found, alive, width = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), len(self.bits) * 8 // SEGMENTS
        begin = segments(*np.divmod(pairs, NUMBERS)) * width
        while len(alive):
            there = np.ones(len(alive), bool)
            for row in places(pairs[alive], found[alive] + 1, width) + begin[alive]:
                there &= (self.bits[row >> 3] >> (row & 7).astype(np.uint8) & 1).astype(bool)
            alive = alive[there]
            found[alive] += 1
            alive = alive[found[alive] < 63]
        return np.where(found < self.lowest, 0, found)

    def score(self, texts: pa.Array) -> list:
        """Of each text: tokens, known frequent ones, sum of their log10(count + 1), their part of the score, and all other words and pairs."""
        words, owner = tokens(texts)
        coded = words.dictionary_encode()
        word = word_numbers(coded.dictionary, self.frequent)[coded.indices.to_numpy()]
        before = np.append(0, word[:-1])  # a text begins behind the end token of another, which is frequent word 0
        usual, n = word >= 0, len(texts)
        paired = np.flatnonzero(usual & (before >= 0))
        pairs, back = np.unique(before[paired] * NUMBERS + word[paired], return_inverse=True)
        first, second = np.divmod(pairs, NUMBERS)
        level = self.level(pairs)
        gain = np.where(level > 0, np.log10(1 + self.pair_worth[level] / self.rooms[first] / self.shares[second]), 0.0)
        asked = np.ones(len(word), bool)
        asked[paired] = (level == 0)[back] & (self.lowest > 1)

        own, number = owner[usual], word[usual]
        return [
            np.bincount(owner, minlength=n), np.bincount(own, self.counts[number] > 0, n).astype(np.int64), np.bincount(own, np.log10(self.counts[number] + 1.0), n).astype(float),
            np.bincount(own, self.weights[number], n) + np.bincount(owner[paired], gain[back], n),
            lists(words.filter(pa.array(~usual)), owner[~usual], n), lists(before[asked], owner[asked], n), lists(word[asked], owner[asked], n),
        ]


class Rest(NamedTuple):
    """The rarer words (word, count, weight) and the pairs that are not in the filter (first, second, weight).

    A weight is what the word or pair adds to the logarithm of a text's probability.
    """

    words: DataFrame
    pairs: DataFrame


def lists(values, owner: np.ndarray, n: int) -> pa.ListArray:
    """The values of each of n texts, given in the order of the texts."""
    cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), values if isinstance(values, pa.Array) else pa.array(values))


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, count) over all texts."""

    def start():
        def step(batch):
            found = [tokens(batch.column(0)[a:b])[0].value_counts() for a, b in text_runs(batch.column(0))]
            return [pa.concat_arrays([f.field(k) for f in found]) for k in (0, 1)]

        return step

    return map_batches(texts.select(text_col), "word string, count bigint", start).groupBy("word").agg(F.sum("count").alias("count"))


def count_pairs(texts: DataFrame, text_col: str, frequent) -> DataFrame:
    """(first, second, count) of all pairs of neighbouring words, by number; those of a segment are in one partition."""

    def start():
        top = frequent.value

        def step(batch):
            found = []
            for a, b in text_runs(batch.column(0)):
                coded = tokens(batch.column(0)[a:b])[0].dictionary_encode()
                at, numbers = coded.indices.to_numpy().astype(np.int64), word_numbers(coded.dictionary, top)
                before = np.append(coded.dictionary.index(END).as_py(), at[:-1])  # every text but the first follows an end token
                pairs, count = np.unique(before * len(numbers) + at, return_counts=True)
                first, second = np.divmod(pairs, len(numbers))
                first, second = numbers[first], numbers[second]
                found.append((segments(first, second), first, second, count))
            return [np.concatenate(part) for part in zip(*found, strict=True)]

        return step

    pairs = map_batches(texts.select(text_col), "segment bigint, first bigint, second bigint, count bigint", start).repartition("segment")
    return pairs.groupBy("segment", "first", "second").agg(F.sum("count").alias("count")).drop("segment")


def level_of(count) -> F.Column:
    """1 for a count of one, one more for each doubling."""
    return F.floor(F.log2(count) + 1e-9).cast("int") + 1


def worth(ngrams: DataFrame, levels: dict[int, tuple[int, int]]) -> np.ndarray:
    """The discounted mean count of the n-grams of each level.

    An n-gram seen r times is worth (r + 1) times the number of those seen r + 1 times over those seen r times; what
    three occurrences lose, all higher counts lose.
    """
    seen = {r["count"]: r["n"] for r in ngrams.filter("count <= 4").groupBy("count").agg(F.count("*").alias("n")).collect()}
    loss = [min(max(r - (r + 1) * seen.get(r + 1, 0) / seen[r], 0.1), 0.95 * r) if seen.get(r) else 0.75 for r in (1, 2, 3)]
    means = np.array([levels[q][1] / levels[q][0] if q in levels else 2.0 ** max(0, q - 1) for q in range(64)])
    return np.maximum(means - np.array([0.0, *loss, *[loss[2]] * 60]), 0.05 * means)


def build_filter(pairs: DataFrame, entries: int) -> np.ndarray:
    """The bits of pairs of frequent words that make so many entries.

    Every task sets the bits of its own pairs and hands on the segments it has touched; these are few, as the pairs are
    stored by segment.
    """
    width = max(1024, -(-entries * ENTRY_BITS // SEGMENTS // 8) * 8)

    def fill(batches):
        bits = np.zeros(SEGMENTS * width // 8, np.uint8)
        for batch in batches:
            first, second, level = (batch.column(k).to_numpy() for k in range(3))
            for q in range(1, int(level.max(initial=0)) + 1):
                there = level >= q
                at = places(first[there] * NUMBERS + second[there], q, width) + segments(first[there], second[there]) * width
                np.bitwise_or.at(bits, at.ravel() >> 3, np.left_shift(1, at.ravel() & 7).astype(np.uint8))
        bits = bits.reshape(SEGMENTS, -1)
        for segment in np.flatnonzero(bits.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits[segment].tobytes()]})

    out = np.zeros((SEGMENTS, width // 8), np.uint8)
    for segment, bits in written(pairs.select("first", "second", "level").mapInArrow(fill, "segment int, bits binary")).toLocalIterator():
        out[segment] |= np.frombuffer(bits, np.uint8)
    return out.ravel()


def by_level(values: np.ndarray) -> F.Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("level") + 1)


def beside(pairs: DataFrame, side: str, value: str, rare: DataFrame) -> DataFrame:
    """The pairs with a value of the word on one side, which is NULL for frequent words: only pairs with rare words are shuffled."""
    near = pairs.filter(F.col(side) >= 0).withColumn(value, F.lit(None).cast("double"))
    return near.unionByName(pairs.filter(F.col(side) < 0).join(rare.select(F.col("number").alias(side), value), side))


def pair_weights(pairs: DataFrame, rare: DataFrame, rooms: np.ndarray, shares: np.ndarray, pair_worth: np.ndarray) -> DataFrame:
    """(first, second, weight) of pairs with a level; ``rooms`` and ``shares`` are those of the frequent words, by number.

    They reach the tasks as plain arrays: tables of them, broadcast for joins, would take much of the driver's memory.
    """
    values = pairs.sparkSession.sparkContext.broadcast((rooms, shares))

    def start():
        known = values.value

        def step(batch):
            first, second, level = (batch.column(k).to_numpy() for k in range(3))
            gain = pair_worth[level]
            for number, column, own in zip((first, second), batch.columns[3:], known, strict=True):
                gain = gain / np.where(number >= 0, own[np.maximum(number, 0)], column.to_numpy(zero_copy_only=False))
            return [first, second, np.log10(1 + gain)]

        return step

    pairs = beside(beside(pairs.select("first", "second", "level"), "first", "room", rare), "second", "share", rare)
    return map_batches(pairs.select("first", "second", "level", "room", "share"), "first bigint, second bigint, weight double", start)


def level_sums(ngrams: DataFrame, among: F.Column) -> tuple[dict[int, tuple[int, int]], dict[int, int]]:
    """Of each level: how many n-grams it has and how often they occur, and how many ``among`` is true of."""
    rows = ngrams.groupBy("level").agg(F.count("*").alias("n"), F.sum("count").alias("s"), F.count_if(among).alias("among")).collect()
    return {r["level"]: (r["n"], r["s"]) for r in rows}, {r["level"]: r["among"] for r in rows}


def learn_ngrams(texts: DataFrame, text_col: str = "text") -> tuple[NgramModel, Rest]:
    """The model of the training texts, and the tables of all that does not travel with it."""
    with brief_shuffles(texts.sparkSession):
        return _learn(texts, text_col)


def _learn(texts: DataFrame, text_col: str) -> tuple[NgramModel, Rest]:
    spark = texts.sparkSession
    words = written(count_words(texts, text_col).withColumn("level", level_of(F.col("count"))))
    eighths = words.groupBy(F.floor(F.log2("count") * 8).alias("e")).agg(F.count("*").alias("n"), F.min("count").alias("least")).orderBy(F.desc("e")).collect()
    least, number = 1 << 62, 0
    for row in eighths:  # a few hundred classes of counts at most
        number += row["n"]
        if number > FREQUENT_WORDS:
            break
        least = row["least"]
    usual = (F.col("count") >= least) & (F.length("word") <= 64) | (F.col("word") == END)
    top = words.filter(usual).select("word", "count", "level").toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    ends = pc.equal(top["word"], END)
    end = top.filter(ends) if top.num_rows else pa.table({"word": [END], "count": [0], "level": [0]}, top.schema)
    top = pa.concat_tables([end, top.filter(pc.invert(ends))]).combine_chunks()
    frequent, counts, level = top["word"].combine_chunks(), top["count"].to_numpy().astype(float), top["level"].to_numpy()
    pairs = written(count_pairs(texts, text_col, spark.sparkContext.broadcast(frequent)).withColumn("level", level_of(F.col("count"))))

    both = (F.col("first") >= 0) & (F.col("second") >= 0)
    (levels, _), (pair_levels, held) = level_sums(words, F.lit(True)), level_sums(pairs, both)
    total, distinct = (sum(v[k] for v in levels.values()) for k in (1, 0))
    word_worth, pair_worth = worth(words, levels), worth(pairs, pair_levels)
    known = sum(n * word_worth[q] for q, (n, _) in levels.items())
    unknown = max(1 - known / max(total, 1), 1 / (total + distinct + 1))

    gains = written(pairs.groupBy(F.col("first").alias("number")).agg(F.sum(by_level(pair_worth)).alias("gained")))
    gained, near = np.zeros(len(counts)), gains.filter("number >= 0").toArrow()
    gained[near["number"].to_numpy()] = near["gained"].to_numpy()
    shares, rooms = np.where(counts > 0, word_worth[level] / max(total, 1), unknown), np.where(counts > 0, np.maximum(counts - gained, 0.001 * counts), 1.0)
    rare = map_batches(words.filter(~usual), "word string, count bigint, level int, number bigint", lambda: lambda batch: [*batch.columns, rare_numbers(batch.column(0))])
    room = F.greatest(F.col("count") - F.coalesce("gained", F.lit(0.0)), 0.001 * F.col("count"))
    rare = rare.join(gains.filter("number < 0"), "number", "left").select("word", "number", "count", (by_level(word_worth) / max(total, 1)).alias("share"), room.alias("room"))
    rare = written(rare.withColumn("weight", F.log10("share") + F.log10(F.col("room") / F.col("count"))))

    lowest = 1
    while (entries := sum(q * n for q, n in held.items() if q >= lowest)) * ENTRY_BITS > FILTER_BITS:
        lowest += 1
    inside = both & (F.col("level") >= lowest)
    bits = build_filter(pairs.filter(inside), entries)

    rest = pair_weights(pairs.filter(~inside), rare, rooms, shares, pair_worth)
    return NgramModel(bits, lowest, frequent, counts, shares, rooms, pair_worth, total, distinct, unknown), Rest(rare, written(rest))


def score_texts(documents: DataFrame, model: NgramModel, rest: Rest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row; NULL counts as an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model, task, done = shared.value, TaskContext.get().partitionId() << 40, [0]

        def step(batch):
            parts = [model.score(batch.column(1)[a:b]) for a, b in text_runs(batch.column(1))]
            place = task + done[0] + np.arange(batch.num_rows)
            done[0] += batch.num_rows
            return [batch.column(0), place, *(np.concatenate([p[k] for p in parts]) for k in range(4)), *(pa.concat_arrays([p[k] for p in parts]) for k in (4, 5, 6))]

        return step

    schema = f"{id_col} {id_type(documents, id_col)}, _place bigint, n_tokens bigint, _known bigint, _logs double, _score double, _words array<string>, _first array<bigint>, _second array<bigint>"
    with brief_shuffles(documents.sparkSession):
        first = written(map_batches(texts_of(documents, id_col, text_col), schema, start))
        words = first.select("_place", F.explode("_words").alias("word")).join(rest.words, "word").groupBy("_place")
        words = written(words.agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("count") + 1)).alias("_more_logs"), F.sum("weight").alias("_word_score")))
        pairs = first.select("_place", F.explode(F.arrays_zip("_first", "_second")).alias("pair")).select("_place", "pair.*").toDF("_place", "first", "second")
        pairs = written(pairs.join(rest.pairs, ["first", "second"]).groupBy("_place").agg(F.sum("weight").alias("_pair_score")))
    found = F.coalesce("_more", F.lit(0))
    base = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(model.total + model.distinct + 1)
    score = F.col("_score") + F.coalesce("_word_score", F.lit(0.0)) + F.coalesce("_pair_score", F.lit(0.0)) + (F.col("_others") - found) * math.log10(model.unknown)
    scored = first.withColumn("_others", F.size("_words")).drop("_words", "_first", "_second").join(words, "_place", "left").join(pairs, "_place", "left")
    return scored.select(
        id_col, "n_tokens", (F.col("_known") + found).alias("n_known"), F.lit(model.total).cast("bigint").alias("train_tokens"), base.alias("base_score"), F.least(score, F.lit(0.0)).alias("score")
    )
