"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised once, only those longer than a sequence are cut, and the pieces are packed by
length alone.  How many pieces have each length is all that the planning needs, and there are at most as many
lengths as a sequence has tokens, so the plan takes the same time and memory for any number of documents:

1. A configuration is a set of lengths that fits into one sequence.  The linear program "cover every piece
   with the fewest configurations" is solved by multiplicative weights: each length has a price that falls as
   it gets covered, a knapsack dynamic program finds the dearest configurations at the current prices, and
   those that share no length are taken together, each by a share of the pieces it covers.
2. Rounding takes the whole part of each configuration's amount, then one more of each whose pieces are left,
   and best fit places what remains, again by length.

The result says which ranks of each length go where; pieces are ranked within their length in Spark, in
salted groups, so that a length shared by very many documents is not ranked by one task.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.merges import PairMerges
from shelfwise.llm.texts import id_type, kept, map_batches, runs, texts_of

#: letters whose lower case is one letter and that have no composed form, then a stop or comma
PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
CHUNK_CHARS = 6_000_000
#: rows of one length that one task ranks, about
RANKED_TOGETHER = 50_000


class WordEncoder:
    """Token ids of texts under a vocabulary that drops case and white space, so that words encode independently.

    A run of texts is split into words and each different word is encoded once: words of plain Latin letters,
    with or without a stop or comma behind them, are merged together in numpy, the tokenizer encodes the others.
    """

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = PairMerges(json.loads(vocabulary)["model"])
        self.end_id = end_id
        self.stop_ids = self.ids([".", ","])[0]

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text), the end ids included."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        lists = pc.split_pattern(spaced, " ")
        coded = lists.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        simple = words.filter(pa.array(plain))
        letters = pc.utf8_lower(pc.utf8_rtrim(simple, ".,")).dictionary_encode()
        stop = np.where(pc.ends_with(simple, "."), 1, np.where(pc.ends_with(simple, ","), 2, 0))
        # every word is a stem and an ending; the pool holds stems, the tokenizer's words and the two stops
        stems, stem_sizes = self.merges.merge(*word_bytes(letters.dictionary))
        others, other_sizes = self.ids(words.filter(pa.array(~plain)).to_pylist())
        pool = np.concatenate([stems, others, self.stop_ids, np.array([self.end_id], np.int32)])
        sizes = np.concatenate([stem_sizes, other_sizes, [1, 1, 1]])
        entry = np.empty(len(words), np.int64)
        entry[plain] = letters.indices.to_numpy()
        entry[~plain] = len(stem_sizes) + np.arange(len(other_sizes))
        ending = np.zeros(len(words), np.int64)
        ending[plain] = stop
        # words of all texts with each text's end behind its last word
        per_text = lists.value_lengths().to_numpy()
        last = len(sizes) - 1
        parts = np.insert(np.stack([entry[codes], np.where(ending[codes] > 0, last - 3 + ending[codes], -1)], 1).ravel(), 2 * np.cumsum(per_text), last)
        owner = np.insert(np.repeat(np.arange(len(texts)), 2 * per_text), 2 * np.cumsum(per_text), np.arange(len(texts)))
        there = parts >= 0
        parts, owner = parts[there], owner[there]
        begins = np.cumsum(sizes) - sizes
        length = sizes[parts]
        at = np.repeat(begins[parts] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        return pool[at], np.bincount(owner, length, len(texts)).astype(np.int64)


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words one after the other, and how many each has."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    return np.frombuffer("".join(words.to_pylist()).encode(), np.uint8), sizes


def token_pieces(documents: DataFrame, vocabulary: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids, cut only where they exceed ``size``."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def start():
        encoder = WordEncoder(spec.value, end_id)

        def step(batch):
            rows, piece, begin, length, crc = [], [], [], [], []
            texts = batch.column(1)
            for first, stop in runs(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), CHUNK_CHARS):
                ids, sizes = encoder.encode(texts[first:stop])
                data, at = ids.astype("<u4").tobytes(), 0
                for i, total in enumerate(sizes.tolist(), first):
                    for k, cut in enumerate(range(0, total, size)):
                        part = min(size, total - cut)
                        rows.append(i)
                        piece.append(k)
                        begin.append(cut)
                        length.append(part)
                        crc.append(zlib.crc32(data[4 * (at + cut) : 4 * (at + cut + part)]))
                    at += total
            return [batch.column(0).take(pa.array(rows)), np.array(piece, np.int32), begin, length, crc]

        return step

    schema = f"{id_col} {id_type(documents, id_col)}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_batches(texts_of(documents, id_col, text_col), schema, start)


# ------------------------------------------------------------------ planning by length


def dearest(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths with repetition: best value of each capacity, and the last length it takes (0: none)."""
    size = len(price) - 1
    value, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for c in range(1, size + 1):
        gain = value[c - 1 :: -1] + price[1 : c + 1]  # length l leaves capacity c - l
        best = int(gain.argmax())
        if gain[best] > value[c - 1]:
            value[c], last[c] = gain[best], best + 1
        else:
            value[c] = value[c - 1]
    return value, last


def contents(capacity: int, last: np.ndarray) -> Counter:
    """The lengths that the knapsack's best configuration of a capacity takes."""
    taken: Counter = Counter()
    while capacity > 0:
        if last[capacity]:
            taken[int(last[capacity])] += 1
            capacity -= int(last[capacity])
        else:
            capacity -= 1
    return taken


def cover(counts: np.ndarray, near: float = 0.97, rounds: int = 80) -> list[tuple[dict[int, int], float]]:
    """Configurations with fractional amounts that cover all pieces evenly: the linear program by multiplicative weights.

    A length's price starts at its share of a sequence and falls exponentially with how much of it is covered.
    Every round takes the configurations whose value is near the best and that share no length.  With thousands
    of lengths each round covers more of each, so that the rounds suffice.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    share = np.where(counts > 0, np.arange(size + 1) / size, 0.0)
    step = min(0.5, 0.05 + len(present) / 8000)
    covered = np.zeros(size + 1)
    plan: dict[tuple[tuple[int, int], ...], float] = defaultdict(float)
    for _ in range(rounds):
        least = covered[present].min(initial=1.0)
        if least >= 1.0:
            break
        price = share * np.exp(-(covered - least) / (2 * step))
        value, last = dearest(price)
        held = value[size - present] + price[present]  # the best configuration that holds each length
        used = np.zeros(size + 1, bool)
        for at in np.argsort(-held, kind="stable"):
            length = int(present[at])
            if held[at] < near * held.max():
                break
            if used[length]:
                continue
            taken = contents(size - length, last)
            taken[length] += 1
            members = np.fromiter(taken, np.int64)
            if used[members].any():
                continue
            copies = np.array([taken[int(m)] for m in members])
            amount = step * float((counts[members] / copies).min())
            covered[members] += amount * copies / counts[members]
            used[members] = True
            plan[tuple(sorted(taken.items()))] += amount
    full = float(covered[covered > 0].mean()) if plan else 1.0
    return [(dict(taken), amount / full) for taken, amount in sorted(plan.items(), key=lambda x: -x[1])]


def whole(counts: np.ndarray, plan: list[tuple[dict[int, int], float]]) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of sequences per configuration that hold every piece exactly once."""
    size = len(counts) - 1
    left = counts.astype(np.int64)
    out: list[tuple[dict[int, int], int]] = []

    def take(taken: dict[int, int], wanted: int) -> None:
        number = min([wanted, *(int(left[m]) // k for m, k in taken.items())])
        if number > 0:
            for m, k in taken.items():
                left[m] -= number * k
            out.append((taken, number))

    for taken, amount in plan:
        take(taken, int(amount))
    for taken, _ in sorted(plan, key=lambda x: (-sum(m * k for m, k in x[0].items()), -(x[1] % 1))):
        if sum(m * k for m, k in taken.items()) == size:
            take(taken, 1)
    return out + best_fit(left)


def best_fit(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest pieces first, over groups of equally filled sequences."""
    size = len(counts) - 1
    groups: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, taken: dict[int, int], number: int) -> None:
        if not groups[room]:
            insort(rooms, room)
        groups[room].append((taken, number))

    for length in range(size, 0, -1):
        n = int(counts[length])
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                taken, number = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, taken, number = size, {}, n  # as many new sequences as could be needed
            each = room // length
            full = min(number, n // each)
            if full:
                put(room - each * length, taken | {length: each}, full)
                n -= full * each
            if full < number:
                rest = number - full
                if 0 < n < each:
                    put(room - n * length, taken | {length: n}, 1)
                    n, rest = 0, rest - 1
                if taken and rest:
                    put(room, taken, rest)
    return [(taken, number) for own in groups.values() for taken, number in own if taken]


def slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, copies per sequence, first sequence, offset), ordered by length and rank."""
    rows, ranks, sequence = [], Counter(), 0
    for taken, number in plan:
        offset = 0
        for length, copies in sorted(taken.items(), reverse=True):
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += number * copies
            offset += copies * length
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


# ------------------------------------------------------------------ the operator


def packed(pieces: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """Add (sequence_id, offset) to a kept table of pieces with ``length`` from 1 to ``size``."""
    spark = pieces.sparkSession
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    table = spark.sparkContext.broadcast(slots(whole(counts, cover(counts))))

    salts = int(counts.max()) // RANKED_TOGETHER + 1
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(salts)))
    sizes = salted.groupBy("length", "_salt").count()
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_salt").orderBy(id_col, "piece", "ids_crc32")
    ranked = salted.withColumn("_rank", F.row_number().over(within) - 1).join(firsts, ["length", "_salt"])
    ranked = ranked.select(id_col, "piece", "start", "length", "ids_crc32", (F.col("_first") + F.col("_rank")).alias("_rank"))

    def start():
        of_length, first, copies, sequence, offset = table.value.T
        keys = (of_length << 44) + first

        def step(batch):
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            k = rank - first[at]
            return [*batch.columns[:5], sequence[at] + k // copies[at], offset[at] + k % copies[at] * length]

        return step

    schema = f"{id_col} {id_type(pieces, id_col)}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return map_batches(ranked, schema, start)


def pack_documents(documents: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its place in the document, its ids' CRC-32 and its place in a sequence.

    ``vocabulary`` is the path of a tokenizer's JSON file; every document ends with ``end_id``.  A NULL or
    empty text is a piece that holds only the end id.  Repeated rows are packed once each.
    """
    return packed(kept(token_pieces(documents, vocabulary, size, end_id, id_col, text_col)), size, id_col)
