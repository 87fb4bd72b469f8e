"""Aligning the tokens of two tokenizers over the same texts, by interval coalescing.

Both tokenizers cut a text into tokens that follow each other without gaps.  Sorted by where they begin, tokens of
both sides belong together until one begins where everything before it has ended; there both sides agree on a
boundary and a new group starts.  Within a group every pair of tokens whose bytes overlap is linked.

Neither tokenizer merges across a blank that follows another character, so texts are cut there and every different part
of a block of documents is aligned once, all parts together in flat arrays.

How many documents hold a link is counted over the whole collection: each block sends its different links once, with the
number of its documents that hold them, and gets their totals back.  A link that nearly all documents hold therefore
costs one row per block.

Texts that are NULL or empty, and those that one of the tokenizers does not give back byte by byte, have no tokens.
Every row has one result, repeated rows included, and each counts as a document.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.merges import PairMerges, byte_symbols
from shelfwise.llm.texts import id_type, map_batches, spread, texts_of, written
from shelfwise.llm.token_count import PRE_TOKEN

#: a blank between two parts of a text
BETWEEN = re.compile(r"(?<=\S) (?=[\s\S])")
PRE_TOKENS = regex.compile(PRE_TOKEN).findall
BLOCK_CHARS = 2_000_000
REMEMBERED_PARTS = 300_000
#: how many parts are aligned at once; the arrays for this take about 5 kB for each
PARTS_AT_ONCE = 10_000
#: a link is the first side's id shifted by this many bits, plus the second side's
SHIFT = 32


class Aligner:
    """Aligns a byte-level vocabulary (the text of its JSON file) with a SentencePiece model (the bytes of its file)."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.merges = PairMerges(json.loads(first)["model"])
        self.second = SentencePieceProcessor(model_proto=second)
        letters = {c: b for b, c in enumerate(byte_symbols())}
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over a blank")
        self.bytes = (
            [bytes(letters.get(c, 63) for c in name) for name in names],
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self.sizes = [np.array([len(b) for b in side]) for side in self.bytes]
        # of the parts met so far, as the bytes of one array: how many ids the first side has, then both sides' ids;
        # none for parts that a side doesn't give back
        self.known: dict[str, bytes] = {}
        self.names = np.array([str(i) for i in range(max(len(names), len(pieces)))], object)

    def first_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all parts in order, how many each has): ASCII parts are merged together, the tokenizer encodes the others."""
        plain = np.fromiter(map(str.isascii, parts), bool, len(parts))
        words = [PRE_TOKENS(f" {p}") for p in parts if p.isascii()]
        flat = list(chain.from_iterable(words))
        symbols, sizes = self.merges.merge(np.frombuffer("".join(flat).encode(), np.uint8), np.fromiter(map(len, flat), np.int64, len(flat)))
        others = [e.ids for e in self.first.encode_batch_fast([f" {p}" for p in parts if not p.isascii()], add_special_tokens=False)]
        counts = np.zeros(len(parts), np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        counts[plain] = np.diff(np.append(0, np.append(0, np.cumsum(sizes))[ends]))
        counts[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        ids, from_merges = np.empty(int(counts.sum()), np.int64), np.repeat(plain, counts)
        ids[from_merges], ids[~from_merges] = symbols, np.fromiter(chain.from_iterable(others), np.int64)
        return ids, counts

    def learn(self, parts: list[str]) -> None:
        """Encode parts not met so far; a blank stands before every part."""
        second = self.second.encode(parts, num_threads=1)
        numbers = np.fromiter(map(len, second), np.int64, len(second))
        sides = self.first_ids(parts), (np.fromiter(chain.from_iterable(second), np.int64, int(numbers.sum())), numbers)
        whole, good = [f" {p}".encode() for p in parts], [True] * len(parts)
        cuts = [np.append(0, np.cumsum(number)).tolist() for _, number in sides]
        for (ids, _), cut, known in zip(sides, cuts, self.bytes, strict=True):
            back = list(map(known.__getitem__, ids.tolist()))
            if b"".join(back) != b"".join(whole):
                good = [fine and b"".join(back[a:b]) == text for fine, a, b, text in zip(good, cut, cut[1:], whole)]
        (ids, counts), (others, numbers) = sides
        begins = np.append(0, np.cumsum(1 + counts + numbers))
        data = np.empty(begins[-1], np.int32)
        data[begins[:-1]] = counts
        data[spread(begins[:-1] + 1, counts)] = ids
        data[spread(begins[1:] - numbers, numbers)] = others
        data, cut = data.tobytes(), (4 * begins).tolist()
        self.known.update((p, data[a:b] if fine else bytes(4)) for p, fine, a, b in zip(parts, good, cut, cut[1:]))

    def tokens(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of all parts in order, and how many each part has."""
        if len(self.known) > REMEMBERED_PARTS:
            self.known = {}
        self.learn([p for p in parts if p not in self.known])
        own = list(map(self.known.__getitem__, parts))
        data, ends = np.frombuffer(b"".join(own), np.int32).astype(np.int64), np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) // 4)
        begins = np.append(0, ends)[:-1]
        counts = data[begins]
        numbers = ends - begins - 1 - counts
        return [data[spread(begins + 1, counts)], data[spread(ends - numbers, numbers)]], [counts, numbers]

    def align(self, parts: list[str]) -> dict:
        """Everything that a document needs to know of its parts."""
        found = [self.align_run(parts[a : a + PARTS_AT_ONCE]) for a in range(0, max(1, len(parts)), PARTS_AT_ONCE)]
        return {c: list(chain.from_iterable(f[c] for f in found)) if c == "groups" else np.concatenate([f[c] for f in found]) for c in found[0]}

    def align_run(self, parts: list[str]) -> dict:
        ids, counts = self.tokens(parts)
        length = [size[own] for size, own in zip(self.sizes, ids, strict=True)]
        end = [np.cumsum(n) for n in length]
        begin = [e - n for e, n in zip(end, length, strict=True)]

        kind = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        begins, ends, every = (np.concatenate(x) for x in (begin, end, ids))
        owner = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in counts])
        order = np.lexsort((kind, begins))
        reached = np.maximum.accumulate(ends[order])
        opens = np.append(True, begins[order][1:] >= reached[:-1])[: len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens)
        order = np.lexsort((begins, kind, group))
        group, kind, owner = group[order], kind[order], owner[order]
        same = group[1:] == group[:-1]
        mark = np.append(np.where(owner[1:] != owner[:-1], 0, np.where(~same, 1, np.where(kind[1:] == kind[:-1], 2, 3))), 0)[: len(order)]
        text = np.empty(2 * len(order), object)
        text[::2], text[1::2] = self.names[every[order]], np.array(["", ";", ",", "|"], object)[mark]
        text, cuts = text.tolist(), (2 * np.append(0, np.cumsum(counts[0] + counts[1]))).tolist()
        groups = np.bincount(owner[np.append(True, ~same)[: len(order)]], minlength=len(parts))

        # the tokens of the second side that overlap each one of the first
        low = np.searchsorted(begin[1], begin[0], "right") - 1
        many = np.searchsorted(begin[1], end[0], "left") - low
        links = (np.repeat(ids[0], many) << SHIFT) | ids[1][spread(low, many)]
        return {
            "good": counts[0] > 0, "n_a": counts[0], "n_b": counts[1], "n_groups": groups, "links": links,
            "n_links": np.bincount(np.repeat(np.arange(len(parts)), counts[0]), many, len(parts)).astype(np.int64),
            "groups": ["".join(text[a:b]) for a, b in zip(cuts, cuts[1:])],
        }


def align_tokens(documents: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, block, links, pairs, holders) of every row.

    ``first`` is the path of a byte-level vocabulary's JSON file, ``second`` that of a SentencePiece model.  ``groups``
    lists the ids that belong together: ``a1,a2|b1;a3|b2,b3``.  The last four columns are for :func:`with_link_counts`:
    a document's links are places in the list ``pairs`` of its block, which the block's first row holds together with
    how many of the block's documents have each pair.
    """
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        files = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def start():
        aligner = Aligner(*files.value)

        def step(batch):
            texts = batch.column(1).to_pylist()
            own = [BETWEEN.split(t) if t else [] for t in texts]
            places = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(own)))}
            found = aligner.align(list(places))
            number = np.fromiter(map(len, own), np.int64, len(own))
            codes = np.fromiter(map(places.__getitem__, chain.from_iterable(own)), np.int64, int(number.sum()))
            owner = np.repeat(np.arange(len(own)), number)
            whole = (number > 0) & (np.bincount(owner[~found["good"][codes]], minlength=len(own)) == 0)
            codes, owner = codes[whole[owner]], owner[whole[owner]]

            totals = [np.bincount(owner, found[c][codes], len(own)).astype(np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")]
            names, cuts = [found["groups"][c] for c in codes.tolist()], np.searchsorted(owner, np.arange(len(own) + 1)).tolist()
            pairs, links = np.unique(found["links"], return_inverse=True)
            many = found["n_links"]
            links = links[spread((np.cumsum(many) - many)[codes], many[codes])]
            held = np.unique(np.repeat(np.arange(len(own)), totals[3]) * max(1, len(pairs)) + links) % max(1, len(pairs))
            holders = np.bincount(held, minlength=len(pairs))
            none = [None] * (len(own) - 1)
            return [
                batch.column(0), *totals, [";".join(names[a:b]) for a, b in zip(cuts, cuts[1:])], np.full(len(own), uuid.uuid4().int >> 65, np.int64),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(totals[3])), pa.int32()), pa.array(links, pa.int32())),
                pa.array([pairs, *none], pa.list_(pa.int64())), pa.array([holders, *none], pa.list_(pa.int64())),
            ]

        return step

    schema = (
        f"{id_col} {id_type(documents, id_col)}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "block bigint, links array<int>, pairs array<bigint>, holders array<bigint>"
    )
    return map_batches(texts_of(documents, id_col, text_col), schema, start, BLOCK_CHARS)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align_tokens`, less its last four columns, with ``n_best`` and ``count_sum``.

    A link's count is the number of documents of the collection that hold the same two ids linked.  ``count_sum`` adds the
    counts of a document's links, ``n_best`` says how many of them have the highest count of all links of their first id.
    """
    aligned = written(aligned)
    held = aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    held = held.select("block", "place", "pair.pairs", "pair.holders")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count")).withColumn("first", F.shiftright("pairs", SHIFT))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "first").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    totals = held.join(counts, "pairs").select(F.col("block").alias("of"), "place", "count", "best")
    own = [f for f in aligned.schema if f.name not in ("block", "links", "pairs", "holders")]

    def weigh(rows: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(totals.column("place").to_numpy())
        links = rows.column("links").combine_chunks()
        cuts, places = np.append(0, np.cumsum(links.value_lengths().to_numpy())), links.flatten().to_numpy()
        out = rows.select([f.name for f in own])
        for name, values in (("n_best", totals.column("best")), ("count_sum", totals.column("count"))):
            upto = np.append(0, np.cumsum(values.to_numpy().astype(np.int64)[order][places]))
            out = out.append_column(name, pa.array(upto[cuts[1:]] - upto[cuts[:-1]], pa.int64()))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own) + ", n_best bigint, count_sum bigint"
    rows = aligned.select(*[f.name for f in own], "block", "links")
    return rows.groupBy("block").cogroup(totals.groupBy("of")).applyInArrow(weigh, schema)
