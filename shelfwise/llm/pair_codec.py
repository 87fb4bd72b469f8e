"""Byte-pair encoding of whole texts and decoding of their ids.

The vocabulary drops white space, so the pieces between blanks encode independently and every different piece is
encoded once per task.  A word's symbols merge one pair at a time: a segment tree over the ranks of its adjacent
pairs has the leftmost pair of the lowest rank at its root, and a merge changes three leaves, so a word of n
symbols takes n log n steps, however long it is.

Special tokens written inside a text become their own ids, as tokenizer libraries do by default.  NULL and
empty texts have no ids; every row has one result, repeated rows included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.merges import NO_RANK, PairMerges, byte_symbols
from shelfwise.llm.texts import id_type, map_batches, texts_of

PIECE = re.compile(r"[^ \t-\r]+")
CHUNK_CHARS = 4_000_000
#: words of more symbols merge one at a time
SHORT = 32
#: characters of the pieces that a task remembers, about
REMEMBERED_CHARS = 8_000_000


class PairEncoder:
    """Ids of texts under a byte-pair vocabulary with word ends, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or model.get("dropout"):
            raise ValueError("a byte-pair vocabulary with word ends is needed")
        ids = model["vocab"]
        self.merges = PairMerges(model)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.inner_ids, self.last_ids = np.zeros(512, np.int64), np.zeros(512, np.int64)
        for c in byte_symbols():
            self.inner_ids[ord(c)], self.last_ids[ord(c)] = ids[c], ids[c + model["end_of_word_suffix"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_in = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        library = Tokenizer.from_str(vocabulary)
        self.normal, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.plain_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # 32-bit ids as bytes: the garbage collector does not walk them
        self.known: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        self.size = 0

    def merge_short(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its ids.  Words of about one length have their trees side by side in a matrix and merge together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(leaves).tolist():
            own = np.flatnonzero(leaves == width)
            letters = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), np.uint32)
            owner, ends = np.repeat(np.arange(len(own)), sizes[own]), np.cumsum(sizes[own])
            place = np.arange(len(letters)) - np.repeat(ends - sizes[own], sizes[own])
            symbols = np.full((len(own), width), -1, np.int64)
            symbols[owner, place] = self.inner_ids[letters]
            symbols[np.arange(len(own)), sizes[own] - 1] = self.last_ids[letters[ends - 1]]
            self.merge_side_by_side(symbols)
            held = symbols >= 0
            flat, cuts = symbols[held].astype(np.int32).tobytes(), np.append(0, 4 * np.cumsum(held.sum(1))).tolist()
            yield from ((words[i], flat[cuts[k] : cuts[k + 1]]) for k, i in enumerate(own.tolist()))

    def merge_side_by_side(self, symbols: np.ndarray) -> None:
        """Merge in place; a row is a word, -1 stands behind its end and where a symbol has gone into the one before."""
        count, width = symbols.shape

        def pairs(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Sort by rank, then by place; ``NO_RANK`` comes last."""
            there = (left >= 0) & (right < width)
            a, b = symbols[rows, left], symbols[rows, np.minimum(right, width - 1)]
            rank = self.merges.ranks(a, b).astype(np.int64)
            return np.where(there & (a >= 0) & (b >= 0), rank, NO_RANK) * width + left

        tree = np.full((count, 2 * width), NO_RANK * width, np.int64)
        every, at = np.divmod(np.arange(count * (width - 1)), width - 1)
        tree[every, width + at] = pairs(every, at, at + 1)
        level = width
        while level > 1:
            level >>= 1
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        after, before = np.tile(np.arange(1, width + 1), (count, 1)), np.tile(np.arange(-1, width - 1), (count, 1))
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] < NO_RANK * width]):
            rank, i = np.divmod(tree[rows, 1], width)
            gone = after[rows, i]
            symbols[rows, i], symbols[rows, gone] = self.merges.made[rank], -1
            after[rows, i] = behind = after[rows, gone]
            inside = behind < width
            before[rows[inside], behind[inside]] = i[inside]
            first = before[rows, i]
            has = first >= 0
            changed = ((rows, gone, np.int64(NO_RANK * width)), (rows, i, pairs(rows, i, behind)), (rows[has], first[has], pairs(rows[has], first[has], i[has])))
            for row, leaf, value in changed:
                tree[row, width + leaf] = value
            for row, leaf, _ in changed:
                node = width + leaf
                for _ in range(width.bit_length() - 1):
                    node >>= 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def merge_long(self, word: str) -> bytes:
        """The ids of one word: the same tree, in lists."""
        letters = np.fromiter(map(ord, word), np.int64, len(word))
        symbols = [*self.inner_ids[letters[:-1]].tolist(), int(self.last_ids[letters[-1]])]
        rank, made, n = self.rank, self.merges.made.tolist(), len(word)
        none = len(made) * n
        leaves = 1 << (n - 1).bit_length()
        tree = [none] * (2 * leaves)

        def pair(i: int, j: int) -> int:
            """Sorts by rank, then by place."""
            found = rank.get((symbols[i], symbols[j])) if j < n else None
            return none if found is None else found * n + i

        for i in range(n - 1):
            tree[leaves + i] = pair(i, i + 1)
        for k in range(leaves - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < none:
            found, i = divmod(tree[1], n)
            gone = after[i]
            symbols[i], symbols[gone] = made[found], -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for place, value in ((gone, none), (i, pair(i, after[i])), (before[i], pair(before[i], i) if before[i] >= 0 else none)):
                k = leaves + place
                if place < 0 or tree[k] == value:
                    continue
                tree[k] = value
                while k > 1:
                    k >>= 1
                    least = min(tree[2 * k], tree[2 * k + 1])
                    if tree[k] == least:
                        break
                    tree[k] = least
        return np.array([s for s in symbols if s >= 0], np.int32).tobytes()

    def words(self, text: str) -> list[str]:
        """A text's words in byte symbols; printable ASCII characters stand for themselves."""
        if text.isascii() and text.isprintable():
            return self.plain_words(text.lower())
        return [word for word, _ in self.split(self.normal(text))]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met so far."""
        split = {piece: self.words_of_piece(piece) for piece in pieces}
        new = set(chain.from_iterable(split.values())).difference(self.merged)
        self.merged.update(self.merge_short([w for w in new if len(w) <= SHORT]))
        self.merged.update((w, self.merge_long(w)) for w in new if len(w) > SHORT)
        for piece, words in split.items():
            self.known[piece] = b"".join(map(self.merged.__getitem__, words))
        self.size += sum(map(len, new)) + sum(map(len, pieces))

    def words_of_piece(self, text: str) -> list[str]:
        """The words of a text without blanks, and the special tokens between them."""
        if not self.special_in.search(text):
            return self.words(text)
        out, at = [], 0
        for found in self.special_in.finditer(text):
            out += [*self.words(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self.words(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The 32-bit ids of every text."""
        if self.size > REMEMBERED_CHARS:
            self.known, self.size = {}, 0
            self.merged = {t: self.merged[t] for t in self.special}
        pieces = [PIECE.findall(t) for t in texts]
        self.learn(set(chain.from_iterable(pieces)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]


def _ragged(ids: list[bytes]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row, ``vocabulary`` being the path of a tokenizer's JSON file.

    The file is read where the job is planned and travels with the tasks; it is a few megabytes whatever the corpus size.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def start():
        encoder = PairEncoder(spec.value)
        return lambda batch: [batch.column(0), _ragged(encoder.encode([t or "" for t in batch.column(1).to_pylist()]))]

    return map_batches(texts_of(documents, id_col, text_col), f"{id_col} {id_type(documents, id_col)}, ids array<int>", start, CHUNK_CHARS)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """The frame with the text of its ids in ``text_col``: the tokens as the vocabulary writes them, with blanks between.

    This is what tokenizer libraries return where a vocabulary names no decoder.  NULL ids give an empty text; an id
    that the vocabulary lacks is left out.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    if spec.get("decoder"):
        raise ValueError("only vocabularies without a decoder of their own can be decoded")
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([names.get(i) for i in range(max(names) + 1)])

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        names = pa.array(shared.value)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        known = (flat >= 0) & (flat < len(names))
        words = pc.if_else(pa.array(known), names.take(pa.array(np.where(known, flat, 0))), None)
        held = np.append(0, np.cumsum(words.is_valid().to_numpy(zero_copy_only=False)))
        cuts = held[np.append(0, np.cumsum(lengths))]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.drop_null()), " ")

    return encoded.withColumn(text_col, decode(ids_col))
