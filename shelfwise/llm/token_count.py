"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into pre-tokens.  Those not met before are held together as one ragged numpy array of
byte symbols and merged rank-synchronously (``merges``): in every step each pre-token applies its own
lowest-ranked pair.  The symbols that survive are the tokens.

Rows: one per input row, repeated rows included.  A NULL text counts as empty (0 bytes, 0 tokens).  Special
tokens written inside a text count as one token, as tokenizer libraries do by default.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame

from shelfwise.llm.merges import PairMerges
from shelfwise.llm.texts import id_type, map_batches, runs, texts_of

#: the byte-level pre-token pattern that goes with such vocabularies
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PRE_TOKENS = 400_000
CHUNK_CHARS = 2_000_000


class TokenCounter:
    """Counts the tokens of texts for one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("a plain byte-level BPE vocabulary is needed")
        self.merges = PairMerges(model)
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(PRE_TOKEN).findall
        self.spans = regex.compile(PRE_TOKEN).finditer
        self.cache: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens of a text in which letters newer than the vocabulary's character tables count as symbols."""
        plain = "".join("͸" if unicodedata.category(c) == "Cn" else c for c in text)
        return [text[m.start() : m.end()] for m in self.spans(plain)]

    def learn(self, pieces: list[list[str]], texts: list[str]) -> None:
        """Count the pre-tokens not met so far; mend the split of texts with characters of unsure kind."""
        cache = self.cache
        if len(cache) > CACHED_PRE_TOKENS:
            cache.clear()
        new = {t for tokens in pieces for t in tokens if t not in cache}
        odd = {t for t in new if not t.isascii() and any(unicodedata.category(c) == "Cn" for c in t)}
        if odd:
            for i, tokens in enumerate(pieces):
                if not odd.isdisjoint(tokens):
                    pieces[i] = self.pre_tokens(texts[i])
                    new.update(t for t in pieces[i] if t not in cache)
        words = list(new)
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        cache.update(zip(words, self.merges.merge(np.frombuffer(b"".join(data), np.uint8), sizes)[1].tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        parts, owners = [], []
        for i, text in enumerate(texts):
            found = self.special.split(text) if self.special and self.special.search(text) else [text]
            counts[i] += len(found) - 1
            parts += found
            owners += [i] * len(found)
        for begin, end in runs(map(len, parts), CHUNK_CHARS):
            pieces = [self.split(t) for t in parts[begin:end]]
            self.learn(pieces, parts[begin:end])
            for i, tokens in zip(owners[begin:end], pieces, strict=True):
                counts[i] += sum(map(self.cache.__getitem__, tokens))
        return counts


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, ``vocabulary`` being the path of a tokenizer's JSON file.

    The file is read where the job is planned and travels with the tasks; it is a few megabytes whatever
    the corpus size.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def start():
        merger = TokenCounter(spec.value)

        def step(batch):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = merger.count(texts)
            return [batch.column(0), [len(t) if t.isascii() else len(t.encode()) for t in texts], counts, [n > limit for n in counts]]

        return step

    return map_batches(texts_of(documents, id_col, text_col), f"{id_col} {id_type(documents, id_col)}, n_bytes bigint, n_tokens bigint, over_limit boolean", start)
