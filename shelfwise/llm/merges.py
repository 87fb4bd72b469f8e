"""Rank-synchronous byte-pair merging of many words at once in ragged numpy arrays.

All words lie one after the other in one array of symbols.  In every step each word applies its own
lowest-ranked adjacent pair at all places at once, until no pair of the vocabulary is left.  This equals
merging one place at a time when every symbol is made by exactly one merge: pairs that hold a new symbol
then rank behind the merge that made it.
"""

from __future__ import annotations

import numpy as np

NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairMerges:
    """The merges of a byte-level BPE model, as its JSON file lists them."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("a byte-level BPE model is needed")
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.base = max(ids.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.base + ids[b] for a, b in pairs], np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)
        if len(np.unique(self.made)) != len(self.made):
            raise ValueError("two merges of the vocabulary make the same symbol")
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.of_byte = np.array([ids[c] for c in byte_symbols()], np.int32)
        self.of_last = np.array([ids[c + suffix] for c in byte_symbols()], np.int32)
        every = np.arange(65536)
        self.first_rank = self.ranks(self.of_byte[every >> 8], self.of_byte[every & 255])
        self.last_rank = self.ranks(self.of_byte[every >> 8], self.of_last[every & 255])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_RANK)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbols of all words in order, number of symbols of each word).

        ``data`` holds the words' bytes one after the other, ``sizes`` how many each has, one at least.
        """
        if not len(sizes):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        ends = np.cumsum(sizes)
        last = np.zeros(len(data), bool)
        last[ends - 1] = True
        symbols = np.where(last, self.of_last[data], self.of_byte[data])
        pair = (data[:-1].astype(np.int64) << 8) | data[1:]
        rank = np.append(np.where(last[1:], self.last_rank[pair], self.first_rank[pair]), NO_RANK)
        rank[last] = NO_RANK  # a word's last symbol has no right neighbour
        final = np.full(len(data), -1, np.int32)
        place = np.arange(len(data))
        while len(symbols):
            starts = np.append(0, np.flatnonzero(last[:-1]) + 1)
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            going = np.repeat(lowest != NO_RANK, lengths)
            if not going.all():  # finished words leave the arrays
                final[place[~going]] = symbols[~going]
                symbols, rank, last, place = symbols[going], rank[going], last[going], place[going]
                lengths, lowest = lengths[lowest != NO_RANK], lowest[lowest != NO_RANK]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # of overlapping hits (one symbol repeated) every second one merges, counted from the left
            begins = np.append(True, np.diff(hit) != 1)
            hit = hit[(hit - hit[begins][np.cumsum(begins) - 1]) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            last[hit] = last[hit + 1]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            now = np.cumsum(stay)[hit] - 1  # where the merged symbols lie after the others have gone
            symbols, rank, last, place = symbols[stay], rank[stay], last[stay], place[stay]
            changed = np.concatenate([now, now[now > 0] - 1])
            changed = changed[~last[changed]]
            rank[now] = NO_RANK
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        kept = final >= 0
        return final[kept], np.add.reduceat(kept.astype(np.int64), ends - sizes)
