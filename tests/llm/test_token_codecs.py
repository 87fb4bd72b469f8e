"""Pair encoding, token alignment and periodic runs, against plain versions of the same."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.merges import byte_symbols
from shelfwise.llm.pair_codec import PairEncoder, decode_ids, encode_texts
from shelfwise.llm.repeats import periodic_runs, run_report
from shelfwise.llm.token_alignment import Aligner, align_tokens, with_link_counts

SCHEMA = "doc_id bigint, text string, block string, _row int, ids int"
PARTS = [
    "a", "B", "é", "É", " ", "  ", "\n", "\t", "1", ".", ",", "'s", "ΑΣ", "İ", "͸", "\x00", "\x1c", "　", "🎉", "<|endoftext|>", "<s>", "<|", "the ", " the quick",
    "aaaa", "́", "\xa0", "가", "ᄀ", "ᅡ", "ﬁ", "▁",
]


def odd_texts(n, seed=1, parts=PARTS):
    draw = random.Random(seed)
    return [None, "", " ", "a ", "  a", "x" * 5000, *("".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(n))]


def table(spark, texts):
    """Other columns have the names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def files():
    return {n: os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")}


def test_ids_and_their_text_equal_the_library(spark, files):
    texts, library = odd_texts(500), Tokenizer.from_file(files["word_bpe_49k.json"])
    docs = table(spark, texts)
    coded = decode_ids(encode_texts(docs.unionByName(docs), files["word_bpe_49k.json"]), files["word_bpe_49k.json"]).collect()
    assert len(coded) == 2 * len(texts)
    for r in coded:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), files["word_bpe_49k.json"]).count() == 0


def test_ids_that_are_missing_or_unknown_decode_to_nothing(spark, files):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, 10**6, -4, 320])], "n int, ids array<int>")
    assert [r.decoded for r in decode_ids(rows, files["word_bpe_49k.json"]).orderBy("n").collect()] == ["", "", "a</w> a</w>"]


def test_long_words_merge_like_short_ones(files):
    with open(files["word_bpe_49k.json"], encoding="utf-8") as f:
        encoder = PairEncoder(f.read())
    draw = random.Random(3)
    words = ["".join(draw.choice("aehlnst") for _ in range(draw.randint(2, 32))) for _ in range(300)]
    assert dict(encoder.merge_short(words)) == {w: encoder.merge_long(w) for w in words}


def aligned_by_hand(text, first, second):
    """(ids of both sides, groups, links) or None, by looking at every pair of tokens."""
    if not text:
        return None
    back = {c: b for b, c in enumerate(byte_symbols())}
    sides = [
        [(i, bytes(back[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids],
        [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)],
    ]
    if any(b"".join(b for _, b in side) != f" {text}".encode() for side in sides):
        return None
    spans = []
    for side in sides:
        ends = np.cumsum([len(b) for _, b in side]).tolist()
        spans.append([(i, end - len(b), end) for (i, b), end in zip(side, ends, strict=True)])
    a, b = spans
    groups, at = [], 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        groups.append("|".join(",".join(str(i) for i, begin, end in side if at <= begin and end <= cut) for side in spans))
        at = cut
    return len(a), len(b), groups, [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]


def test_alignment_equals_a_plain_one(spark, files):
    texts = odd_texts(250) + odd_texts(250, 2, PARTS[:12] + PARTS[22:25]) + ["the quick brown fox"] * 3
    first, second = Tokenizer.from_file(files["byte_bpe_50k.json"]), SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])
    first.encode_special_tokens = True
    plain = [aligned_by_hand(t, first, second) for t in texts]
    held = Counter(link for p in plain if p for link in set(p[3]))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    assert 100 < sum(p is None for p in plain) < 500
    docs = table(spark, texts)
    rows = with_link_counts(align_tokens(docs, files["byte_bpe_50k.json"], files["piece_bpe_32k.model"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = plain[r.doc_id] or (0, 0, [], [])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (a, b, len(groups), len(links), ";".join(groups))
        assert (r.n_best, r.count_sum) == (sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links))
    assert with_link_counts(align_tokens(docs.limit(0), files["byte_bpe_50k.json"], files["piece_bpe_32k.model"])).count() == 0


def test_memory_of_aligning_does_not_follow_the_number_of_parts(files):
    with open(files["byte_bpe_50k.json"], encoding="utf-8") as a, open(files["piece_bpe_32k.model"], "rb") as b:
        aligner = Aligner(a.read(), b.read())
    parts = [f"shelf{i * 7919:x}" for i in range(60_000)]
    tracemalloc.start()
    found = aligner.align(parts)
    held, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most - held < 50e6
    pieces = [aligner.align(parts[a : a + 7_000]) for a in range(0, len(parts), 7_000)]
    assert all(list(values) == [v for piece in pieces for v in piece[name]] for name, values in found.items())


def runs_by_hand(words):
    """Every period on its own, the shortest one of equal stretches."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(24, 3 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_runs_equal_a_plain_search(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "a " * 24, "a " * 23, "\tb\x0bb\r" * 30, "z " * 3000]
    for _ in range(300):
        words = []
        for _ in range(draw.randint(1, 5)):
            unit = [draw.choice("abé") for _ in range(draw.randint(1, 40))]
            words += unit * draw.randint(1, 8) + unit[: draw.randint(0, len(unit))]
        texts.append(" ".join(words))
    docs = table(spark, texts)
    rows = periodic_runs(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        runs = runs_by_hand(words) if r.doc_id != 6 else [(0, 1, 3000)]
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_repeats_is_told(spark):
    texts = [" ".join("x y".split() * 15 + ["new"] + ["z"] * 30 + ["u", "v"] * 12), "no run here"]
    first, second = run_report(table(spark, texts)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 31, 30, 1, 30000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
