"""Deduplication, decontamination, token counts and packing, against plain versions of the same."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import near_duplicates
from shelfwise.llm.decontamination import contaminated, drop_contaminated
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicate_classes, one_of_each
from shelfwise.llm.packing import cover, pack_documents, whole
from shelfwise.llm.token_count import token_counts

SCHEMA = "doc_id bigint, text string, n_chars bigint, length string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    return {n: os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json") for n in ("byte_bpe_50k", "word_bpe_49k")}


def odd_texts(n, seed=1):
    draw = random.Random(seed)
    parts = ["a", "B", "é", "É", " ", "\n", "1", ".", ",", "'s", "ΑΣ", "İ", "͸", "\x00", "\x1c", "　", "🎉", "<|endoftext|>", "<|", "the ", "aaaa"]
    return [None, "", " ", "a" * 20_000, *("".join(draw.choice(parts) for _ in range(draw.randint(1, 50))) for _ in range(n))]


def words(draw, n):
    return [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randint(0, 999)}" for _ in range(n)]


def test_token_counts_equal_the_library(spark, vocabularies):
    texts = odd_texts(400)
    library = Tokenizer.from_file(vocabularies["byte_bpe_50k"])
    for r in token_counts(table(spark, texts), vocabularies["byte_bpe_50k"]).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_pieces_hold_all_ids_once_and_fill_sequences(spark, vocabularies):
    texts, size = odd_texts(300), 64
    library = Tokenizer.from_file(vocabularies["word_bpe_49k"])
    rows = pack_documents(table(spark, texts), vocabularies["word_bpe_49k"], size).collect()
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert r.start == r.piece * size and r.length == min(size, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id][r.piece] = r.length
        assert len(ids) - size * max(pieces[r.doc_id]) > 0
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) + 1
    assert pack_documents(table(spark, ["a"]).limit(0), vocabularies["word_bpe_49k"], size).count() == 0


@pytest.mark.parametrize("lengths, most", [([60] * 10 + [40] * 20, 17), ([34, 33, 33] * 50, 50), ([100] * 7, 7), ([1] * 250, 3), ([51] * 9, 9), ([], 0)])
def test_plans_hold_every_length_once(lengths, most):
    counts = np.bincount(np.array(lengths, int), minlength=101)
    back, used = np.zeros(101, int), 0
    for taken, number in whole(counts, cover(counts)):
        assert sum(k * n for k, n in taken.items()) <= 100
        used += number
        for k, n in taken.items():
            back[k] += n * number
    assert (back == counts).all() and used <= most


def test_later_repeated_passages_go(spark):
    draw = random.Random(6)
    line = lambda n: " ".join(words(draw, n))
    passage, long, short = [line(20), "", line(25), line(15)], line(70), line(12)
    texts = [
        "\n".join([short, *passage, line(9)]), "\n".join([line(30), *passage, short, long]), "\n".join([short, line(40), long]),
        "\n".join([passage[0], line(30), passage[2]]), None, "", long, "\n".join([long, line(8), long]),
    ]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[3].text == texts[3]
    first, second = texts[1].split("\n"), texts[2].split("\n")
    assert rows[1].text.split("\n") == [first[0], *first[5:]] and rows[1].removed_lines == 4
    assert rows[2].text.split("\n") == second[:2]
    assert rows[4].text is None and rows[5].text == "" and rows[6].text == ""
    assert rows[7].text == texts[7].split("\n")[1]
    twice = table(spark, texts).unionByName(table(spark, texts))
    assert sorted(map(str, drop_repeated_lines(twice).distinct().collect())) == sorted(map(str, rows.values()))
    assert drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_repeated_runs_go_to_their_last_line(spark):
    draw = random.Random(16)
    line = lambda n: " ".join(words(draw, n))
    run, other = [line(25), line(25), line(3)], [line(4), line(60), line(5), line(44), "", line(2)]
    own = [line(7) for _ in range(4)]
    texts = ["\n".join(t) for t in ([*run, own[0], *other], run, [own[1], *other, own[2], *run, own[3]], [own[0], run[1], run[2]])]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "", "\n".join(own[1:]), texts[3]]
    assert [rows[i].removed_lines for i in range(4)] == [0, 3, 9, 0]


def without_repeats_by_hand(texts, words=50):
    """Every line goes that lies in a run of lines of so many words which has occurred before."""
    docs = [[(n, line) for n, line in enumerate(t.split("\n")) if line.split()] for t in texts]
    seen, out = {}, []
    for d, own in enumerate(docs):
        for i in range(len(own)):
            for j in range(i, len(own)):
                if sum(len(line.split()) for _, line in own[i : j + 1]) >= words:
                    seen.setdefault(tuple(line for _, line in own[i : j + 1]), (d, i))
    for d, own in enumerate(docs):
        gone = set()
        for i in range(len(own)):
            for j in range(i, len(own)):
                if seen.get(tuple(line for _, line in own[i : j + 1]), (d, i)) < (d, i):
                    gone.update(range(own[i][0], own[j][0] + 1))
        out.append("\n".join(line for n, line in enumerate(texts[d].split("\n")) if n not in gone))
    return out


def test_removed_lines_equal_a_plain_search(spark):
    draw = random.Random(29)
    lines = [" ".join(words(draw, n)) for n in (12, 12, 12, 25, 3, 30, 55)] + [""]
    a, b, c = lines[:3]
    texts = ["\n".join([a, b, a, c, a]), "\n".join([a, c, a, b, a]), *("\n".join(draw.choice(lines) for _ in range(draw.randint(1, 9))) for _ in range(80))]
    expected = without_repeats_by_hand(texts)
    assert expected[1] == texts[1] and sum(x != y for x, y in zip(texts, expected)) > 20
    rows = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_columns_with_names_used_inside_stay(spark):
    names = ["_runs", "_hash", "_row", "_mark", "_stays", "_found", "_id", "_text", "_all"]
    text = " ".join(words(random.Random(31), 60))
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names), (None, "x", *names)], f"doc_id bigint, text string, {', '.join(f'{n} string' for n in names)}")
    bench = spark.createDataFrame([(1, text)], "item_id bigint, text string")
    for kept, ids in ((drop_repeated_lines(docs).drop("removed_lines"), {1, 2, None}), (one_of_each(docs), {1, None}), (drop_contaminated(docs, bench), {None})):
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ids
        assert all(list(r)[2:] == names for r in kept.collect())


def brute_classes(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


def test_near_duplicate_classes_match_all_pairs(spark):
    draw = random.Random(7)
    texts = [None, "", "  ", "one two", "one two", "one two three"]
    for _ in range(25):
        base = words(draw, draw.randint(40, 200))
        for edits in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(edits // 2):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    expected = brute_classes(texts)
    assert [rows[i].class_id for i in range(len(texts))] == expected
    kept = one_of_each(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected)) and kept.columns == docs.columns
    assert one_of_each(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c", None, None), (None, None, None, None), (None, "a b c", None, None)], SCHEMA)
    assert one_of_each(nameless).count() == 2


def test_links_are_similar_and_connect_every_class(spark):
    draw = random.Random(19)
    texts = ["one two", "one two", "alone"]
    for n in (40, 2, 3):
        base = words(draw, 150)
        texts += [" ".join(f"new{k}" if i in draw.sample(range(150), 3) else w for i, w in enumerate(base)) for k in range(n)]
    texts += texts[5:9]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    rows = {r.doc_id: r for r in near_duplicate_classes(table(spark, texts)).collect()}
    expected, linked = brute_classes(texts), defaultdict(set)
    for i, r in rows.items():
        assert (r.class_id, r.text_id) == (expected[i], texts.index(texts[i]))
        if r.similar_id is not None:
            both = sets[i] & sets[r.similar_id]
            assert r.similarity == len(both) / len(sets[i] | sets[r.similar_id]) >= 0.8 and texts[i] != texts[r.similar_id]
        linked[r.class_id].add(r.similar_id)
    assert all((None in own) == (len({texts[i] for i in rows if expected[i] == c}) == 1) for c, own in linked.items())


def test_pairs_grow_with_a_family_not_with_its_square(spark, monkeypatch):
    sizes, made = [], near_duplicates.prune

    def counted(pairs):
        sizes[-1] += pairs.count()
        return made(pairs)

    monkeypatch.setattr(near_duplicates, "prune", counted)
    draw = random.Random(23)
    base = words(draw, 300)
    for n in (200, 400, 800):
        sizes.append(0)
        texts = [" ".join(f"new{k}" if i in places else w for i, w in enumerate(base)) for k in range(n) for places in [draw.sample(range(300), 3)]]
        classes = [r.class_id for r in near_duplicate_classes(table(spark, texts)).orderBy("doc_id").collect()]
        assert classes == (brute_classes(texts) if n == 200 else [0] * n)
    assert sizes[2] < 3 * sizes[1] < 9 * sizes[0]


@pytest.mark.parametrize("block", [near_duplicates.GROUP_BLOCK, 20_000])
def test_every_link_of_a_large_family_is_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block // 500)
    draw = random.Random(29)
    base = words(draw, 200)
    texts = [" ".join(f"new{k}" if i in places else w for i, w in enumerate(base)) for k in range(150) for places in [draw.sample(range(200), draw.randint(1, 4))]]
    texts += [*texts[:20], "alone", ""]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    different = {t: s for t, s in zip(texts, sets, strict=True) if t}
    rows = {r.doc_id: r for r in near_duplicate_classes(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        shares = [len(sets[i] & s) / len(sets[i] | s) for t, s in different.items() if t != text and text]
        assert rows[i].n_links == sum(x >= 0.8 for x in shares)
        assert rows[i].similarity == max((x for x in shares if x >= 0.8), default=None)
    assert [rows[i].class_id for i in range(len(texts))] == brute_classes(texts)


def test_two_families_joined_by_outlying_members_are_one_class(spark):
    draw = random.Random(17)
    texts = []

    def changed(text, word, *places):
        return [word if i in [5 * p + 2 for p in places] else w for i, w in enumerate(text)]

    for _ in range(12):
        one = words(draw, 464)
        other = changed(one, "other", *range(30, 39))
        # texts that differ in up to ten places are similar: across the families only the last two are
        texts += [changed(one, "left", k) for k in range(30)] + [changed(other, "right", k) for k in range(54, 84)]
        texts += [changed(changed(changed(one, "other", 30, 31, 32), "both", 40, 41, 42), "left", 50, 51)]
        texts += [changed(changed(other, "both", 40, 41, 42), "right", 52, 53)]
    rows = near_duplicate_classes(table(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 62 for i in range(len(texts))}


def test_documents_with_benchmark_passages(spark):
    draw = random.Random(8)
    items = [" ".join(words(draw, n)) for n in (12, 30, 60, 3)]
    near = items[2].split()
    near[0], near[59] = "other", "ends"
    filler = lambda: " ".join(words(draw, 40))
    texts = [
        f"{filler()}\n{items[0]}. {filler()}", items[1].upper(), f"{filler()} {' '.join(near)}", filler(), items[3],
        " ".join(items[2].split()[:25]), None, "", f"{items[0]} {items[1]}",
    ]
    docs = table(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (9, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (8, 0), (8, 1)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6, 7]
    assert contaminated(docs.limit(0), bench).count() == 0 and contaminated(docs, bench.limit(0)).count() == 0


def test_near_copies_of_items_that_share_text_are_found(spark):
    draw = random.Random(18)
    shared, single = words(draw, 95), " ".join(words(draw, 20))
    items = [(i, " ".join([*shared, *words(draw, 5)])) for i in range(5)]
    copy = items[2][1].split()
    copy[50] = "changed"
    docs = table(spark, [" ".join([*words(draw, 30), *copy, *words(draw, 30)]), f"{single} {' '.join(words(draw, 9))}", " ".join(words(draw, 80))])
    bench = spark.createDataFrame([*items, *items, (None, single), (None, single)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated(docs, bench).collect()}
    assert {(0, 2), (1, None)} <= set(found) <= {*((0, i) for i in range(5)), (1, None)}
    assert found[0, 2] >= 91 / 101 and found[1, None] == 1


@pytest.mark.parametrize("at", ["ends", "middle"])
def test_near_copies_of_items_of_all_lengths_are_found(spark, at):
    draw, items, texts, expected = random.Random(37), [], [], set()
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    for n in range(300):
        item = words(draw, draw.randint(12, 200))
        copy, changed = list(item), draw.randint(0, len(item) // 9)
        if at == "ends":
            copy[len(item) - changed :] = words(draw, changed)
        elif changed:
            first = draw.randint(1, len(item) - changed)
            copy[first : first + changed] = words(draw, changed)
        both = shingles(item) & shingles(copy)
        if len(both) >= 0.8 * len(shingles(item) | shingles(copy)):
            expected.add((n, n))
        items.append((n, " ".join(item)))
        texts.append(" ".join([*words(draw, 40), *copy, *words(draw, 40)]))
    found = {(r.doc_id, r.item_id) for r in contaminated(table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert len(expected) > 150 and len(found & expected) >= 0.95 * len(expected)
    assert all(d == i for d, i in found)
