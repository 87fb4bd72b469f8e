"""Models over texts and urls: quality, language, url verdicts, rule votes and likelihoods."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import ngram_lm
from shelfwise.llm.language_id import codewords, identify_languages, learn_languages
from shelfwise.llm.ngram_lm import learn_ngrams, score_texts
from shelfwise.llm.quality_model import learn_quality, score_quality
from shelfwise.llm.quality_rules import judge_quality, text_counts
from shelfwise.llm.texts import fold
from shelfwise.llm.url_filter import judge_urls, learn_urls

SCHEMA = "doc_id bigint, text string, lang string, score string, length string"


def table(spark, texts, langs=None):
    """Documents with extra columns whose names operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, "x", "y") for i, (t, g) in enumerate(zip(texts, langs, strict=True))], SCHEMA)


def odd_rows():
    return [(None, None, None, None, None), (7, "", None, None, None), (7, "", None, None, None), (8, " \n\t ", "en", None, None), (9, "x" * 300_000, "en", None, None)]


def sentence(words, n, draw):
    return " ".join(draw.choice(words) for _ in range(n)) + "."


def test_folds_follow_crc32_of_the_written_id(spark):
    rows = spark.range(50).select("id", fold("id", 7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 7 for r in rows)


def test_quality_model_finds_held_out_junk(spark):
    draw = random.Random(1)
    words = "the river bends around old stone houses where children play and dogs sleep".split()
    good = [sentence(words, 150, draw) for _ in range(60)]
    bad = [" ".join(f"{draw.choice(words).upper()}!!" for _ in range(120)) for _ in range(60)]  # made-up shouting
    docs = table(spark, good + bad).withColumn("quality", (F.col("doc_id") < 60).cast("int"))
    model = learn_quality(docs, docs.filter("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held_out = [i for i in range(120) if i % 3 == 1]
    assert sum((scores[i] >= 0.5) == (i < 60) for i in held_out) >= 0.95 * len(held_out)
    odd = score_quality(spark.createDataFrame(odd_rows(), SCHEMA), model).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 for r in odd)
    assert learn_quality(docs, docs.filter("quality = 1")) == 1.0 and learn_quality(docs, docs.limit(0)) == 0.5
    assert score_quality(docs.limit(0), model).count() == 0


def test_language_codes_and_unknown_texts(spark):
    draw = random.Random(2)
    vocabulary = {"en": "the house and with that river from".split(), "de": "das haus und mit dass fluss von".split(), "fr": "la maison et avec que le fleuve".split()}
    langs = [draw.choice(list(vocabulary)) for _ in range(150)]
    docs = table(spark, [sentence(vocabulary[g], 30, draw) for g in langs], langs)
    model = learn_languages(docs.filter("doc_id % 5 <> 0"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == langs[i] for i in range(0, 150, 5))
    odd = {(r.doc_id, r.lang_pred) for r in identify_languages(spark.createDataFrame([*odd_rows(), (3, "12 34!", "en", None, None)], SCHEMA), model).collect()}
    assert {(None, "und"), (7, "und"), (8, "und"), (3, "und")} <= odd
    assert learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("languages", [2, 4, 9, 30])
def test_codewords_differ(languages):
    codes = codewords(languages)
    distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(distances) >= (1 if languages == 2 else 2)


def test_url_rules_and_learned_verdicts(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://WWW.a.net/en/1?x#y", "https://a.net/fr/", "https://a.net", "https://xa.net/en/1", None, "no scheme", "ftp://h.org?q=://z.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labelled = spark.createDataFrame([(f"http://{'spam' if i % 2 else 'news'}{i}.org/{i}", "block" if i % 2 else "allow") for i in range(80)], "url string, verdict string")
    model = learn_urls(labelled)
    rows = {r.page_id: r for r in judge_urls(pages, rules, model).collect()}
    assert [rows[i].rule for i in range(7)] == ["a.net/en/", "net/", None, "net/", None, None, None]
    assert (rows[0].host, rows[0].path, rows[0].verdict, rows[1].verdict) == ("www.a.net", "/en/1", "allow", "block")
    assert (rows[4].host, rows[4].path, rows[5].host, rows[6].host, rows[6].path) == ("", "", "", "h.org", "")
    fresh = spark.createDataFrame([(1, "http://spam999.org/5"), (2, "http://news998.org/6")], "page_id int, url string")
    assert [r.verdict for r in judge_urls(fresh, rules, model).orderBy("page_id").collect()] == ["block", "allow"]
    assert learn_urls(labelled.limit(0)) == 0.5 and judge_urls(pages.limit(0), rules, 0.5).count() == 0


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_text_counts_match_plain_python():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["a", "b ", "é", "\n", " ", "#", "\x1c", "　", "a a a a a a a a a\n"]) for _ in range(draw.randint(0, 60)))
        assert text_counts(text.encode())[:5] == brute_counts(text), repr(text)


def test_votes_reject_junk_and_keep_prose(spark):
    draw = random.Random(4)
    words = [a + b for a in "stone river house garden window".split() for b in "s ed ing er ly".split()]
    good = ["\n".join(sentence(words, 15, draw) for _ in range(8)) for _ in range(90)]
    bad = [" ".join(draw.choice(words) + "###" for _ in range(100)) for _ in range(10)]  # made-up symbol junk
    rows = {r.doc_id: r.quality for r in judge_quality(table(spark, good + bad)).collect()}
    assert all((rows[i] >= 0.5) == (i < 90) for i in range(100))
    assert judge_quality(spark.createDataFrame(odd_rows(), SCHEMA)).count() == 5
    assert judge_quality(table(spark, good).limit(0)).count() == 0


def test_likelihoods_have_an_exact_base_and_learn(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(60):  # a word is often followed by the one that goes with it
        text = []
        while len(text) < 80:
            word = min(198, int(draw.expovariate(0.05)))
            text += words[word : word + 2] if draw.random() < 0.7 else [words[word]]
        texts.append(" ".join(text))
    texts += ["New Unseen", "", "W1　w2 W1"]
    docs = table(spark, texts)
    model, counts = learn_ngrams(docs.filter("doc_id % 7 <> 2 and doc_id < 60"))
    split = [[*(w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t)), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(split) if i % 7 != 2 and i < 60 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    rows = {r.doc_id: r for r in score_texts(docs, model, counts).collect()}
    for i, ws in enumerate(split):
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws)
        assert rows[i].base_score == pytest.approx(base, abs=1e-6)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
    held_out = [i for i in range(60) if i % 7 == 2]
    assert sum(rows[i].score for i in held_out) > 0.95 * sum(rows[i].base_score for i in held_out)
    assert all(r.score <= 0 for r in rows.values())
    assert score_texts(spark.createDataFrame(odd_rows(), SCHEMA), model, counts).count() == 5
    empty, none = learn_ngrams(docs.limit(0))
    assert score_texts(docs, empty, none).filter("n_known > 0").count() == 0


def test_learning_ngrams_broadcasts_no_table(spark, monkeypatch, capsys):
    """A table that is broadcast for a join is built in the driver's memory."""
    monkeypatch.setattr(ngram_lm, "FREQUENT_WORDS", 5)
    write = ngram_lm.written

    def shown(frame):
        frame.explain()
        return write(frame)

    monkeypatch.setattr(ngram_lm, "written", shown)
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        _, rest = learn_ngrams(table(spark, [f"w{i % 3} w{i % 7} w{i}" for i in range(40)]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert rest.pairs.filter("weight > 0").count() == rest.pairs.count() > 40


@pytest.mark.parametrize("limits", [{}, {"FREQUENT_WORDS": 5}, {"FILTER_BITS": 4096}, {"FREQUENT_WORDS": 5, "FILTER_BITS": 64}])
def test_likelihoods_count_every_word_pair(spark, monkeypatch, limits):
    """Scores equal a plain computation over all pairs, wherever the model keeps them."""
    for name, value in limits.items():
        monkeypatch.setattr(ngram_lm, name, value)
    monkeypatch.setattr(ngram_lm, "ENTRY_BITS", 64)  # so that no unseen pair is taken for a seen one
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[min(int(draw.expovariate(0.08)), 59)] for _ in range(draw.randint(0, 40))) for _ in range(80)]
    docs = table(spark, [*texts, "w1 never w2 seen"])
    model, rest = learn_ngrams(docs.filter("doc_id < 60"))
    split = [[*t.split(), ngram_lm.END] for t in [*texts, "w1 never w2 seen"]]
    seen = Counter(w for ws in split[:60] for w in ws)
    pairs = Counter(p for ws in split[:60] for p in zip([ngram_lm.END, *ws], ws, strict=False))

    def worths(counts):
        """The mean count of each level less what chance takes, by the counts of counts."""
        of, n = Counter(counts.values()), Counter(c.bit_length() for c in counts.values())
        loss = [min(max(r - (r + 1) * of[r + 1] / of[r], 0.1), 0.95 * r) if of[r] else 0.75 for r in (1, 2, 3)]
        means = {q: sum(c for c in counts.values() if c.bit_length() == q) / n[q] for q in n}
        return {q: max(m - loss[min(q, 3) - 1], 0.05 * m) for q, m in means.items()}

    one, two, total = worths(seen), worths(pairs), sum(seen.values())
    unknown = max(1 - sum(one[c.bit_length()] for c in seen.values()) / total, 1 / (total + len(seen) + 1))
    gained = Counter()
    for (u, _), c in pairs.items():
        gained[u] += two[c.bit_length()]
    rows = {r.doc_id: r.score for r in score_texts(docs, model, rest).collect()}
    for i, ws in enumerate(split):
        score = 0.0
        for u, w in zip([ngram_lm.END, *ws], ws, strict=False):
            left = max(1 - gained[u] / seen[u], 0.001) if seen[u] else 1.0
            pair = two[pairs[u, w].bit_length()] / seen[u] if pairs[u, w] else 0.0
            score += math.log10(pair + left * (one[seen[w].bit_length()] / total if seen[w] else unknown))
        assert rows[i] == pytest.approx(score, abs=1e-6)
