"""The text jobs: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import contaminated
from shelfwise.llm.language_id import identify_languages, learn_languages
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicate_classes
from shelfwise.llm.ngram_lm import learn_ngrams, score_texts
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.pair_codec import decode_ids, encode_texts
from shelfwise.llm.quality_model import learn_quality, score_quality
from shelfwise.llm.quality_rules import judge_quality
from shelfwise.llm.texts import fold
from shelfwise.llm.token_alignment import align_tokens, with_link_counts
from shelfwise.llm.token_count import token_counts
from shelfwise.llm.url_filter import judge_urls, learn_urls, matching_rule, url_parts

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url; urls that a rule decides train the model for the others."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rule = matching_rule(*url_parts(F.col("url")), URL_RULES)
    verdict = F.element_at(F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair]), rule)
    labelled = pages.select("url", verdict.alias("verdict")).filter(F.col("verdict").isNotNull())
    return judge_urls(pages, URL_RULES, learn_urls(labelled))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    documents = _table(spark, folder, "documents")
    model = learn_languages(documents.filter(fold("doc_id", 5) != 0))
    found = identify_languages(documents, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: fixed limits first, then the weighed votes of the quality rules."""
    judged = judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = learn_quality(documents, labels.filter(fold("doc_id", 3) != 1))
    scored = score_quality(documents, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how similar they are."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and a similar text that links it with the class."""
    return near_duplicate_classes(_table(spark, folder, "documents")).drop("_row")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model, words = learn_ngrams(documents.filter(fold("doc_id", 7) != 2))
    scored = score_texts(documents, model, words)
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how common their links are."""
    aligned = align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    fingerprint = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = with_link_counts(aligned.withColumn("groups_sha256", fingerprint).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, with fingerprints of their ids and of the text decoded from them."""
    vocabulary = _tokenizer("word_bpe_49k.json")
    coded = decode_ids(encode_texts(_table(spark, folder, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
