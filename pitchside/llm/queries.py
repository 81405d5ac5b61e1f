"""One job per text operator: ``(spark, folder) -> DataFrame`` over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (
    bpe, exact_dedup, filter_audit, hmm, language_id, mixing, secret_scan, simhash, suffix_dedup,
    token_alignment, toxicity, url_filter,
)
from pitchside.llm.columns import text_or_empty
from pitchside.session import materialize


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    both = bpe.decode(bpe.encode(docs, tokenizer_file()).drop("text"), tokenizer_file())
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which row of its text stays, and how many rows share the text."""
    return exact_dedup.text_copies(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the weights of their sources: words taken from each document."""
    drawn = mixing.draw(_read(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed shapes, and all spans as text."""
    found = secret_scan.scan(_read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


#: Which parts of the web are left out, and which are let in again.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by the rules on hosts and paths."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints differ in two bits at most."""
    found = simhash.near_copies(_read(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _id_remainder(parts: int) -> Column:
    """A stable part, from 0, of each document: the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _read(spark, folder, "labels").where(_id_remainder(3) != 1))
    return toxicity.add_score(docs, model, score="score").select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model trained on four fifths of them."""
    return hmm.score(_read(spark, folder, "documents"), held_out=_id_remainder(5) == 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the strings of 100 bytes that start earlier, too: sizes and a digest of what is left."""
    cut = suffix_dedup.remove_repeats(_read(spark, folder, "documents"), length=100)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and the good and toxic documents lost.

    A: under 200 words; B: under half of the words differ; C: over 2 % capitals;
    D: characters of markup or code; E: a repeat of a document with a smaller id.
    """
    rows = materialize(_read(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        filter_audit.too_few_words(200).alias("A"), filter_audit.too_repetitive(50).alias("B"),
        filter_audit.too_many_capitals(2).alias("C"), filter_audit.holds_any("#$%&*|").alias("D"),
        F.sha2(text_or_empty(), 256).alias("digest")), "filter_results")
    labels = _read(spark, folder, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = filter_audit.add_repeats(rows, "digest", "E").join(labels, "doc_id", "left")
    sets = filter_audit.failure_sets(marked, [*"ABCDE", "good", "toxic"])
    return filter_audit.audit_orders(sets, "ABCDE", {"good_lost": 5, "toxic_lost": 6})


def token_alignment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers over every document: groups of tokens, and how common the linked tokens are."""
    aligned = token_alignment.align(_read(spark, folder, "documents"), tokenizer_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    written = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.add_link_counts(written).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them, and how many stretches of one language it has."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_id_remainder(3) != 1))
    return language_id.add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", F.size("language.spans").alias("n_spans"))
