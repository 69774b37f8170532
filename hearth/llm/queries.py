"""The operators applied to the stored tables of a data folder, each as a
function of the session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (kneser_ney, line_quality, main_text, phrase_search, quality_rules,
                        ranked_search, simhash, source_mix, token_spans, url_rules, vector_codes,
                        vector_links, word_bpe)
from hearth.llm.tables import WORD, stored, text_batches
from hearth.operators.metro import bounded_broadcast
from hearth.sources.tables import read_table

# Documents that score less are taken for bad.
MIN_QUALITY = 0.3
URL_RULES = [url_rules.HostRule("block", "net", "/"),
             url_rules.HostRule("allow", "example.net", "/en/"),
             url_rules.HostRule("block", "example.com", "/de/"),
             url_rules.HostRule("allow", "org", "/fr/")]


def quality_ngram_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it;
    documents labelled good are the trusted ones."""
    trusted = read_table(spark, base, "labels").where("quality = 1").select("doc_id")
    judged = quality_rules.judge_documents(
        read_table(spark, base, "documents").select("doc_id", "text"), trusted)
    return judged.select("doc_id", *(f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "ratio")))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    text_batches(spark)
    grouped = simhash.near_duplicates(read_table(spark, base, "documents"),
                                      shingle_words=4, max_bits=4)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def line_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document from its lines; a fifth of the documents is held
    out from the fit."""
    text_batches(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text").withColumn(
        "held_out", _held_out(5, 0))
    model = line_quality.train(docs.where("not held_out"), read_table(spark, base, "labels"))
    return line_quality.score_documents(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def word_piece_round_trip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Word pieces of every document and the text they decode to, as digests.
    ``path`` defaults to the vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text_batches(spark)
    docs = read_table(spark, base, "documents").select(
        "doc_id", word_bpe.encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       word_bpe.digests(F.col("ids"), path).alias("sha256")).select(
        "doc_id", "n_tokens", F.col("sha256.ids").alias("ids_sha256"),
        F.col("sha256.decoded").alias("decoded_sha256"))


def line_token_counts(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text_batches(spark)
    docs = read_table(spark, base, "documents").select(
        "doc_id", token_spans.text_lines(F.col("text")).alias("lines"))
    counted = docs.select("doc_id", F.transform("lines", F.length).alias("chars"),
                          token_spans.section_tokens(F.col("lines"), path).alias("tokens"))
    return counted.select("doc_id", F.posexplode(F.arrays_zip("chars", "tokens")).alias(
        "line", "_line")).select("doc_id", "line", F.col("_line.chars").cast("long").alias("n_chars"),
                                 F.col("_line.tokens").alias("n_tokens"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"))
    mixed = source_mix.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).alias("taken"), "source", "draws")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model of all that are not held out."""
    text_batches(spark)
    docs = read_table(spark, base, "documents").select("doc_id", "text").withColumn(
        "held_out", _held_out(7, 2))
    model = kneser_ney.train(docs.where("not held_out"))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id", "held_out", "language.n_tokens", "language.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "language.base_score",
        "language.score")


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of a group is kept."""
    linked = vector_links.link_vectors(read_table(spark, base, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    text_batches(spark)
    pages = read_table(spark, base, "pages").select(
        "page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked.  The number in a URL's path is
    that of the document it shows; URLs of documents labelled bad teach the rules."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    number = F.regexp_extract(url_rules.url_path(F.col("url")), r"/([0-9]{1,18})\b", 1)
    labels = read_table(spark, base, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id")
    return url_rules.judge_urls(pages, labelled.select("url", "bad"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of
    how many items; the ids of these items as a digest."""
    text_batches(spark)
    found = phrase_search.find_items(read_table(spark, base, "documents"),
                                     read_table(spark, base, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"),
                      lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def vector_code_errors(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, how far it is off, and the errors of each label."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.encode(vectors, codebooks).drop("embedding"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    text_batches(spark)
    return ranked_search.rank_documents(read_table(spark, base, "documents"),
                                        read_table(spark, base, "benchmark"))
