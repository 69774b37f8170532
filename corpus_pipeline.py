"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last one returns token ids.  ``run`` applies them in order and keeps
each stage's result as a table, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import line_quality, quality_rules, simhash, source_mix, word_bpe
from hearth.llm.queries import MIN_QUALITY
from hearth.llm.tables import WORD, stored, text_batches
from hearth.sources.tables import read_table


def sound_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep; those labelled good are trusted."""
    trusted = read_table(spark, base, "labels").where("quality = 1").select("doc_id")
    judged = quality_rules.judge_documents(docs, trusted, result="_judged")
    return judged.where("_judged.kept").drop("_judged")


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose lines are good.  The fit uses the labelled documents of the
    whole table, bad ones that an earlier stage has rejected included."""
    text_batches(spark)
    model = line_quality.train(read_table(spark, base, "documents"),
                               read_table(spark, base, "labels"))
    scored = line_quality.score_documents(docs, model, score_column="_score")
    return scored.where(F.col("_score") >= MIN_QUALITY).drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    text_batches(spark)
    return simhash.first_of_groups(docs, shingle_words=4, max_bits=4)


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, shuffled by shard."""
    # All columns travel in one, so that none clashes with those of the mix.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source",
                         F.regexp_count("text", F.lit(WORD)).alias("size"))
    return source_mix.draw_documents(source_mix.mix_sources(packed)).select("doc.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to."""
    text_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = docs.select("doc_id", "lang", "source",
                          word_bpe.encode(F.col("text"), path).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).withColumn(
        "decoded_sha256", word_bpe.digests(F.col("token_ids"), path)["decoded"])


STAGES = [
    ("quality rules", sound_documents),
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("source mixture", mixed_documents),
    ("word pieces", encoded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stage to the documents of a data folder."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
