"""Quality rules for documents: plain text measures, and likeness to trusted text.

The measures catch texts that are too short or repeat themselves.  The rest are
judged by how they are written: a log-likelihood ratio compares two multinomial
models of hashed n-grams, one counted over trusted documents and one over the
whole corpus.  The n-grams are every whole word, and every two neighbouring words by
their last three characters.  Whole words tell real ones from invented ones; the
pairs tell prose from lists and jumbled words in any language, and endings are shared
by words that occur once.  The ratio is averaged over a text's words and over its
pairs, so length does not matter, and every text is kept whose lower average is at or
above a fixed threshold.

Everything is built from Spark's own functions: no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import SPACE
from hearth.operators.metro import bounded_broadcast

# Numbers of the model for words, and for pairs, of which there are many more.
WORD_BUCKETS = 1 << 14
PAIR_BUCKETS = 1 << 18
ENDING_CHARS = 3
# N-grams that each bucket gets besides those counted, as often trusted as the corpus
# at large, so that rare ones weigh little.
PRIOR = 10
# Average log-likelihood ratio below which a text is rejected.  It lies between
# the good and the bad documents that were kept out of the trusted counts.
MIN_RATIO = -0.27
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Trusted ids are broadcast up to this many (16 bytes each), and joined by a
# shuffle beyond it.
BROADCAST_IDS = 2_000_000

SYMBOLS = "[#*$%&|<>]"


def with_words(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``_spaced``, the text with every separator turned into a
    space, and its ``_words``; a NULL text has none."""
    spaced = F.coalesce(F.col(column), F.lit(""))
    for separator in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(separator), F.lit(" "))
    return docs.withColumn("_spaced", spaced).withColumn(
        "_words", F.array_remove(F.split("_spaced", " "), ""))


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Adds the buckets of the hashed n-grams of ``_words``: ``_singles``, one for each
    word, and ``_pairs``, one for its ending with that of the next word.  The last
    word's ending stands alone."""
    docs = docs.withColumn("_endings", F.transform("_words", lambda w: F.right(w, F.lit(ENDING_CHARS))))
    return docs.withColumn("_singles", F.transform("_words", lambda w: F.pmod(
        F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("int"))).withColumn("_pairs", F.transform(
            "_endings", lambda e, i: (WORD_BUCKETS + F.pmod(F.xxhash64(
                e, F.get("_endings", i + 1)), F.lit(PAIR_BUCKETS))).cast("int"))).drop("_endings")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``_repeated``: how many of ``_words`` lie in a window of five words that
    occurs at least twice in the text.  Windows are compared by 64-bit hashes.

    Arrays that are used more than once are columns of their own, so that they
    are computed once."""
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, REPEAT_WINDOW))))
    docs = docs.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_ordered", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twins = F.transform("_ordered", lambda a, i: F.when(
        a["h"] == F.get("_ordered", i + 1)["h"], F.array(a["i"], F.get("_ordered", i + 1)["i"])))
    docs = docs.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(
        F.filter(twins, lambda t: t.isNotNull())))))
    covered = F.aggregate(
        F.transform("_starts", lambda start, i: F.least(
            F.coalesce(F.get("_starts", i + 1) - start, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
        F.lit(0), lambda total, step: total + step)
    return docs.withColumn("_repeated", F.coalesce(covered, F.lit(0))).drop(
        "_hashes", "_windows", "_ordered", "_starts")


def ratio_weights(docs: DataFrame, trusted: DataFrame, id_column: str, column: str) -> list[float]:
    """The log-likelihood ratio of each bucket, trusted against all documents.

    The counts cover every document.  Without trusted text every ratio is zero.
    The result is equally long at any scale.
    """
    ids = trusted.select(F.col(id_column).alias("_id"), F.lit(True).alias("_trusted")).where(
        F.col("_id").isNotNull()).distinct()
    texts = with_words(docs.select(F.col(id_column).alias("_id"), column), column)
    grams = (with_ngrams(texts.join(bounded_broadcast(ids, BROADCAST_IDS), "_id", "left"))
             .select(F.explode(F.concat("_singles", "_pairs")).alias("bucket"),
                     F.coalesce("_trusted", F.lit(False)).alias("trusted")))
    counted = grams.groupBy("bucket").agg(F.count("*").alias("all"),
                                          F.count_if("trusted").alias("good")).collect()
    share = sum(r["good"] for r in counted) / max(sum(r["all"] for r in counted), 1)
    weights = [0.0] * (WORD_BUCKETS + PAIR_BUCKETS)
    for r in counted if share else []:
        weights[r["bucket"]] = math.log((r["good"] + PRIOR * share) / (r["all"] + PRIOR) / share)
    return weights


def judge_documents(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                    column: str = "text", result: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``result``: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``ratio`` and ``kept``.

    ``trusted`` lists the ids of trusted documents.  A NULL text has no words
    and fails; rows without an id are judged like all others.  Repeated rows are
    judged alike, and a column of ``docs`` named like the result is replaced.
    """
    weights = ratio_weights(docs, trusted, id_column, column)
    # A constant that the optimizer folds into one array of numbers.
    table = F.split(F.lit(",".join(f"{w:.3f}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col(column), F.lit(""))
    measured = (with_ngrams(with_repeated_words(with_words(docs, column)))
                .withColumn("_n", F.size("_words").cast("long"))
                .withColumn("_lines", F.filter(F.split(text, "\n"),
                                               lambda line: line.rlike(f"[^{SPACE}]")))
                .withColumn("_ratio", F.least(*(F.aggregate(
                    ngrams, F.lit(0.0), lambda total, ngram: total + table[ngram])
                    for ngrams in ("_singles", "_pairs"))) / F.greatest(F.size("_words"), F.lit(1))))
    n, repeated, ratio = F.col("_n"), F.col("_repeated").cast("long"), F.col("_ratio")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    # Always true, but not known beforehand: it keeps a later filter on "kept" from
    # being moved below the arrays, where each use would compute them again.
    settled = F.monotonically_increasing_id() >= 0
    return measured.withColumn(result, F.struct(
        n.alias("n_words"),
        F.length(F.replace("_spaced", F.lit(" "))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), ratio.alias("ratio"), failed.alias("base_failed"),
        (settled & ~failed & (ratio >= MIN_RATIO)).alias("kept"))).drop(
            "_spaced", "_words", "_singles", "_pairs", "_repeated", "_n", "_lines", "_ratio")
