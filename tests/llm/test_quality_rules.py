"""Text measures against plain Python, and the trusted-text verdict (texts made up)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.llm.quality_rules import ENDING_CHARS, PRIOR, judge_documents


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_measures_and_verdicts(spark):
    rng = random.Random(1)
    vocabulary = [a + b for a in ("run", "walk", "talk", "read") for b in ("ing", "ed", "er", "s")]
    prose = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(60)]
    noise = [" ".join(w + "###" for w in rng.choices(vocabulary, k=60)) for _ in range(12)]
    odd = [None, "", " \t\n", "one", "a b c d e " * 3, "x x x x x x x x x x x x", "é\x0bü\x1c \r\n z\n\n z",
           "l1 a\nl1 a\n \n \nl1 a\n" + prose[0], "a b c d e f a b c d e g " + prose[1]]
    texts = prose + noise + odd
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, prose[2]), (3, prose[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit(1))
    trusted = spark.createDataFrame([(i,) for i in range(30)] + [(None,)], "doc_id long")
    got = judge_documents(docs, trusted).collect()
    assert len(got) == len(rows)
    for r in got:
        q = r["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words,
                q.base_failed) == plain_measures(r.text), r.text
        if not q.base_failed:
            assert q.kept == ("###" not in r.text), (r.text[:80], q)
        else:
            assert not q.kept
    # A filter on the verdict keeps the same rows.
    assert judge_documents(docs, trusted).where("quality.kept").count() == sum(
        r["quality"].kept for r in got)


def test_word_order_and_whole_words_count(spark):
    """Jumbled and invented words with the endings of trusted text (all made up)."""
    rng = random.Random(3)

    def text(stems, endings):
        return " ".join(rng.choice(stems) + endings[i % 3] for i in range(60))

    stems, invented = [c + "al" for c in "bcdfghklmnpr"], [c + "ox" for c in "bcdfghklmnpr"]
    texts = [text(stems, ("ing", "ely", "ted")) for _ in range(60)]
    texts += [text(stems, ("ted", "ely", "ing")) for _ in range(12)]
    texts += [text(invented, ("ing", "ely", "ted")) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = judge_documents(docs, docs.where("doc_id < 30").select("doc_id")).collect()
    assert not any(r["quality"].base_failed for r in judged)
    assert sorted(r.doc_id for r in judged if r["quality"].kept) == list(range(60))


def test_ratio_equals_that_of_plain_counts(spark):
    """The likelihood ratio by counts of the n-grams themselves; so few do not collide."""
    rng = random.Random(5)
    vocabulary = ["sun", "moon", "river", "été", "ab", "house", "tree", "stone"]
    texts = [" ".join(rng.choices(vocabulary, rng.choices((1, 2, 9), k=8), k=rng.randrange(1, 50)))
             for _ in range(40)]
    trusted = set(range(0, 40, 3))

    def ngrams(text):
        words = text.split()
        ends = [w[-ENDING_CHARS:] for w in words]
        return words, list(zip(ends, [*ends[1:], None]))

    everything, good = Counter(), Counter()
    for i, text in enumerate(texts):
        for kind in ngrams(text):
            everything.update(kind)
            good.update(kind if i in trusted else ())
    share = good.total() / everything.total()

    def ratio(text):
        return min(sum(math.log((good[g] + PRIOR * share) / (everything[g] + PRIOR) / share) for g in kind)
                   / len(kind) for kind in ngrams(text))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = judge_documents(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long"))
    for r in judged.collect():
        assert r["quality"].ratio == pytest.approx(ratio(r.text), abs=0.001)


def test_without_trusted_text_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert judge_documents(docs, none).first()["quality"].kept
    assert judge_documents(docs.limit(0), none).collect() == []
