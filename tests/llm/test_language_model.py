"""The language model against a plain one, and as a probability distribution (texts made up)."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pytest

from hearth.llm import kneser_ney
from hearth.llm.kneser_ney import discounts, pack, score_texts, train, unpack


def plain_model(texts):
    """Probability of a word after two others by the textbook formulas."""
    sentences = [["", "", *t.lower().split(), ""] for t in texts]
    runs = Counter(r for s in sentences for r in zip(s, s[1:], s[2:]))
    pairs = Counter((b, c) for _, b, c in runs)
    words = Counter(c for _, c in pairs)
    off3, off2, off1 = (discounts([sum(n == k for n in counts.values()) for k in range(1, 5)])
                        for counts in (runs, pairs, words))
    spare = sum(off1[min(n, 3)] for n in words.values()) / len(pairs)

    def discounted(counts, off, context, word, shorter):
        followed = {r[-1]: n for r, n in counts.items() if r[:-1] == context}
        if not followed:
            return shorter
        n, total = followed.get(word, 0), sum(followed.values())
        left = sum(off[min(n, 3)] for n in followed.values()) / total
        return (n - off[min(n, 3)]) / total + left * shorter

    @cache
    def chance(a, b, c):
        n = words[c]
        alone = (n - off1[min(n, 3)]) / len(pairs) + spare / (len(words) + 1)
        return discounted(runs, off3, (a, b), c, discounted(pairs, off2, (b,), c, alone))

    return set(words), chance


@pytest.mark.parametrize("small_files", [False, True])
def test_scores_of_seen_and_unseen_texts(spark, monkeypatch, small_files):
    if small_files:
        for name, value in {"FILE_WORDS": 8, "FILE_RUNS": 100, "BYTES_AT_ONCE": 50,
                            "REMEMBERED": 5, "KEY_BITS": 9}.items():
            monkeypatch.setattr(kneser_ney, name, value)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    texts = ["w1 w0 " * 300, "only once"] + [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randrange(30)))
             for _ in range(60)]
    model = train(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"))
    vocabulary, chance = plain_model([*texts, ""])
    for context in (("", ""), ("", "w0"), ("w0", "w1"), ("w0", "w30"), ("never", "w0"), ("w0", "never")):
        total = sum(chance(*context, w) for w in vocabulary) + chance(*context, "never")
        assert total == pytest.approx(1)
    asked = [*texts[:20], "w0 " * 300, None, "", "never", "W0 never w1 w0", "w39 w39 w39"]
    tokens = sum(len(t.split()) + 1 for t in texts) + 1
    counts = Counter(w for t in [*texts, ""] for w in [*t.split(), ""])
    for r in score_texts(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect():
        line = ["", "", *(r.text or "").lower().split(), ""]
        assert r.language.n_tokens == len(line) - 2
        assert r.language.n_known == sum(w in vocabulary for w in line[2:])
        assert r.language.score == pytest.approx(
            sum(math.log10(chance(*run)) for run in zip(line, line[1:], line[2:])))
        assert r.language.base_score == pytest.approx(sum(
            math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in line[2:]))


def test_no_training_text(spark):
    nothing = spark.createDataFrame([], "text string")
    model = train(nothing)
    assert score_texts(nothing, model).collect() == []
    row = score_texts(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert row.language.n_known == 0 and row.language.score == 0


def test_packed_columns_come_back():
    import numpy as np
    columns = np.array([[-5, 3, 3, 1 << 62], [1, 2, 3, 4]])
    assert (unpack(pack(columns), 2) == columns).all()
