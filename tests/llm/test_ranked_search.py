"""Ranked documents against a plain ranking (all texts made up for the tests)."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from hearth.llm import ranked_search
from hearth.llm.queries import benchmark_search
from hearth.llm.ranked_search import rank_documents
from tests.llm.test_phrase_search import plain_words


def plain_ranking(docs, items, top):
    """Item id, rank, document id and score, item by item."""
    texts = [(i, Counter(plain_words(t))) for i, t in docs]
    texts = [(i, c, c.total()) for i, c in texts if c]
    total, used = len(texts), sum(n for *_, n in texts)
    held = Counter(t for _, c, _ in texts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in texts:
            m = 100 - 75 + 75 * n * total // used
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in plain_words(text) if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


@pytest.mark.parametrize("bundle,terms,shares", [(256, 1 << 20, (1 / 4096, 1 / 64)),
                                                 (256, 40, (0.1, 0.3, 0.5)), (256, 1 << 20, ())])
def test_equal_to_a_plain_ranking(spark, monkeypatch, bundle, terms, shares):
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", terms)
    monkeypatch.setattr(ranked_search, "STAGE_SHARES", shares)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, sentence(rng.randrange(1, 60))) for i in range(300)]
    docs += [(i + 1000, docs[5][1]) for i in range(30)]
    docs += [(5, docs[5][1]), (None, docs[5][1]), (2000, None), (2001, ""), (2002, "?!"),
             (2003, "Ü-Bahn W1,w1"), (2004, sentence(5000))]
    items = [(i, sentence(12)) for i in range(20)] + [(3, "w1 W1 w1"), (None, "ü"), (4, "Ü"), (50, None),
                                                     (51, "nowhere"), (52, docs[5][1])]
    got = rank_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
                         .repartition(4), spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 5)


def test_more_items_than_a_bundle_holds(spark):
    docs = [(i, f"a{i % 50} b{i % 7}") for i in range(200)]
    items = [(f"i{i}", f"a{i % 60} b{i % 9}") for i in range(600)]
    got = rank_documents(spark.createDataFrame(docs, "doc_id int, text string"),
                         spark.createDataFrame(items, "item_id string, text string"), top=2)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 2)


def test_without_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_stored_benchmark_items(spark, odd_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{odd_dir}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted(map(tuple, benchmark_search(spark, odd_dir).collect()), key=str)
    assert got == plain_ranking(docs, items, 10)
