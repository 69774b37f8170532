"""SimHash groups against brute force (texts and fingerprints made up for the tests)."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearth.llm import simhash
from hearth.llm.simhash import (block_masks, fingerprint_links, fingerprints, near_duplicates,
                                text_fingerprint, trie_pairs)
from tests.test_components import brute_force


def plain_fingerprint(text, n=4):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "a b c", "A  b\x0bc\x1cd É e f", "x " * 9,
                                  " ".join(map(str, range(500)))])
def test_fingerprint_of_a_text(text):
    assert text_fingerprint(text.encode(), 4) % (1 << 64) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text_in_parts(monkeypatch):
    text = " ".join(map(str, range(1000)))
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 64)
    assert text_fingerprint(text.encode(), 4) % (1 << 64) == plain_fingerprint(text)


def near_values(rng, count):
    values = [0, (1 << 64) - 1]
    while len(values) < count:
        value = rng.choice(values) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    return sorted(set(values))


def test_trie_join_finds_every_pair(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rng = random.Random(3)
    tries = [near_values(rng, n) for n in (2, 60, 3, 200)]
    starts = np.cumsum([0] + [len(t) for t in tries])
    values = np.array([v for t in tries for v in t], np.uint64)
    got = [(int(a), int(b)) for x, y in trie_pairs(values, starts, 4) for a, b in zip(x, y)]
    want = {(i, j) for lo, hi in zip(starts, starts[1:]) for i in range(lo, hi)
            for j in range(i + 1, hi) if (int(values[i]) ^ int(values[j])).bit_count() <= 4}
    assert len(got) == len(set(got))
    assert {(min(p), max(p)) for p in got} == want


def test_any_two_near_values_share_a_mask():
    rng = random.Random(4)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & mask == 0 for mask in block_masks(4))


@pytest.mark.parametrize("part_size", [4096, 8])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, part_size):
    monkeypatch.setattr(simhash, "PART_SIZE", part_size)
    values = near_values(random.Random(5), 400)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    got = [(r.u % (1 << 64), r.v % (1 << 64)) for r in links.collect()]
    want = [(a, b) for i, a in enumerate(values) for b in values[i + 1:]
            if (a ^ b).bit_count() <= 4]
    assert brute_force(got) == brute_force(want)


def test_groups_of_rows_with_gaps_and_repeats(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(7, base), (3, base.upper().replace("WORD", "word") + " end"), (3, base), (9, "other"),
            (None, base), (5, None), (2, ""), (None, "alone here"), (8, " ".join(["same"] * 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "fingerprint", F.lit("clash"))
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got[:7] == [(2, 2), (3, 3), (3, 3), (5, 2), (7, 3), (8, 8), (9, 9)]
    assert sorted(c is None for _, c in got[7:]) == [False, True]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    assert fingerprints(docs).collect() == []
