"""Vector codes against a plain fit on one machine (all vectors made up for the tests)."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import vector_codes
from hearth.llm.queries import vector_code_errors
from hearth.llm.vector_codes import encode, fit_codebooks


def plain_fit(vectors, parts, entries, rounds):
    """Codes and errors by id, and the codebooks, with plain Python numbers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[part[p] for part in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for part in cut.values():
                members[nearest(part[p], book)[1]].append(part[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else e
                        for m, e in zip(members, book)]
    found = {i: [nearest(part[p], books[p]) for p in range(parts)] for i, part in cut.items()}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("owner_bytes", [1 << 25, 300])
def test_equal_to_a_plain_fit(spark, monkeypatch, owner_bytes):
    monkeypatch.setattr(vector_codes, "OWNER_BYTES", owner_bytes)
    rng = random.Random(1)
    vectors = {i: [rng.gauss(i % 3, 1) for _ in range(6)] for i in range(0, 600, 2)}
    vectors |= {i: vectors[0] for i in range(1, 400, 2)}
    odd = [(1000, None), (1001, []), (1002, [1.0, None, *[0.0] * 4]), (1003, [math.nan] * 6),
           (1004, [math.inf] * 6), (-1, [math.inf] * 6), (1005, [1.0] * 5)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]],
                                 "vec_id long, embedding array<double>, code string").repartition(5)
    codebooks = fit_codebooks(rows, parts=3, entries=7, rounds=3)
    want, books = plain_fit(vectors, 3, 7, 3)
    assert codebooks.entries.tolist() == [[list(e) for e in book] for book in books]
    got = {r.vec_id: (bytes(r.code), r.error) for r in encode(rows, codebooks).collect()}
    assert got == want


def test_large_components_and_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1e300, 0.0, 1.0]), (2, [-1e300, 0.5, 1.0])],
                                 "vec_id long, embedding array<double>")
    codebooks = fit_codebooks(rows, parts=2)
    assert codebooks.entries.shape == (2, 2, 2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in encode(rows, codebooks).collect()} == {
        1: (b"\0\0", 0), 2: (b"\1\0", 0)}


def test_without_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded = encode(rows, fit_codebooks(rows))
    assert coded.columns == ["vec_id", "embedding", "code", "error"] and coded.collect() == []


def test_residents_are_read_without_a_shuffle(spark):
    rows = spark.createDataFrame([(0, 0, 0, 0, b""), (0, 0, 0, 1, b"")], vector_codes.MEMBER_COLUMNS)
    owners = vector_codes.present_owners(spark, vector_codes.bucketed(rows))
    plan = vector_codes.moved(owners, fit_codebooks(spark.createDataFrame(
        [(1, [1.0])], "vec_id long, embedding array<float>")).entries)
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_codes_of_stored_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(F.expr(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x))")).collect()
    want, books = plain_fit({r.vec_id: r.embedding for r in rows}, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    labels = {r.vec_id: r.label for r in rows}
    sums = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    got = {tuple(r) for r in vector_code_errors(spark, odd_dir).collect()}
    assert got == {(i, code.hex(), error, sums[labels[i]], digest) for i, (code, error) in want.items()}
