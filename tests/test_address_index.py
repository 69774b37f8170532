"""Searches through the address index find what a scan of all rows finds."""

from __future__ import annotations

import re

import pytest

from hearth.operators.address_index import (build_address_index, candidate_addresses, letter_runs,
                                            search_address_index)
from hearth.operators.properties import find_address
from hearth.plans.properties import search_addresses
from hearth.sources.tables import Tables
from tests.compare import spark_rows

SOURCES = ["listings", "pendings", "solds"]


@pytest.fixture(scope="module")
def index(spark, odd_dir, tmp_path_factory):
    folder, t = str(tmp_path_factory.mktemp("index") / "addresses"), Tables(spark, odd_dir)
    build_address_index(dict(zip(SOURCES, (t.listings, t.pendings, t.solds))), folder)
    return folder


@pytest.mark.parametrize("text", ["juniper", "Oak%St", "1_ n", "é", "", "n  ", "\\", "nowhere at all", ", apt"])
def test_same_rows_as_a_scan(spark, odd_dir, index, text):
    t = Tables(spark, odd_dir)
    found = search_address_index(spark, index, SOURCES, text)
    scanned = find_address(t.listings, t.pendings, t.solds, text)
    assert found.columns == scanned.columns
    assert spark_rows(found) == spark_rows(scanned)


def test_runs_of_letters():
    assert letter_runs("Oak%St_é, 1") == [", 1", "oak", "é, "]


def test_only_parts_with_matches_are_read(spark, index):
    address = candidate_addresses(spark, index, "juniper").first()[0]
    plan = search_address_index(spark, index, SOURCES, address)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[[^\]]*part#", plan)) == 3


def test_job_builds_its_own_index(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    assert search_addresses(spark, sf_tiny).count() == find_address(
        t.listings, t.pendings, t.solds, "juniper").count()
