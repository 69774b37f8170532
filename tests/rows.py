"""Small hand-built tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearth.schemas import FEED_LINES, SCHEMAS


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A stored-table DataFrame; columns a row leaves out are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def feed(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Feed lines of delivered files, given as lists of text lines."""
    data = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(data, FEED_LINES)
