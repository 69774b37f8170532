"""Access to the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.schemas import SCHEMAS
from hearth.sources.warehouse import Warehouse, path_exists


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table: ``<name>.parquet`` of a data folder, or the table of
    that name if ``base`` is the root of a warehouse."""
    if name in SCHEMAS and not path_exists(spark, table_path(base, name)):
        warehouse = Warehouse(spark, base)
        if warehouse.exists(name):
            return warehouse.read(name)
    return spark.read.parquet(table_path(base, name))


class Tables:
    """The stored tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def listings(self) -> DataFrame:
        return self["listing_snaps"]

    @property
    def pendings(self) -> DataFrame:
        return self["pending_snaps"]

    @property
    def solds(self) -> DataFrame:
        return self["sold_records"]

    @property
    def zip_metros(self) -> DataFrame:
        return self["zip_metros"]

    @property
    def feed_lines(self) -> DataFrame:
        return self["feed_lines"]
