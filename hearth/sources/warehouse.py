"""Date-partitioned Parquet tables that loads can change safely.

Layout under a warehouse root::

    listing_snaps/date=YYYY-MM-DD/part-*.parquet
    pending_snaps/date=YYYY-MM-DD/part-*.parquet
    sold_records/date=YYYY-MM-DD/load_batch=<file>/part-*.parquet
    zip_metros/part-*.parquet
    _staging/<table>/<load id>/...          (content prepared before a swap)

Snapshot tables change by rewriting only the dates a load touches: the new
content of those dates is first written in full to a fresh attempt folder
under a staging folder named after the load, then swapped in with a
dynamic partition overwrite and marked as used.  A stop can leave one finished
attempt that is not marked; whatever changes the table next first swaps it in,
before it reads the table, so no rows are lost and no old content comes back.
An unfinished attempt is left alone.

Loads append to the sale records.  Each delivered file lands in its own
``load_batch`` partition, written with a dynamic overwrite, so loading the
same file again (or replaying it after a restart) rewrites the same
partitions instead of appending twice.  Whole dates of them can be replaced too.

A warehouse can stand on top of stored tables that must not change.  It then holds
only what loads have changed: the dates of snapshot tables they touched, new
sale records, and a note under ``_dropped/<table>`` for each date deleted.  All
other rows are read from the tables below, so no load copies a whole table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearth.schemas import SCHEMAS, columns

BATCH = "load_batch"
INITIAL_BATCH = "stored"
USED = "_USED"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _jvm_path(spark, path)
    return fs.exists(hpath)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process wrote in the same run (a folder
    left by an earlier, stopped run is kept)."""
    hpath, fs = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def open_attempts(spark: SparkSession, staging: str) -> list[str]:
    """Attempts under the loads of ``staging`` that were written in full but not
    marked as used."""
    pattern, fs = _jvm_path(spark, f"{staging}/*/attempt-*/_SUCCESS")
    found = [status.getPath().getParent().toString() for status in fs.globStatus(pattern) or []]
    return sorted(a for a in found if not path_exists(spark, f"{a}/{USED}"))


def new_attempt(staging: str) -> str:
    return f"{staging}/attempt-{uuid.uuid4().hex[:12]}"


def load_id(*parts: object) -> str:
    """Stable name of one load (same inputs, same name), for staging."""
    return hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]


def _with_batch(table: str) -> StructType:
    """The stored columns of a table: sale records name their batch too."""
    batch = [StructField(BATCH, StringType(), True)] if table == "sold_records" else []
    return StructType([*SCHEMAS[table].fields, *batch])


class Warehouse:
    """The stored tables under one root folder, on top of the tables ``below`` if given."""

    def __init__(self, spark: SparkSession, root: str,
                 below: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.below = below

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.below is not None or path_exists(self.spark, self.path(table))

    # -- reading ---------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The table with its declared columns in declared order."""
        if self.below is None:
            return self._read_own(table)
        own = self._read_own(table) if path_exists(self.spark, self.path(table)) else None
        if "date" not in columns(table):
            return self.below[table].select(*columns(table)) if own is None else own
        below = self._below(table)
        return below if own is None else below.unionByName(own)

    def read_batches(self, table: str) -> DataFrame:
        """The table as :meth:`read` gives it; sale records name their batch too."""
        if table != "sold_records":
            return self.read(table)
        if self.below is None:
            return self.spark.read.schema(_with_batch(table)).parquet(self.path(table))
        own = self.spark.createDataFrame([], _with_batch(table))
        if path_exists(self.spark, self.path(table)):
            own = self.spark.read.schema(_with_batch(table)).parquet(self.path(table))
        return self._below(table).withColumn(BATCH, F.lit(INITIAL_BATCH)).unionByName(own)

    def _below(self, table: str) -> DataFrame:
        """The rows of the table below that no change has replaced."""
        below = self.below[table].select(*columns(table))
        gone = self._days(f"{self.root}/_dropped/{table}")
        if table != "sold_records":
            gone += self._days(self.path(table))
        return below.where(F.col("date").isNull() | ~F.col("date").isin(gone)) if gone else below

    def _days(self, folder: str) -> list[dt.date]:
        """The dates that the ``date=`` folders directly under ``folder`` name."""
        pattern, fs = _jvm_path(self.spark, f"{folder}/date=*-*-*")
        return [dt.date.fromisoformat(status.getPath().getName().removeprefix("date="))
                for status in fs.globStatus(pattern) or []]

    def _read_own(self, table: str) -> DataFrame:
        return self.spark.read.schema(_with_batch(table)).parquet(self.path(table)).select(
            *columns(table))

    # -- creating ----------------------------------------------------------
    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df`` (fact tables partitioned by date); an
        existing table at that place is an error, never overwritten."""
        df = df.select(*columns(table))
        writer_df = df
        parts: list[str] = []
        if table == "sold_records":
            writer_df = df.withColumn(BATCH, F.lit(INITIAL_BATCH))
            parts = ["date", BATCH]
        elif "date" in df.columns:
            parts = ["date"]
        if parts:
            writer_df = writer_df.hint("rebalance", *parts)
        writer = writer_df.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def replace_whole(self, table: str, df: DataFrame, load: str) -> None:
        """Replace an unpartitioned table: stage the new content, then swap."""
        staging = new_attempt(f"{self.root}/_staging/{table}/{load}")
        df.select(*columns(table)).write.mode("errorifexists").parquet(staging)
        self._swap(table, staging)
        _delete_own(self.spark, staging)

    def _swap(self, table: str, staging: str) -> None:
        """Put staged content in place and mark it as used.  Repeating a swap
        changes nothing, as long as no other load came in between."""
        schema = _with_batch(table)
        parts = [c for c in ("date", BATCH) if c in schema.names]
        staged = self.spark.read.schema(schema).parquet(staging).select(*schema.names)
        writer = staged.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if parts else "static")
        writer.partitionBy(*parts).parquet(self.path(table))
        if table == "sold_records":
            days = [r[0] for r in staged.select("date").distinct().collect()]
            self._empty_stale(staged, F.col("date").isin(days))
            for day in days if self.below is not None else ():
                self._leave_out(table, day.isoformat())
        marker, fs = _jvm_path(self.spark, f"{staging}/{USED}")
        fs.create(marker, True).close()

    def finish_open_swap(self, table: str) -> None:
        """Finish what a stopped run had staged in full.  To be called before
        the table is read for a change."""
        for staging in open_attempts(self.spark, f"{self.root}/_staging/{table}"):
            self._swap(table, staging)

    # -- changing ----------------------------------------------------------
    def replace_dates(self, table: str, content: DataFrame, load: str) -> None:
        """Swap in ``content`` as the full new rows of the dates it holds.

        ``content`` is written to ``_staging/<table>/<load>`` first.  Sale records name
        their batch; those without one count as stored from the start.
        """
        staging = new_attempt(f"{self.root}/_staging/{table}/{load}")
        if table == "sold_records" and BATCH not in content.columns:
            content = content.withColumn(BATCH, F.lit(INITIAL_BATCH))
        (content.select(*_with_batch(table).names).hint("rebalance", "date")
         .write.mode("errorifexists").partitionBy("date").parquet(staging))
        self._swap(table, staging)
        _delete_own(self.spark, staging)

    def append_batch(self, table: str, rows: DataFrame, batches: list[str]) -> None:
        """Append rows tagged with their ``load_batch``, one of ``batches`` (one per
        delivered file); repeating a batch replaces the rows of its earlier version."""
        (rows.select(*columns(table), BATCH).hint("rebalance", "date", BATCH)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", BATCH).parquet(self.path(table)))
        # A new version can lack dates that the earlier one had.
        if path_exists(self.spark, self.path(table)):
            self._empty_stale(rows, F.col(BATCH).isin(batches))

    def _empty_stale(self, new: DataFrame, replaced: Column) -> None:
        """Remove those batches of a date among the ``replaced`` sale records that
        ``new`` does not hold."""
        table, places = "sold_records", [F.col("date").cast("string"), F.col(BATCH)]
        held = self.spark.read.schema(_with_batch(table)).parquet(self.path(table)).where(replaced)
        stale = held.select(*places).distinct().exceptAll(new.select(*places).distinct())
        for day, batch in stale.collect():
            self._empty(table, {"date": day, BATCH: batch})

    def _leave_out(self, table: str, day: str) -> None:
        """No longer read a date from the tables below."""
        note, fs = _jvm_path(self.spark, f"{self.root}/_dropped/{table}/date={day}")
        fs.mkdirs(note)

    def drop_date(self, table: str, day: str) -> None:
        """Remove every row of one date through a static partition overwrite
        of an external catalog table over the folder.  Rows of the tables below
        are left alone and no longer read."""
        if self.below is not None:
            self._leave_out(table, day)
            if not path_exists(self.spark, f"{self.path(table)}/date={day}"):
                return
        self._empty(table, {"date": day})

    def _empty(self, table: str, place: dict[str, str]) -> None:
        """Remove the rows of a date, or of one batch of a date."""
        name = f"hearth_{table}_{load_id(self.root, table)}"
        schema = _with_batch(table)
        parts = [c for c in ("date", BATCH) if c in schema.names]
        fields = [f for f in schema.fields if f.name not in parts]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark = self.spark
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
                  f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{self.path(table)}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        nothing = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields]
        nothing += ["CAST(NULL AS STRING)" for c in parts if c not in place]
        value = {c: v.replace("\\", "\\\\").replace("'", "\\'") for c, v in place.items()}
        spec = [f"{c} = '{value[c]}'" if c in place else c for c in parts]
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({', '.join(spec)}) "
                      f"SELECT {', '.join(nothing)} WHERE false")
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
