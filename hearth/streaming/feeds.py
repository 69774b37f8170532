"""Continuous loading of delivered feed files.

Deliveries land in a folder either as the delivered CSV files themselves
(``landing_format="csv"``: each micro-batch's lines are numbered per file in
parallel splits) or as Parquet files of feed lines (``feed_file``,
``line_no``, ``line``).  A micro-batch takes all deliveries that wait and applies
them with the batch load rules
(:func:`hearth.operators.loading.load_kind`): listing and pending files
upsert the dates they touch, sale files append under their own
``load_batch``, rejected lines go to the rejects table.  So a date is rewritten once
however many waiting files touch it, and among them the line last in
``(feed_file, line_no)`` order wins.  A delivery that lands in
several Parquet files is loaded again, whole, if further parts come later.  The checkpoint
records which files each micro-batch held, and a replayed micro-batch
rewrites exactly what it wrote before, so no file is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.loading import load_kind
from hearth.schemas import FEED_LINES
from hearth.sources.feed import join_records, line_columns, number_lines
from hearth.sources.warehouse import Warehouse

LOAD_DAY = "2025-07-05"


def feed_stream(spark: SparkSession, landing: str, landing_format: str = "parquet") -> DataFrame:
    """Lines of the files landing under ``landing`` (a folder or glob):
    feed lines for Parquet landings, raw text lines (numbered per batch)
    for CSV landings."""
    if landing_format == "csv":
        return spark.readStream.format("text").load(landing).select(
            *line_columns(), F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_arrived"))
    return spark.readStream.schema(FEED_LINES).parquet(landing)


def _versions(raw: DataFrame) -> list[DataFrame]:
    """Raw text lines apart by version: the first file of each name, then the second of
    the names that were delivered again, and so on in arrival order."""
    files = raw.select("feed_file", "_arrived", "_path").distinct().collect()
    versions: list[list[str]] = []
    seen: dict[str, int] = {}
    for name, _, path in sorted(files):
        n = seen[name] = seen.get(name, 0) + 1
        if n > len(versions):
            versions.append([])
        versions[n - 1].append(path)
    if len(versions) < 2:
        return [raw]
    return [raw.where(F.col("_path").isin(paths)) for paths in versions]


def run_feed_stream(spark: SparkSession, landing: str, warehouse_root: str, kind: str,
                    checkpoint: str, load_day: str = LOAD_DAY, until_idle: bool = True,
                    interval: str = "1 minute",
                    landing_format: str = "parquet",
                    below: Mapping[str, DataFrame] | None = None) -> StreamingQuery:
    """Apply landing files of ``kind`` (``listings``, ``pendings`` or
    ``solds``) to the warehouse as they arrive.  The warehouse can stand on top of
    the stored tables ``below``, which then stay as they are.

    With ``until_idle`` the stream processes what has landed and stops
    (``availableNow``); otherwise it keeps polling every ``interval``.
    """
    wh = Warehouse(spark, warehouse_root, below)
    arrived = f"{wh.root}/_arrived/{kind}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if landing_format == "csv":
            for version in _versions(batch):
                load_kind(wh, join_records(number_lines(version)), kind, load_day)
            return
        # Other parts of these deliveries, the header among them, can have come in
        # earlier batches, so each delivery gathers in a partition of its own.
        names = [r[0] for r in batch.select("feed_file").distinct().collect()]
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("feed_file", "batch_id").parquet(arrived))
        lines = spark.read.schema(FEED_LINES).parquet(arrived).where(
            F.col("feed_file").isin(names))
        load_kind(wh, lines, kind, load_day)

    writer = (feed_stream(spark, landing, landing_format=landing_format)
              .writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint)
              .queryName(f"load_{kind}"))
    writer = writer.trigger(availableNow=True) if until_idle else writer.trigger(
        processingTime=interval)
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query
