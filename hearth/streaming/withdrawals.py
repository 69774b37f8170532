"""Per-state weekly withdrawal history and the withdrawn listings themselves, revised
as snapshot rows stream in.

Each micro-batch first stores its rows (partitioned by table, date and
micro-batch id, so a replay rewrites its own files).  The weeks it can
change are then recomputed from the stored rows of just those weeks and
the week before each (partition pruning keeps this proportional to the
affected weeks): a listing row dated ``d`` can change weeks ``d`` and
``d + 7``, a pending row week ``d``.  The recomputed weeks replace their
partitions of the result table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hearth.operators.withdrawals import withdrawal_history, withdrawn_by_week
from hearth.schemas import SCHEMAS, columns

_HISTORY_COLUMNS = ["date", "property_id", "type", "state"]


def _run_stream(spark: SparkSession, listing_landing: str, pending_landing: str,
                kept: list[str], store: str, result: str, checkpoint: str, until_idle: bool,
                revise: Callable[[DataFrame, DataFrame, list[dt.date]], DataFrame],
                week: str) -> StreamingQuery:
    """Store the ``kept`` listing columns of arriving rows, and replace the ``week``
    partitions of ``result`` that they can change with what ``revise`` makes of them."""
    fields = [f for f in SCHEMAS["listing_snaps"].fields if f.name in kept]
    stored_rows = StructType([*fields, StructField("table_name", StringType(), True),
                              StructField("batch_id", LongType(), True)])

    def arriving(table: str, landing: str) -> DataFrame:
        rows = spark.readStream.schema(SCHEMAS[table]).parquet(landing)
        own = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in fields]
        return rows.select(*own, F.lit(table).alias("table_name"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name", "date", "batch_id").parquet(store))
        touched = batch.select("table_name", "date").distinct().collect()
        weeks = {r["date"] for r in touched}
        weeks |= {r["date"] + dt.timedelta(days=7) for r in touched
                  if r["table_name"] == "listing_snaps"}
        if not weeks:
            return
        needed = sorted(weeks | {w - dt.timedelta(days=7) for w in weeks})
        rows = spark.read.schema(stored_rows).parquet(store).where(F.col("date").isin(needed))
        revised = revise(rows.where(F.col("table_name") == "listing_snaps"),
                         rows.where(F.col("table_name") == "pending_snaps"), sorted(weeks))
        (revised.where(F.col(week).isin(sorted(weeks))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(week).parquet(result))

    both = arriving("listing_snaps", listing_landing).unionByName(
        arriving("pending_snaps", pending_landing))
    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_idle else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def run_withdrawal_history_stream(spark: SparkSession, listing_landing: str,
                                  pending_landing: str, store: str, result: str,
                                  checkpoint: str, single_family: bool = True,
                                  until_idle: bool = True) -> StreamingQuery:
    return _run_stream(spark, listing_landing, pending_landing, _HISTORY_COLUMNS, store, result,
                       checkpoint, until_idle,
                       lambda listings, pendings, _: withdrawal_history(listings, pendings, single_family),
                       "date")


def run_withdrawn_listings_stream(spark: SparkSession, listing_landing: str,
                                  pending_landing: str, store: str, result: str,
                                  checkpoint: str, single_family: bool = True,
                                  until_idle: bool = True) -> StreamingQuery:
    """Keep the withdrawn listings of every week current.  A late row corrects its week
    and the next one; a restart neither loses nor repeats a listing."""

    def revise(listings: DataFrame, pendings: DataFrame, weeks: list[dt.date]) -> DataFrame:
        found = withdrawn_by_week(listings, pendings, single_family)
        # A row without a listing makes sure that a week is replaced if none is left.
        marks = spark.createDataFrame([(w,) for w in weeks], "target_week date")
        return found.unionByName(marks, allowMissingColumns=True)

    return _run_stream(spark, listing_landing, pending_landing, columns("listing_snaps"), store,
                       result, checkpoint, until_idle, revise, "target_week")


def read_withdrawn_listings(spark: SparkSession, result: str) -> DataFrame:
    schema = StructType([*SCHEMAS["listing_snaps"].fields, StructField("target_week", DateType(), True)])
    return spark.read.schema(schema).parquet(result).where("date is not null").select(
        "target_week", *columns("listing_snaps"))


def read_withdrawal_history(spark: SparkSession, result: str) -> DataFrame:
    schema = ("state string, prior_week_listings bigint, withdrawn_count bigint,"
              " withdrawal_percentage double, date date")
    return spark.read.schema(schema).parquet(result).select(
        "date", "state", "prior_week_listings", "withdrawn_count", "withdrawal_percentage")
