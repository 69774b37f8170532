"""Per-day row counts of the fact tables, kept current as rows stream in.

A stateful streaming aggregation per ``(table_name, day)``; its state holds
one entry per table and day, a calendar-bounded size.  Each micro-batch
emits the groups it changed (update mode), written under the micro-batch id;
readers take each group's row from the latest batch.  Late rows simply
update their day's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.schemas import SCHEMAS, SINGLE_FAMILY


def _write_updates(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(result))
    return write


def run_daily_counts_stream(spark: SparkSession, sources: dict[str, str], result: str,
                            checkpoint: str, until_idle: bool = True) -> StreamingQuery:
    """Count rows per table and day from the Parquet folders in ``sources``
    (table name to landing folder)."""
    streams = [spark.readStream.schema(SCHEMAS[name]).parquet(path)
               .select(F.lit(name).alias("table_name"), "date", "type")
               for name, path in sources.items()]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    counts = rows.groupBy("table_name", F.col("date").alias("day")).agg(
        F.count("*").alias("total_day"),
        F.count_if(F.col("type") == SINGLE_FAMILY).alias("single_family_day"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_write_updates(result))
              .option("checkpointLocation", checkpoint).queryName("daily_counts"))
    writer = writer.trigger(availableNow=True) if until_idle else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_daily_counts(spark: SparkSession, result: str) -> DataFrame:
    """Current counts: each group's row from the latest micro-batch."""
    updates = spark.read.parquet(result)
    latest = F.max_by(F.struct("total_day", "single_family_day"), F.col("batch_id"))
    return (updates.groupBy("table_name", "day").agg(latest.alias("_c"))
            .select("table_name", "day", F.col("_c.total_day").cast("bigint").alias("total_day"),
                    F.col("_c.single_family_day").cast("bigint").alias("single_family_day")))
