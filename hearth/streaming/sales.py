"""Monthly sales summary, revised as sale records stream in.

Sale rows are stored by sale month (rows whose sale date does not read as
a date never count and are not kept) and micro-batch id.  Each micro-batch
recomputes the exact summary of just the months it touched, from the stored
rows of those months, and replaces those months in the result; late rows and
reloaded copies thus revise their month, and the exact medians stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearth.operators.sales import dated_sales, monthly_summary
from hearth.schemas import SCHEMAS


def _store_schema() -> StructType:
    return StructType([*SCHEMAS["sold_records"].fields,
                       StructField("sold_month", StringType(), True),
                       StructField("batch_id", LongType(), True)])


def run_solds_summary_stream(spark: SparkSession, sold_landing: str, zip_metros: DataFrame,
                             store: str, result: str, checkpoint: str,
                             until_idle: bool = True) -> StreamingQuery:
    sales = spark.readStream.schema(SCHEMAS["sold_records"]).parquet(sold_landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = dated_sales(batch)
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("sold_month", "batch_id").parquet(store))
        months = sorted(r[0] for r in rows.select("sold_month").distinct().collect())
        if not months:
            return
        stored = (spark.read.schema(_store_schema()).parquet(store)
                  .where(F.col("sold_month").isin(months)).drop("sold_month", "batch_id"))
        summary = monthly_summary(stored, zip_metros, keep_unmapped=True, ratio="bounded")
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sold_month").parquet(result))

    writer = (sales.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
              .queryName("solds_summary"))
    writer = writer.trigger(availableNow=True) if until_idle else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_solds_summary(spark: SparkSession, result: str) -> DataFrame:
    schema = ("market_name string, type string, median_sold_price double, sold_count bigint,"
              " average_sale_to_list_ratio double, sold_month string")
    return spark.read.schema(schema).parquet(result).select(
        "sold_month", "market_name", "type", "median_sold_price", "sold_count",
        "average_sale_to_list_ratio")
