"""How long listings stay before they are withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.operators.joins import left_join_keyed
from hearth.operators.properties import listing_outcomes


def time_until_withdrawal(listings: DataFrame, pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """A Kaplan-Meier curve per state: for each week on the market the listings at risk,
    those withdrawn in it, and the share not withdrawn up to then.

    A listing that is still active, or that left otherwise, counts for the weeks that it
    was seen.  Those on the first snapshot are left out, as nobody knows their age."""
    start = listings.agg(F.min("date")).first()[0]
    spans = listing_outcomes(listings, pendings, solds).where(F.col("first_date") > F.lit(start))
    states = listings.groupBy("listing_id").agg(F.min_by(F.struct("state"), "date")["state"].alias("state"))
    still = (listings.where(F.col("property_id").isNotNull())
             .select("property_id", F.date_sub("date", 7).alias("last_date"), F.lit(True).alias("relisted")).distinct())
    gone = (F.col("outcome") == "gone") & F.col("property_id").isNotNull() & F.col("relisted").isNull()
    weeks = F.floor(F.datediff("last_date", "first_date") / 7).cast("int")
    lives = left_join_keyed(spans, still, ["property_id", "last_date"]).join(states, "listing_id").select(
        "state", gone.alias("gone"), (weeks + gone.cast("int")).alias("weeks"))
    ends = lives.where("weeks > 0").groupBy("state", F.col("weeks").alias("week")).agg(
        F.count("*").alias("ended"), F.count_if("gone").alias("withdrawn"))
    # One row per state and week; the weeks are bounded by the calendar.
    weekly = ends.groupBy("state").agg(F.max("week").alias("last")).select(
        F.col("state").alias("_state"), F.explode(F.sequence(F.lit(1), "last")).alias("_week"))
    here = F.col("state").eqNullSafe(F.col("_state")) & (F.col("week") == F.col("_week"))
    later = Window.partitionBy("state").orderBy(F.desc("week"))
    counts = weekly.join(ends, here, "left").select(
        F.col("_state").alias("state"), F.col("_week").alias("week"),
        F.coalesce("ended", F.lit(0)).alias("ended"), F.coalesce("withdrawn", F.lit(0)).alias("withdrawn")
    ).withColumn("at_risk", F.sum("ended").over(later))
    kept = F.product(1 - F.col("withdrawn") / F.col("at_risk")).over(
        Window.partitionBy("state").orderBy("week"))
    return counts.select("state", "week", "at_risk", F.col("withdrawn").cast("long").alias("withdrawn"),
                         kept.alias("not_withdrawn_share"))
