"""ZIP-to-metro lookups, market names and market filters.

The mapping has no key: a ZIP may sit in two metros and rows may repeat, so
joining it multiplies rows on purpose (every report that counts "per metro"
counts each joined row).  The mapping is bounded by the number of ZIP codes,
so it is broadcast after a size check; a larger one falls back to a shuffle
join, where adaptive execution splits the hot ZIP's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# A mapping of every US ZIP code to a handful of metros stays far below this.
MAPPING_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAPPING_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def mapping_side(zip_metros: DataFrame, *cols: str) -> DataFrame:
    """The mapping columns a join needs, with ``zipcode`` renamed apart."""
    wanted = ["zipcode", *cols]
    return bounded_broadcast(zip_metros.select(*wanted).withColumnRenamed("zipcode", "_zipcode"))


def attach_metro(df: DataFrame, zip_metros: DataFrame, zip_col: str = "zip",
                 with_display: bool = False, how: str = "left",
                 unknown: str | None = UNKNOWN) -> DataFrame:
    """Join every mapping row whose ``zipcode`` equals ``zip_col`` exactly.

    ``how="left"`` keeps unmatched rows with metro ``unknown``; ``"inner"``
    drops them.  With ``with_display`` the mapping's ``display_name`` comes
    along (NULL for unmatched rows).
    """
    cols = ["metro", "display_name"] if with_display else ["metro"]
    side = mapping_side(zip_metros, *cols)
    joined = df.join(side, df[zip_col] == side["_zipcode"], how).drop("_zipcode")
    if how == "left" and unknown is not None:
        joined = joined.withColumn("metro", F.coalesce(F.col("metro"), F.lit(unknown)))
    return joined


def market_name(display_name: Column, metro: Column) -> Column:
    """Display name when set and non-empty, else the metro name."""
    return F.coalesce(F.nullif(display_name, F.lit("")), metro)


def top_metros(zip_metros: DataFrame) -> DataFrame:
    """Distinct metros that carry a display name (empty text counts) on some row."""
    return zip_metros.where(F.col("display_name").isNotNull()).select("metro").distinct()


def metro_regex(text: str) -> str:
    """Case-insensitive regular expression matching ``text`` anywhere."""
    return "(?iu)" + text


def market_kind(market: str) -> str:
    """How a market text narrows a report: ``all``, ``top50``, ``state`` or ``metro``."""
    m = (market or "").strip()
    if m == "":
        return "all"
    if m.lower() == "top50":
        return "top50"
    if len(m) == 2:
        return "state"
    return "metro"
