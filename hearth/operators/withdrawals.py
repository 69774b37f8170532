"""Week-over-week withdrawals: listings that left the market without going pending.

A listing of week ``T - 7`` is *withdrawn* at ``T`` when its property is in
neither the listings nor the pendings of week ``T``.  The classic rule is SQL
``NOT IN`` and inherits its NULL behaviour: a week whose active ids include a
NULL withdraws nothing, and a week with no active rows at all withdraws
every prior row.  ``null_tolerant=True`` instead ignores NULL ids.

All weeks are handled in one plan: prior rows are keyed by the week they are
judged in (``date + 7``) and left-joined to the distinct active ids of that
week on ``(week, property_id)``; a per-week table of active-row and NULL-id
counts (one row per snapshot date, broadcast) decides the NULL cases.  Hot
properties cannot blow up the join because the active side is distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numbers import rate_percent
from hearth.operators.joins import left_join_keyed
from hearth.operators.metro import (attach_metro, bounded_broadcast, market_kind, metro_regex,
                                    top_metros)
from hearth.schemas import SINGLE_FAMILY, columns

WEEK = "_week"
WITHDRAWN = "_withdrawn"


def only_type(df: DataFrame, single_family: bool) -> DataFrame:
    """Rows of type ``single_family`` exactly when the filter is on."""
    return df.where(F.col("type") == SINGLE_FAMILY) if single_family else df


def _active_ids(listings: DataFrame, pendings: DataFrame) -> DataFrame:
    cols = [F.col("date").alias(WEEK), F.col("property_id")]
    return listings.select(*cols).unionByName(pendings.select(*cols))


def flag_withdrawn(prior: DataFrame, active: DataFrame, null_tolerant: bool = False) -> DataFrame:
    """Add boolean ``_withdrawn`` to prior rows keyed by ``_week``.

    ``active`` holds ``(_week, property_id)`` of every active row (NULL ids
    included).
    """
    # One aggregation of the active rows per (week, id) gives both the ids to
    # match and the per-week counts of rows and NULL ids.
    per_id = active.groupBy(WEEK, "property_id").agg(F.count("*").alias("_n"))
    # A week's NULL id may stay in: it equals nothing in the join.
    ids = per_id.select(WEEK, "property_id", (F.col("_n") > 0).alias("_hit"))
    flagged = left_join_keyed(prior, ids, [WEEK, "property_id"])
    pid_gone = F.col("property_id").isNotNull() & F.col("_hit").isNull()
    if null_tolerant:
        return flagged.withColumn(WITHDRAWN, pid_gone).drop("_hit")
    weeks = per_id.groupBy(WEEK).agg(
        F.sum("_n").alias("_active_rows"),
        F.sum(F.when(F.col("property_id").isNull(), F.col("_n")).otherwise(0)).alias("_null_ids"))
    # One row per snapshot date: a calendar-bounded table, safe to broadcast.
    flagged = flagged.join(F.broadcast(weeks), WEEK, "left")
    rule = (F.when(F.col("_active_rows").isNull(), F.lit(True))
            .when(F.col("_null_ids") > 0, F.lit(False))
            .otherwise(pid_gone))
    return flagged.withColumn(WITHDRAWN, rule).drop("_hit", "_active_rows", "_null_ids")


def week_flags(listings: DataFrame, pendings: DataFrame, week: str,
               single_family: bool = True, null_tolerant: bool = False) -> DataFrame:
    """Listing rows of ``week - 7`` with ``_withdrawn`` judged at ``week``."""
    t = F.to_date(F.lit(week))
    prior = only_type(listings.where(F.col("date") == F.date_sub(t, 7)), single_family)
    active = _active_ids(only_type(listings.where(F.col("date") == t), single_family),
                         only_type(pendings.where(F.col("date") == t), single_family))
    return flag_withdrawn(prior.withColumn(WEEK, F.date_add("date", 7)), active, null_tolerant)


def history_flags(listings: DataFrame, pendings: DataFrame, single_family: bool = True,
                  null_tolerant: bool = False) -> DataFrame:
    """Prior rows of every snapshot week ``T`` of the listings (any type) with
    ``_withdrawn``; ``_week`` is ``T``."""
    dates = listings.select(F.col("date").alias(WEEK)).distinct()
    prior = (only_type(listings, single_family)
             .withColumn(WEEK, F.date_add("date", 7))
             .join(F.broadcast(dates), WEEK, "left_semi"))
    active = _active_ids(only_type(listings, single_family), only_type(pendings, single_family))
    return flag_withdrawn(prior, active, null_tolerant)


def withdrawn_listings(listings: DataFrame, pendings: DataFrame, week: str,
                       single_family: bool = True, null_tolerant: bool = False) -> DataFrame:
    """Withdrawn listing rows of ``week - 7``, with all listing columns."""
    flags = week_flags(listings, pendings, week, single_family, null_tolerant)
    return flags.where(F.col(WITHDRAWN)).select(*columns("listing_snaps"))


def withdrawn_by_week(listings: DataFrame, pendings: DataFrame,
                      single_family: bool = True) -> DataFrame:
    """The withdrawn listings of every snapshot week, which ``target_week`` names, in one
    pass."""
    flags = history_flags(listings, pendings, single_family)
    return flags.where(F.col(WITHDRAWN)).select(F.col(WEEK).alias("target_week"),
                                                *columns("listing_snaps"))


def withdrawn_by_market(listings: DataFrame, pendings: DataFrame, zip_metros: DataFrame,
                        week: str, single_family: bool = True, market: str = "") -> DataFrame:
    """Withdrawn rows with ``metro`` and ``display_name``, narrowed to a market.

    ``''`` keeps all; ``top50`` (any case) keeps metros with a display name;
    other two-letter text is a state; anything else is a case-insensitive
    regular expression searched in the metro name.
    """
    rows = attach_metro(withdrawn_listings(listings, pendings, week, single_family),
                        zip_metros, with_display=True)
    rows = narrow_to_market(rows, zip_metros, market)
    return rows.select(*columns("listing_snaps"), "metro", "display_name")


def narrow_to_market(rows: DataFrame, zip_metros: DataFrame, market: str) -> DataFrame:
    kind = market_kind(market)
    text = (market or "").strip()
    if kind == "top50":
        return rows.join(bounded_broadcast(top_metros(zip_metros)), "metro", "left_semi")
    if kind == "state":
        return rows.where(F.upper("state") == text.upper())
    if kind == "metro":
        return rows.where(F.col("metro").rlike(metro_regex(text)))
    return rows


def _prior_rows(listings: DataFrame, week: str, single_family: bool) -> DataFrame:
    t = F.to_date(F.lit(week))
    return only_type(listings.where(F.col("date") == F.date_sub(t, 7)), single_family)


def listings_by_state(listings: DataFrame, week: str, single_family: bool = True) -> DataFrame:
    """Prior-week listing rows per state (NULL state is a group)."""
    return (_prior_rows(listings, week, single_family)
            .groupBy("state").agg(F.count("*").alias("prior_week_listings")))


def listings_by_metro(listings: DataFrame, zip_metros: DataFrame, week: str,
                      single_family: bool = True) -> DataFrame:
    """Prior-week listing rows per metro, counted once per joined mapping row."""
    rows = attach_metro(_prior_rows(listings, week, single_family), zip_metros)
    return rows.groupBy("metro").agg(F.count("*").alias("prior_week_listings"))


def _with_rate(df: DataFrame) -> DataFrame:
    return (df.withColumn("withdrawn_count", F.coalesce(F.col("withdrawn_count"), F.lit(0)).cast("bigint"))
            .withColumn("withdrawal_percentage",
                        rate_percent(F.col("withdrawn_count"), F.col("prior_week_listings"))))


def withdrawal_state_stats(listings: DataFrame, pendings: DataFrame, zip_metros: DataFrame,
                           week: str, single_family: bool = True, market: str = "",
                           withdrawn: DataFrame | None = None) -> DataFrame:
    """Withdrawal rate per state for one week and market.

    Numerators count withdrawn rows after the metro join (so a ZIP in two
    metros counts twice); denominators are plain prior-week counts.
    ``withdrawn`` passes in the rows of :func:`withdrawn_by_market` for the
    same week and market when they are already at hand.
    """
    denominators = listings_by_state(listings, week, single_family)
    if withdrawn is None:
        withdrawn = withdrawn_by_market(listings, pendings, zip_metros, week, single_family, market)
    numerators = (withdrawn.where(F.col("state").isNotNull())
                  .groupBy("state").agg(F.count("*").alias("withdrawn_count")))
    kind = market_kind(market)
    if kind == "state":
        denominators = denominators.where(F.upper("state") == market.strip().upper())
    elif kind == "top50":
        seen = withdrawn.select(F.col("state").alias("_state")).distinct()
        denominators = denominators.join(
            seen, denominators["state"].eqNullSafe(seen["_state"]), "left_semi")
    out = denominators.join(numerators, "state", "left")
    return _with_rate(out).select("state", "prior_week_listings", "withdrawn_count",
                                  "withdrawal_percentage")


def withdrawal_metro_stats(listings: DataFrame, pendings: DataFrame, zip_metros: DataFrame,
                           week: str, single_family: bool = True, market: str = "",
                           withdrawn: DataFrame | None = None) -> DataFrame:
    """Withdrawal rate per metro for one week; a metro-pattern market or
    ``top50`` narrows both sides, a state narrows only the withdrawn rows
    (:func:`withdrawal_top50_metro_stats` adds the display names)."""
    kind = market_kind(market)
    denominators = listings_by_metro(listings, zip_metros, week, single_family)
    if kind == "metro":
        denominators = denominators.where(F.col("metro").rlike(metro_regex(market.strip())))
    elif kind == "top50":
        denominators = denominators.join(bounded_broadcast(top_metros(zip_metros)), "metro",
                                         "left_semi")
    if withdrawn is None:
        withdrawn = withdrawn_by_market(listings, pendings, zip_metros, week, single_family, market)
    numerators = withdrawn.groupBy("metro").agg(F.count("*").alias("withdrawn_count"))
    out = denominators.join(numerators, "metro", "left")
    return _with_rate(out).select("metro", "prior_week_listings", "withdrawn_count",
                                  "withdrawal_percentage")


def withdrawal_top50_metro_stats(listings: DataFrame, pendings: DataFrame,
                                 zip_metros: DataFrame, week: str,
                                 single_family: bool = True,
                                 withdrawn: DataFrame | None = None) -> DataFrame:
    """Withdrawal rate per top metro, one row per distinct display name it has."""
    tops = bounded_broadcast(top_metros(zip_metros))
    denominators = listings_by_metro(listings, zip_metros, week, single_family).join(
        tops, "metro", "left_semi")
    if withdrawn is None:
        withdrawn = withdrawn_by_market(listings, pendings, zip_metros, week, single_family,
                                        "top50")
    numerators = withdrawn.groupBy("metro").agg(F.count("*").alias("withdrawn_count"))
    names = (zip_metros.where(F.col("display_name").isNotNull())
             .select("metro", "display_name").distinct())
    out = denominators.join(numerators, "metro", "left").join(bounded_broadcast(names), "metro",
                                                              "inner")
    return _with_rate(out).select("metro", "display_name", "prior_week_listings",
                                  "withdrawn_count", "withdrawal_percentage")


def rates_by(flagged: DataFrame, key: str) -> DataFrame:
    """Per ``(_week, key)``: prior rows, withdrawn rows (never for a NULL key)
    and the rounded percentage; ``date`` is the judged week."""
    out = flagged.groupBy(WEEK, key).agg(
        F.count("*").alias("prior_week_listings"),
        F.count_if(F.col(WITHDRAWN) & F.col(key).isNotNull()).alias("withdrawn_count"))
    return _with_rate(out).select(F.col(WEEK).alias("date"), key, "prior_week_listings",
                                  "withdrawn_count", "withdrawal_percentage")


def withdrawal_history(listings: DataFrame, pendings: DataFrame, single_family: bool = True,
                       null_tolerant: bool = False) -> DataFrame:
    """Withdrawal rate per state for every snapshot week, in one pass."""
    return rates_by(history_flags(listings, pendings, single_family, null_tolerant), "state")


def withdrawal_history_by_metro(listings: DataFrame, pendings: DataFrame,
                                zip_metros: DataFrame, single_family: bool = True) -> DataFrame:
    """Withdrawal rate per metro for every snapshot week (rows multiply over
    every matching mapping row; unmatched ZIPs count as ``UNKNOWN``)."""
    flagged = attach_metro(history_flags(listings, pendings, single_family), zip_metros)
    return rates_by(flagged, "metro")
