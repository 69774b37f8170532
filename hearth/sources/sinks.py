"""Report sinks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hearth.session import work_dir

# Headed CSV as spreadsheet users expect it: NULL and empty text are both an
# empty field, quotes are doubled, and white space is written as is.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh work folder and return the written
    table: its rows are computed once, and any executor can read them again."""
    path = f"{work_dir(df.sparkSession, 'tables')}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _save_csv(df: DataFrame, path: str, skip_empty: bool) -> int:
    rows = df.count()
    if rows or not skip_empty:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return rows


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> int:
    """Write ``df`` as a headed CSV folder and return the rows written.

    The frame is persisted while it is counted and written, so both share
    one computation, and released afterwards; one that the caller has persisted
    stays so.  With ``skip_empty`` nothing is written for an empty frame.  An
    existing folder at ``path`` is an error, never overwritten.
    """
    if df.is_cached:
        return _save_csv(df, path, skip_empty)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _save_csv(df, path, skip_empty)
    finally:
        df.unpersist()


def report(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None,
           skip_empty: bool = False) -> DataFrame:
    """Write a report as headed CSV (under ``output_dir`` or a fresh work
    folder) and return it for further use.

    The report is computed once into a Parquet work table (types, NULLs and
    empty text kept exactly); the CSV is written from that table and the
    returned frame reads it, so nothing stays cached and lineage is cut.
    """
    stored = work_table(df, name)
    target = output_dir.rstrip("/") if output_dir else work_dir(spark, "reports")
    _save_csv(stored, f"{target}/{name}", skip_empty)
    return stored
