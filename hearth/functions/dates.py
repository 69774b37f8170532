"""Parsing of the free-text event dates carried by sale records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day, optionally followed by a time; or US month/day/year with one- or
# two-digit month and day.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"
_US = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$"


def sale_date(c: Column) -> Column:
    """Date of a raw text such as ``2025-04-05``, ``2025-04-05 00:00:00`` or
    ``4/5/2025`` (surrounding spaces ignored); NULL for anything else,
    including impossible days such as ``2025-02-30``."""
    t = F.trim(c)
    iso = F.try_to_date(F.regexp_extract(t, _ISO, 1), "yyyy-MM-dd")
    us = F.try_to_date(F.regexp_extract(t, _US, 1), "M/d/yyyy")
    return F.coalesce(iso, us)


def sale_month(c: Column) -> Column:
    """``yyyy-MM`` month of a raw sale date text, NULL when unreadable."""
    return F.date_format(sale_date(c), "yyyy-MM")
