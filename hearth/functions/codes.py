"""ZIP and county FIPS code clean-up.

Feeds damage codes in predictable ways: spreadsheet tools drop leading
zeros (``501`` for ``00501``) or add a float suffix (``53005.0``), and some
ZIPs carry a +4 extension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pad5(c: Column) -> Column:
    # lpad truncates longer text, so pad only what is shorter than five.
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def load_code(c: Column) -> Column:
    """Code as stored by a load: all-digit text (optionally ending ``.0``)
    loses the ``.0`` and is left-padded with zeros to five; anything else
    stays as delivered."""
    digits = F.regexp_replace(c, r"\.0\z", "")
    return F.when(c.rlike(r"^[0-9]+(\.0)?\z"), _pad5(digits)).otherwise(c)


def normalize_code(c: Column) -> Column:
    """Comparable form of a code: trimmed, without a trailing ``.0``, a
    five-digit ZIP+4 cut to five digits, short all-digit text zero-padded."""
    # A flat chain of replacements keeps the expression small: nested
    # branches would repeat the whole chain in every branch.
    t = F.regexp_replace(F.regexp_replace(F.trim(c), r"\.0\z", ""),
                         r"^([0-9]{5})-[0-9]{4}\z", "$1")
    return F.when(t.rlike(r"^[0-9]{1,4}\z"), F.lpad(t, 5, "0")).otherwise(t)
