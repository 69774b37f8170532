"""Column expressions shared by the reports (all built-in, JVM-side)."""

from hearth.functions.codes import load_code, normalize_code
from hearth.functions.dates import sale_date, sale_month
from hearth.functions.numbers import bounded_ratio, rate_percent, sale_to_list_ratio
from hearth.functions.text import contains_like, is_blank, like_pattern

__all__ = ["load_code", "normalize_code", "sale_date", "sale_month", "bounded_ratio",
           "rate_percent", "sale_to_list_ratio", "contains_like", "is_blank", "like_pattern"]
