"""hearth: weekly housing-market analytics on PySpark.

Listings, pending sales and completed sales arrive as weekly snapshot files.
This package loads them into date-partitioned Parquet tables and computes the
market reports built on them (withdrawal rates, monthly sale summaries,
property lookups, data-quality checks) as DataFrame functions that Catalyst
plans and Spark executes across a cluster.
"""

__version__ = "0.1.0"
