"""Batch analytics on Spark for three tabular workloads.

* restaurant operations: orders, diners, staff and the menu, with integrity
  checks, bulk changes, a change-feed merge, joins and reports;
* video engagement: raw statistics and comments, cleaned, joined, aggregated
  and turned into model features with a linear regression on top;
* a shop's product statistics, summarised into dashboard data.

Every job is a function from a ``SparkSession`` and a folder of Parquet
tables to a ``DataFrame``; the building blocks live in ``operators``,
``functions`` and ``sources`` and compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
