"""tillroll: purchase analytics on Apache Spark.

Two workloads share this package:

* restaurant loyalty analytics over ``purchases``, ``menu`` and
  ``memberships`` (spend, visits, rankings, purchases around the join
  date and loyalty points), and
* a retail shop pipeline that loads delimited feeds, audits their keys and
  publishes department, category and customer reports.

Every operator is a pure function from DataFrames to a DataFrame, built on
Spark's DataFrame and SQL APIs so that Catalyst plans the joins, pushes
filters into the scans and keeps the work inside whole-stage code
generation.
"""

__version__ = "0.1.0"
