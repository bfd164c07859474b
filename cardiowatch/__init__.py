"""Distributed clinical risk scoring on Spark.

The package turns exported clinical CSV files and a JSON message topic into
scored, de-duplicated prediction stores, trains and evaluates the balanced
logistic risk model, and answers the serving and dashboard queries, all as
DataFrame operations that run unchanged from a laptop to a large cluster.

Sub-packages:

* ``functions``  column expressions (text cleaning, number coercion, JSON).
* ``sources``    readers for the Parquet tables, CSV lines and the topic.
* ``operators``  reusable DataFrame -> DataFrame building blocks.
* ``plans``      one function per query, ``(spark, tables_dir, ...) -> DataFrame``.
* ``streaming``  Structured Streaming jobs built from the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
