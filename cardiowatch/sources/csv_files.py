"""Exported CSV files read from storage as numbered physical lines.

The result has the shape the intake queries take, ``(file_name, line_no,
line)``.  Spark's text source splits large files into blocks read by separate
tasks; within a block lines arrive in file order, so a line's number is its
rank inside its block plus the line count of the file's earlier blocks.  The
per-block counts are one small row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the CSV files under ``path`` with its file name and 1-based number."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = raw.join(blocks, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast("int").alias("line_no"),
        "line",
    )
