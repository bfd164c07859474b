"""Tables that are replaced as a whole, version by version.

A new version is written completely before one small file names it as the current
one.  Readers therefore see the old version or the new one, never a part, and earlier
versions stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.sources.tables import read_store

PUBLISHED = "number long, folder string"


def current_folder(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the current version of the table at ``root``; 0 and None before the first."""
    last = read_store(spark, f"{root}/published", PUBLISHED).agg(F.max_by("folder", "number"), F.max("number")).first()
    return last[1] or 0, last[0]


def write_version(rows: DataFrame, root: str) -> str:
    """Write ``rows`` as the next version and make it the current one; return its folder.  One job may write at a time."""
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    spark = rows.sparkSession
    number = current_folder(spark, root)[0] + 1
    spark.createDataFrame([(number, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return folder
