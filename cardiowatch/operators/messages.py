"""Decoding of topic messages into clinical records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions import jsoncodec as J

POSITION = ["kafka_partition", "kafka_offset"]


def envelope_project(envelopes: DataFrame) -> DataFrame:
    """Payload bytes to text; stream position and time kept under record names."""
    return envelopes.select(
        J.payload_text(F.col("value")).alias("json"),
        "kafka_timestamp",
        "kafka_partition",
        "kafka_offset",
    )


def decode_messages(envelopes: DataFrame, with_malformed: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Decode each message against the fixed clinical schema; no row is dropped.

    Output: the 14 payload columns and the three transport columns (plus
    ``malformed`` when asked).  A payload that is not one JSON object decodes
    to an all-null record.  ``keep`` lists extra envelope columns to carry.
    """
    keep = keep or []
    text = J.payload_text(F.col("value"))
    staged = envelopes.select(
        *keep,
        *[c for c in S.TRANSPORT_COLUMNS if c not in keep],
        J.parse_payload(text).alias("_parsed"),
        text.alias("_text"),
        J.top_level(text).alias("_objects"),
    )
    staged = staged.withColumn("malformed", J.is_malformed(F.col("_text"), F.col("_objects")))
    cols = J.payload_fields(F.col("_parsed"), F.col("malformed"), F.col("_text"), F.col("_objects"))
    out = staged.select(*keep, *cols, *[c for c in S.TRANSPORT_COLUMNS if c not in keep], "malformed")
    return out if with_malformed else out.drop("malformed")


