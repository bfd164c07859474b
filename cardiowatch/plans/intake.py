"""Queries over the exported CSV files and the publishing of their rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions import jsoncodec as J
from cardiowatch.functions import text as TX
from cardiowatch.operators.ordering import global_positions
from cardiowatch.session import new_work_dir
from cardiowatch.sources import csv_lines as CL
from cardiowatch.sources.tables import check_table_columns, read_table
from cardiowatch.sources.topic import FolderTopic, KafkaTopic, publish, read_folder_topic

log = logging.getLogger(__name__)

TABLE_COLUMNS = ["source_file", "row_number"] + S.CLINICAL_COLUMNS


class NoUsableFileError(ValueError):
    """Raised when no exported file has all the required clinical columns."""


def _lines(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The exported lines: given ones (e.g. from :func:`read_csv_lines`) or the ``intake_lines`` table."""
    return lines if lines is not None else read_table(spark, tables_dir, "intake_lines")


def csv_header_check(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Files whose header lacks required clinical columns, with the sorted missing names.

    A file without a first line has no header, so every required name is missing.
    """
    all_lines = _lines(spark, tables_dir, lines)
    heads = CL.headers(CL.distinct_lines(all_lines.where(F.col("line_no") == 1)))
    files = all_lines.select("file_name").distinct()
    every = F.sort_array(F.array(*[F.lit(c) for c in S.CLINICAL_COLUMNS]))
    checked = files.join(heads.select("file_name", "missing"), "file_name", "left").select(
        "file_name", F.coalesce(F.col("missing"), every).alias("missing")
    )
    return checked.where(F.size("missing") > 0)


def csv_to_table(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Every data row of the usable CSV files, cleaned and coerced, with file and position."""
    rows = CL.with_clinical_values(CL.numbered_rows(_lines(spark, tables_dir, lines)))
    return rows.select(F.col("file_name").alias("source_file"), "row_number", *S.CLINICAL_COLUMNS)


def ingest_limit(spark: SparkSession, tables_dir: str, n: int | None = 1, lines: DataFrame | None = None) -> DataFrame:
    """The first ``n`` data rows of each usable file (all rows when ``n`` is null or <= 0)."""
    table = csv_to_table(spark, tables_dir, lines)
    if n is None or n <= 0:
        return table
    return table.where(F.col("row_number") <= n)


def csv_scan_typed(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The training table from the usable files: missing-value tokens null, whole decimals as ints."""
    lines = _lines(spark, tables_dir, lines)
    heads = CL.headers(CL.distinct_lines(lines.where(F.col("line_no") == 1)))
    if heads.where("header_ok").limit(1).count() == 0:
        raise NoUsableFileError("no exported file has all required clinical columns")
    clean = CL.distinct_lines(lines)
    body = CL.data_lines(clean).where(~F.col("blank"))
    body = CL.with_headers(body, CL.headers(clean).where("header_ok").select("file_name", "header"))
    body = body.withColumn("cells", CL.split_cells(F.col("line")))
    return CL.with_clinical_values(body, typed=True).select(*S.CLINICAL_COLUMNS)


def csv_file_report(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Per file: header completeness, data and blank lines, short and long rows, nulled cells."""
    clean = CL.distinct_lines(_lines(spark, tables_dir, lines))
    heads = CL.headers(clean).select("file_name", "header", "header_ok")
    # A file whose first line is missing still gets a row (its header is not ok).
    files = clean.select("file_name").distinct().join(heads.select("file_name", "header_ok"), "file_name", "left")
    heads = heads.select("file_name", "header")
    body = CL.data_lines(clean).join(heads, "file_name", "left")
    body = body.withColumn("cells", CL.split_cells(F.col("line")))
    body = CL.with_clinical_values(body, keep_text=True)
    nulled = [F.when(F.col(f"_txt_{c}").isNotNull() & F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0))
              for c in S.INTEGER_COLUMNS + S.DOUBLE_COLUMNS]
    body = body.withColumn("_bad", sum(nulled[1:], nulled[0]))
    bad_cells = F.col("_bad")
    data = ~F.col("blank")
    width, header_width = F.size("cells"), F.size("header")
    per_file = body.groupBy("file_name").agg(
        F.count_if(data).alias("data_rows"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(data & (width < header_width)).alias("short_rows"),
        F.count_if(data & (width > header_width)).alias("long_rows"),
        F.coalesce(F.sum(F.when(data, bad_cells)), F.lit(0)).cast("long").alias("bad_cells"),
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("data_rows", "blank_lines", "short_rows", "long_rows", "bad_cells")],
    )


def csv_messages(spark: SparkSession, tables_dir: str, limit: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """One JSON message per data row of the usable files: every header column plus lineage."""
    rows = CL.numbered_rows(_lines(spark, tables_dir, lines))
    if limit is not None and limit > 0:
        rows = rows.where(F.col("row_number") <= limit)
    rows = CL.with_clinical_values(rows)
    # JSON text of each coerced clinical value, looked up by header name.
    typed = F.create_map(*[x for c in S.CLINICAL_COLUMNS for x in (
        F.lit(c), J.json_number(F.col(c)) if c in S.INTEGER_COLUMNS + S.DOUBLE_COLUMNS else J.json_string(F.col(c)))])
    rows = rows.withColumn("_typed", typed)
    pairs = F.filter(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c")), lambda p: p["h"].isNotNull())
    members = F.transform(pairs, lambda p: F.concat(
        J.json_string(p["h"]), F.lit(":"),
        F.coalesce(F.try_element_at(F.col("_typed"), p["h"]), J.json_string(TX.normalize_text(p["c"]))),
    ))
    body = F.array_join(members, ",")
    value = F.concat(
        F.lit("{"), body, F.when(F.size(pairs) > 0, F.lit(",")).otherwise(F.lit("")),
        F.lit('"source_file":'), J.json_string(F.col("file_name")),
        F.lit(',"row_number":'), F.col("row_number").cast("string"), F.lit("}"),
    )
    return rows.select(F.col("file_name").alias("source_file"), "row_number", value.alias("value"))


def _published(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    sent = read_folder_topic(spark, topic).select(F.col("value").cast("string").alias("value"))
    lineage = F.from_json("value", "source_file string, row_number int")
    return sent.select(lineage["source_file"].alias("source_file"), lineage["row_number"].alias("row_number"), "value")


def publish_files(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic, left_out_path: str, limit: int | None = None,
    lines: DataFrame | None = None,
) -> int:
    """Publish the rows of the usable CSV files and return how many messages were sent.

    Headers are validated before any row is sent: files missing required columns are
    left out, and the table at ``left_out_path`` lists them with what they lack.
    """
    csv_header_check(spark, tables_dir, lines).write.parquet(left_out_path)
    messages = csv_messages(spark, tables_dir, limit, lines)
    sent = publish(messages.select(F.encode("value", "UTF-8").alias("value")), topic)
    log.info("sent %s messages; files left out: %s", sent, left_out_path)
    return sent


def csv_to_topic(
    spark: SparkSession, tables_dir: str, limit: int | None = None, topic: KafkaTopic | FolderTopic | None = None,
    lines: DataFrame | None = None, left_out_path: str | None = None,
) -> DataFrame:
    """Publish every data row of the usable CSV files as one JSON message.

    Messages go to ``topic`` (a folder topic below the checkpoint root by default)
    and the returned table is what was sent: file, row position and payload text.
    """
    topic = topic or FolderTopic(new_work_dir(spark, "csv-topic"))
    publish_files(spark, tables_dir, topic, left_out_path or new_work_dir(spark, "csv-left-out"), limit, lines)
    if isinstance(topic, FolderTopic):
        return _published(spark, topic)
    return csv_messages(spark, tables_dir, limit, lines)


def case_messages(spark: SparkSession, tables_dir: str, source_file: str = "cases.csv") -> DataFrame:
    """One JSON message per labelled case: clinical values, file name and 1-based row by case id."""
    cases = read_table(spark, tables_dir, "cardiac_cases")
    numbered = global_positions(cases, [F.col("case_id")], out="row_number")
    pairs = [(c, J.json_number(F.col(c)) if c in S.INTEGER_COLUMNS + S.DOUBLE_COLUMNS else J.json_string(F.col(c)))
             for c in S.CLINICAL_COLUMNS]
    pairs += [("source_file", J.json_string(F.lit(source_file))), ("row_number", F.col("row_number").cast("string"))]
    return numbered.select(F.col("row_number").cast("int").alias("row_number"), J.json_object(pairs).alias("value"))


def stream_publish(
    spark: SparkSession, tables_dir: str, source_file: str = "cases.csv", topic: KafkaTopic | FolderTopic | None = None
) -> DataFrame:
    """Publish each labelled case as one keyless JSON message and return what was sent."""
    check_table_columns(spark, tables_dir, "cardiac_cases", ["case_id", *S.CLINICAL_COLUMNS])
    messages = case_messages(spark, tables_dir, source_file)
    topic = topic or FolderTopic(new_work_dir(spark, "case-topic"))
    sent = publish(messages.select(F.encode("value", "UTF-8").alias("value")), topic)
    log.info("sent %s messages", sent)
    if isinstance(topic, FolderTopic):
        out = _published(spark, topic)
        return out.select("row_number", "value")
    return messages
