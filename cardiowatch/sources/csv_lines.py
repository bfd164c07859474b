"""Exported CSV files, given as physical lines, parsed with Spark expressions.

Input rows are ``(file_name, line_no, line)``.  Every line is split into cells
with one linear-time regular expression (commas outside double quotes), quotes are removed
and ``""`` restored to ``"``.  Each file's header (line 1) is attached to its
data lines by a join on the file name, so files with different, reordered or
extra columns are read in the same pass.  Nothing is grouped per file, so a
file holding a large share of all lines is still read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions import text as TX
from cardiowatch.operators.ordering import global_positions

# One cell after its leading comma: a quoted cell (with "" inside, and any
# stray text after the closing quote) or plain text up to the next comma.
# Possessive quantifiers keep the match linear and its stack depth flat even
# for very long quoted cells.
_CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), "\r$", "")


def unquote(cell: Column) -> Column:
    """Remove the quotes of a quoted cell and turn ``""`` back into ``"``."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    opened = cell.startswith('"')
    return F.when(quoted, inner).when(opened, cell.substr(F.lit(2), F.length(cell))).otherwise(cell)


def split_cells(line: Column) -> Column:
    """The cells of a cleaned line as an array of unquoted strings.

    A comma is put in front of the line so that every cell, the first and
    empty ones included, is one non-empty match of a linear-time pattern.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    return F.transform(raw, unquote)


def is_blank(line: Column) -> Column:
    """Empty or white space only (Unicode white space included)."""
    return TX.strip_ws(line) == ""


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line number); copies of a line are identical."""
    return lines.select("file_name", "line_no", clean_line(F.col("line")).alias("line")).dropDuplicates(
        ["file_name", "line_no"]
    )


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header cells and whether it names all twelve clinical columns.

    ``lines`` must already be cleaned (see :func:`distinct_lines`).
    """
    head = lines.where(F.col("line_no") == 1).select("file_name", split_cells(F.col("line")).alias("header"))
    required = F.array(*[F.lit(c) for c in S.CLINICAL_COLUMNS])
    missing = F.sort_array(F.array_except(required, F.col("header")))
    return head.withColumn("missing", missing).withColumn("header_ok", F.size("missing") == 0)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with their cells and a blank flag."""
    body = lines.where(F.col("line_no") > 1)
    return body.withColumn("blank", is_blank(F.col("line")))


def with_headers(body: DataFrame, heads: DataFrame) -> DataFrame:
    """Attach each file's header to its lines.

    The header table has one row per file.  Adaptive execution measures it
    at run time and broadcasts it when it is small; otherwise the join is a
    shuffle join whose hot file is split by adaptive skew handling.
    """
    return body.join(heads, "file_name", "inner")


def cell_of(column: str) -> Column:
    """The raw cell of ``column`` on a line: looked up by name in the file's header."""
    pos = F.array_position(F.col("header"), F.lit(column))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def numbered_rows(lines: DataFrame, only_complete_files: bool = True) -> DataFrame:
    """Non-blank data lines with their cells, header and 1-based ``row_number`` per file."""
    clean = distinct_lines(lines)
    heads = headers(clean)
    if only_complete_files:
        heads = heads.where("header_ok")
    body = data_lines(clean).where(~F.col("blank"))
    body = with_headers(body, heads.select("file_name", "header"))
    numbered = global_positions(body, [F.col("line_no")], group_by=["file_name"], out="row_number")
    # Cells are split after the range shuffle, so the work is spread over its tasks.
    return numbered.withColumn("row_number", F.col("row_number").cast("int")).withColumn(
        "cells", split_cells(F.col("line"))
    )


KINDS = {c: ("int" if c in S.INTEGER_COLUMNS else "double" if c in S.DOUBLE_COLUMNS else "text")
         for c in S.CLINICAL_COLUMNS}


def with_clinical_values(rows: DataFrame, typed: bool = False, keep_text: bool = False) -> DataFrame:
    """Add the twelve clinical columns, cleaned and coerced from their cells.

    ``typed`` applies the training loader's rules (missing-value tokens, whole
    numbers only) instead of the publisher's ``float()``-and-truncate rules.
    """
    return TX.with_coerced(rows, {c: cell_of(c) for c in S.CLINICAL_COLUMNS}, KINDS, typed=typed, keep_text=keep_text)
