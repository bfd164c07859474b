"""CSV intake against a line-by-line reader built on Python's csv module."""

from __future__ import annotations

import csv
import json
import math

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows

from cardiowatch import schema as S
from cardiowatch.functions import text as TX
from cardiowatch.plans import intake as Q


def _py_float(s: str):
    try:
        return float(s)
    except ValueError:
        return None


def _py_int(s: str):
    f = _py_float(s)
    if f is None or math.isnan(f) or math.isinf(f):
        return None
    i = int(f)
    return i if -(2**31) <= i < 2**31 else None


def _files(folder: str) -> dict[str, list[str]]:
    rows = pq.read_table(f"{folder}/intake_lines.parquet").to_pylist()
    by_file: dict[str, dict[int, str]] = {}
    for r in rows:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = {}
    for f, lines in by_file.items():
        cleaned = []
        for n in sorted(lines):
            line = lines[n]
            if line.startswith("﻿"):
                line = line[1:]
            if line.endswith("\r"):
                line = line[:-1]
            cleaned.append((n, line))
        out[f] = cleaned
    return out


def _cells(line: str) -> list[str]:
    return next(csv.reader([line])) if line != "" else [""]


def _python_table(folder: str) -> list[tuple]:
    out = []
    for f, lines in _files(folder).items():
        if not lines or lines[0][0] != 1:
            continue
        header = _cells(lines[0][1])
        if any(c not in header for c in S.CLINICAL_COLUMNS):
            continue
        row_number = 0
        for n, line in lines[1:]:
            if line.strip() == "":
                continue
            row_number += 1
            cells = _cells(line)
            values = []
            for c in S.CLINICAL_COLUMNS:
                i = header.index(c)
                raw = cells[i] if i < len(cells) else None
                text = raw.strip() if raw is not None else None
                text = text if text else None
                if text is None:
                    values.append(None)
                elif c in S.INTEGER_COLUMNS:
                    values.append(_py_int(text))
                elif c == "Oldpeak":
                    values.append(_py_float(text))
                else:
                    values.append(text)
            out.append((f, row_number, *values))
    return out


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_csv_to_table_matches_python_reader(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(Q.csv_to_table(spark, path), _python_table(path))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_header_check(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = []
    for f, lines in _files(path).items():
        header = _cells(lines[0][1]) if lines and lines[0][0] == 1 else []
        missing = sorted({c for c in S.CLINICAL_COLUMNS if c not in header})
        if missing:
            expected.append((f, missing))
    assert_same_rows(Q.csv_header_check(spark, path), expected)


def test_ingest_limit_keeps_first_rows(spark, tables_dir):
    table = _python_table(tables_dir)
    assert_same_rows(Q.ingest_limit(spark, tables_dir, 2), [r for r in table if r[1] <= 2])
    assert Q.ingest_limit(spark, tables_dir, 0).count() == len(table)


def test_file_report_counts(spark, odd_dir):
    got = {r["file_name"]: r for r in Q.csv_file_report(spark, odd_dir).collect()}
    for f, lines in _files(odd_dir).items():
        header = _cells(lines[0][1])
        body = lines[1:]
        blank = sum(1 for _, line in body if line.strip() == "")
        data = [_cells(line) for _, line in body if line.strip() != ""]
        r = got[f]
        assert r["header_ok"] == all(c in header for c in S.CLINICAL_COLUMNS)
        assert (r["data_rows"], r["blank_lines"]) == (len(data), blank)
        assert r["short_rows"] == sum(1 for c in data if len(c) < len(header))
        assert r["long_rows"] == sum(1 for c in data if len(c) > len(header))
        bad = 0
        for cells in data:
            for c in S.INTEGER_COLUMNS + ["Oldpeak"]:
                if c in header and header.index(c) < len(cells):
                    t = cells[header.index(c)].strip()
                    if t and (_py_int(t) if c != "Oldpeak" else _py_float(t)) is None:
                        bad += 1
        assert r["bad_cells"] == bad, f


def test_csv_to_topic_messages_decode_to_table(spark, odd_dir):
    sent = {(r["source_file"], r["row_number"]): json.loads(r["value"]) for r in Q.csv_to_topic(spark, odd_dir).collect()}
    table = _python_table(odd_dir)
    assert len(sent) == len(table)
    for row in table:
        msg = sent[(row[0], row[1])]
        assert msg["source_file"] == row[0] and msg["row_number"] == row[1]
        for c, v in zip(S.CLINICAL_COLUMNS, row[2:]):
            got = msg.get(c)
            if isinstance(v, float) and math.isnan(v):
                assert isinstance(got, float) and math.isnan(got)
            else:
                assert got == v, (row[:2], c, got, v)


def test_stream_publish_round_trips(spark, tables_dir):
    sent = Q.stream_publish(spark, tables_dir).collect()
    cases = sorted(pq.read_table(f"{tables_dir}/cardiac_cases.parquet").to_pylist(), key=lambda r: r["case_id"])
    assert sorted(r["row_number"] for r in sent) == list(range(1, len(cases) + 1))
    by_row = {r["row_number"]: json.loads(r["value"]) for r in sent}
    for i, case in enumerate(cases, start=1):
        msg = by_row[i]
        assert msg["source_file"] == "cases.csv"
        for c in S.CLINICAL_COLUMNS:
            v = case[c]
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(msg[c])
            else:
                assert msg[c] == v


def test_number_parsing_edge_cells(spark):
    cells = ["", " \t7 ", "40.9", "-1.9", "1e2", "1_000", "abc", "1d", "3e10", "nan", "inf", "54.0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(
        TX.coerce_integer(TX.normalize_text(df.c)).alias("i"), TX.coerce_double(TX.normalize_text(df.c)).alias("d")
    ).collect()
    ints = [r["i"] for r in rows]
    assert ints == [None, 7, 40, -1, 100, 1000, None, None, None, None, None, 54]
    doubles = [r["d"] for r in rows]
    assert doubles[1:6] == [7.0, 40.9, -1.9, 100.0, 1000.0]
    assert doubles[6] is None and doubles[7] is None and doubles[8] == 3e10
    assert math.isnan(doubles[9]) and doubles[10] == float("inf")


def test_csv_files_read_as_numbered_lines(spark, tmp_path):
    from cardiowatch.sources.csv_files import read_csv_lines

    # Made-up export files for the test, one with a byte-order mark and CRLF endings.
    a = tmp_path / "in" / "a.csv"
    a.parent.mkdir()
    a.write_text("﻿Age,Sex\r\n40,M\r\n\r\n49,F\r\n", encoding="utf-8")
    b = tmp_path / "in" / "b.csv"
    b.write_text("Age,Sex\n" + "".join(f"{30 + i % 40},F\n" for i in range(5000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_csv_lines(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    assert sorted(n for n, _ in by_file["b.csv"]) == list(range(1, 5002))
    assert dict(by_file["b.csv"])[1] == "Age,Sex" and dict(by_file["b.csv"])[5001] == f"{30 + 4999 % 40},F"
    # The text source already drops a leading byte-order mark and line-end carriage returns.
    got_a = dict(by_file["a.csv"])
    assert got_a[1].lstrip("﻿") == "Age,Sex" and (got_a[2], got_a[3], got_a[4]) == ("40,M", "", "49,F")


def test_csv_files_end_to_end(spark, tables_dir, tmp_path):
    """Files written from the lines table read back to the same clinical table."""
    from cardiowatch.sources.csv_files import read_csv_lines

    folder = tmp_path / "export"
    folder.mkdir()
    for name, lines in _files(tables_dir).items():
        (folder / name).write_text("".join(line + "\n" for _, line in lines), encoding="utf-8")
    from_files = Q.csv_to_table(spark, "unused", lines=read_csv_lines(spark, str(folder)))
    assert_same_rows(from_files, _python_table(tables_dir))


def test_csv_to_topic_limit(spark, tables_dir):
    sent = Q.csv_to_topic(spark, tables_dir, limit=2).collect()
    table = [r for r in _python_table(tables_dir) if r[1] <= 2]
    assert sorted((r["source_file"], r["row_number"]) for r in sent) == sorted((r[0], r[1]) for r in table)
