"""JSON documents, typed CSV loading and message profiles against plain-Python versions."""

from __future__ import annotations

import csv
import json
import math
import hashlib
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duckdb_rows

from cardiowatch import schema as S
from cardiowatch.plans import intake as IQ
from cardiowatch.plans import messages as MQ
from cardiowatch.plans import modeling as MD
from cardiowatch.plans import serving as SQ


def _iso(ts) -> str | None:
    if ts is None:
        return None
    ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.isoformat()


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_serialize_rows_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = {r["id"]: json.loads(r["json"]) for r in SQ.serialize_rows(spark, path).collect()}
    rows = pq.read_table(f"{path}/risk_store.parquet").to_pylist()
    assert len(docs) == len({r["record_id"] for r in rows})
    for r in rows:
        doc = docs[r["record_id"]]
        assert doc["id"] == r["record_id"]
        assert set(doc) == {"id"} | {k for k in r if k not in ("record_id", "batch_row_number")}
        for k, v in r.items():
            if k in ("record_id", "batch_row_number"):
                continue
            got = doc[k]
            if hasattr(v, "tzinfo"):
                assert got == _iso(v), (k, got, v)
            elif isinstance(v, float) and math.isnan(v):
                assert isinstance(got, float) and math.isnan(got)
            else:
                assert got == v, (k, got, v)


def test_messages_by_source_file(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/intake_messages.parquet").to_pylist()
    decoded = {(r["kafka_partition"], r["kafka_offset"]): r for r in MQ.json_decode(spark, odd_dir).collect()}
    positions = {}
    for r in table:
        positions[(r["kafka_partition"], r["kafka_offset"])] = r
    groups: dict = {}
    for key, r in positions.items():
        d = decoded[key]
        g = groups.setdefault(d["source_file"], {"n": 0, "rows": set(), "values": set(), "ts": []})
        g["n"] += 1
        if d["row_number"] is not None:
            g["rows"].add(d["row_number"])
        g["values"].add(hashlib.sha256(r["value"] or b"").hexdigest())
        g["ts"].append(r["kafka_timestamp"])
    expected = [(f, g["n"], len(g["rows"]), g["n"] - len(g["values"]), min(g["ts"]), max(g["ts"]))
                for f, g in groups.items()]
    assert_same_rows(MQ.messages_by_source_file(spark, odd_dir), expected)


TOKENS = {"NA", "N/A", "n/a", "NaN", "nan", "null", "?", "-"}


def _typed_int(t):
    try:
        if "_" in t:
            return None
        f = float(t)
    except ValueError:
        return None
    if math.isnan(f) or math.isinf(f) or f != math.floor(f) or not (-(2**31) <= f < 2**31):
        return None
    if t.strip().lower() in ("inf", "-inf", "+inf", "infinity", "-infinity", "+infinity"):
        return None
    return int(f)


def _typed_double(t):
    if "_" in t:
        return None
    try:
        f = float(t)
    except ValueError:
        return None
    return None if math.isnan(f) else f


def test_csv_scan_typed(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/intake_lines.parquet").to_pylist()
    files: dict = {}
    for r in rows:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    expected = []
    for f, lines in files.items():
        clean = {n: (l[1:] if l.startswith("﻿") else l) for n, l in lines.items()}
        clean = {n: (l[:-1] if l.endswith("\r") else l) for n, l in clean.items()}
        header = next(csv.reader([clean[1]]))
        if any(c not in header for c in S.CLINICAL_COLUMNS):
            continue
        for n in sorted(clean):
            if n == 1 or clean[n].strip() == "":
                continue
            cells = next(csv.reader([clean[n]]))
            out = []
            for c in S.CLINICAL_COLUMNS:
                i = header.index(c)
                t = cells[i].strip() if i < len(cells) else ""
                if t == "" or t in TOKENS:
                    out.append(None)
                elif c in S.INTEGER_COLUMNS:
                    out.append(_typed_int(t))
                elif c == "Oldpeak":
                    out.append(_typed_double(t))
                else:
                    out.append(t)
            expected.append(tuple(out))
    assert_same_rows(IQ.csv_scan_typed(spark, odd_dir), expected)


def test_probability_quantiles_rank_error(spark, tables_dir):
    vals = sorted(v for (v,) in duckdb_rows(tables_dir, "SELECT probability FROM risk_store WHERE probability IS NOT NULL AND NOT isnan(probability)"))
    m = len(vals)
    got = {round(r["q"], 1): r["value"] for r in SQ.probability_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [round(0.1 * i, 1) for i in range(1, 10)]
    for q, v in got.items():
        lo = sum(1 for x in vals if x < v) + 1
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.001 * m <= q * m + 1 and hi + 0.001 * m >= q * m - 1


def test_feature_vectors_shape(spark, tables_dir):
    rows = MD.feature_vectors(spark, tables_dir).collect()
    vocab = MD.one_hot(spark, tables_dir).collect()
    width = len(S.NUMERIC_FEATURES) + len(vocab)
    assert all(len(r["features"]) == width for r in rows)
    for r in rows:
        ind = r["features"][len(S.NUMERIC_FEATURES):]
        assert sum(ind) == len(S.CATEGORICAL_FEATURES) or sum(ind) <= len(S.CATEGORICAL_FEATURES)
        assert all(not math.isnan(x) for x in r["features"])


def test_documents_round_trip(spark, odd_dir):
    docs = SQ.serialize_rows(spark, odd_dir)
    back = SQ.expand_documents(docs).withColumnRenamed("id", "record_id")
    store = spark.read.parquet(f"{odd_dir}/risk_store.parquet").drop("batch_row_number")
    assert_same_rows(back.select(*store.columns), store.collect())
    assert_same_rows(SQ.expand_items(spark, odd_dir), duckdb_rows(odd_dir, SQ.EXPAND_ITEMS_SQL))
    types = dict(SQ.expand_items(spark, odd_dir).dtypes)
    assert (types["Age"], types["probability"], types["processed_at"]) == ("bigint", "double", "timestamp")


def test_documents_round_trip_in_another_zone(spark, tables_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        docs = SQ.serialize_rows(spark, tables_dir).collect()
        back = SQ.expand_documents(spark.createDataFrame(docs)).select("id", "processed_at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    store = {r["record_id"]: r for r in pq.read_table(f"{tables_dir}/risk_store.parquet").to_pylist()}
    for d in docs[:50]:
        assert json.loads(d["json"])["processed_at"] == _iso(store[d["id"]]["processed_at"])
    assert len(back) == len(docs)
