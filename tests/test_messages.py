"""Message decoding and topic health queries."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duckdb_rows

from cardiowatch import schema as S
from cardiowatch.plans import messages as Q

SQL_CASES = [
    (Q.envelope_project, Q.ENVELOPE_PROJECT_SQL),
    (Q.offset_gaps, Q.OFFSET_GAPS_SQL),
    (Q.late_messages, Q.LATE_MESSAGES_SQL),
    (Q.unstored_backlog, Q.UNSTORED_BACKLOG_SQL),
    (Q.consumer_lag, Q.CONSUMER_LAG_SQL),
    (Q.record_key, Q.RECORD_KEY_SQL),
    (Q.store_key_check, Q.STORE_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(path, sql))


class _Raw(str):
    """A JSON number kept as the text it was written with."""


def _python_decode(value: bytes | None) -> tuple[list, bool]:
    """Decode one payload with Python's json module, following the message rules."""
    text = "" if value is None else value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_int=lambda s: _Raw(s), parse_float=lambda s: _Raw(s),
                         parse_constant=lambda s: _Raw(s))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(S.PAYLOAD_COLUMNS), True
    out = []
    for c in S.PAYLOAD_COLUMNS:
        v = obj.get(c)
        if v is None:
            out.append(None)
        elif c in S.INTEGER_COLUMNS or c == "row_number":
            ok = isinstance(v, _Raw) and v.lstrip("-").isdigit() and -(2**31) <= int(v) < 2**31
            out.append(int(v) if ok else None)
        elif c == "Oldpeak":
            out.append(float(v) if isinstance(v, _Raw) else None)
        else:
            if isinstance(v, bool):
                out.append("true" if v else "false")
            elif isinstance(v, (str, _Raw)):
                out.append(str(v))
            else:
                out.append(None)
    return out, False


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_json_decode_matches_python_decoder(spark, request, folder):
    path = request.getfixturevalue(folder)
    table = pq.read_table(f"{path}/intake_messages.parquet").to_pylist()
    expected = []
    for r in table:
        values, malformed = _python_decode(r["value"])
        expected.append((r["kafka_partition"], r["kafka_offset"], *values, malformed))
    assert_same_rows(Q.json_decode(spark, path), expected)


def test_decode_quality_adds_up(spark, tables_dir):
    rows = {r["column_name"]: r for r in Q.decode_quality(spark, tables_dir).collect()}
    assert set(rows) == set(S.PAYLOAD_COLUMNS)
    decoded = Q.json_decode(spark, tables_dir).dropDuplicates(["kafka_partition", "kafka_offset"])
    n = decoded.count()
    bad = decoded.where("malformed").count()
    for c in S.PAYLOAD_COLUMNS:
        r = rows[c]
        assert r["messages"] == n and r["malformed"] == bad
        assert r["nulls"] == decoded.where(f"`{c}` IS NULL").count()
        assert r["nulls_in_wellformed"] == r["nulls"] - bad
    assert rows["Oldpeak"]["nan_values"] == decoded.where("isnan(Oldpeak)").count()


def test_republished_payloads_count(spark, odd_dir):
    got = Q.republished_payloads(spark, odd_dir)
    assert got.count() == duckdb_rows(odd_dir, Q.REPUBLISHED_PAYLOADS_COUNT_SQL)[0][0]
    assert got.where("copies < 2").count() == 0


def test_malformed_quarantine_is_the_malformed_positions(spark, tables_dir):
    q = Q.malformed_quarantine(spark, tables_dir)
    flagged = Q.json_decode(spark, tables_dir).where("malformed").select("kafka_partition", "kafka_offset").distinct()
    assert q.count() == flagged.count() > 0
    assert q.join(flagged, ["kafka_partition", "kafka_offset"], "left_anti").count() == 0


def test_shadow_scoring_counts_every_position(spark, tables_dir):
    out = Q.shadow_scoring(spark, tables_dir).collect()
    positions = duckdb_rows(tables_dir, "SELECT count(*) FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM intake_messages)")[0][0]
    assert sum(r["messages"] for r in out) == positions
    assert all(r["prediction_a"] in (0, 1) and r["prediction_b"] in (0, 1) for r in out)
    assert not any(math.isnan(r["mean_delta"]) for r in out)


def test_feature_drift_matches_python(spark, odd_dir):
    from cardiowatch.operators.scoring import load_model

    m = load_model(spark, odd_dir, "lr_balanced_v3")
    table = pq.read_table(f"{odd_dir}/intake_messages.parquet").to_pylist()
    positions = {}
    for r in table:
        positions[(r["kafka_partition"], r["kafka_offset"])] = _python_decode(r["value"])[0]
    rows = list(positions.values())
    n = len(rows)
    got = {r["feature"]: r for r in Q.feature_drift(spark, odd_dir).collect()}
    for f in S.NUMERIC_FEATURES:
        i = S.PAYLOAD_COLUMNS.index(f)
        present = [float(r[i]) for r in rows if r[i] is not None and not math.isnan(float(r[i]))]
        assert got[f]["missing_share"] == pytest.approx((n - len(present)) / n)
        mean = sum(present) / len(present)
        assert got[f]["mean"] == pytest.approx(mean)
        assert got[f]["shift_in_spreads"] == pytest.approx((mean - m.center[f]) / m.spread[f])
    for f in S.CATEGORICAL_FEATURES:
        i = S.PAYLOAD_COLUMNS.index(f)
        present = [r[i] for r in rows if r[i] is not None]
        assert got[f]["missing_share"] == pytest.approx((n - len(present)) / n)
        unseen = sum(1 for v in present if v not in m.level_weight.get(f, {}))
        assert got[f]["unseen_share"] == pytest.approx(unseen / len(present))


@pytest.mark.parametrize("block", [1, 7, 64])
def test_gaps_and_late_messages_across_small_blocks(spark, odd_dir, block):
    from cardiowatch.operators import topic as TP

    msgs = spark.read.parquet(f"{odd_dir}/intake_messages.parquet")
    gaps = TP.offset_gaps(msgs.select("kafka_partition", "kafka_offset"), block_size=block)
    assert_same_rows(gaps, duckdb_rows(odd_dir, Q.OFFSET_GAPS_SQL))
    late = TP.late_messages(msgs.select("kafka_partition", "kafka_offset", "kafka_timestamp"), block_size=block)
    assert_same_rows(late, duckdb_rows(odd_dir, Q.LATE_MESSAGES_SQL))
