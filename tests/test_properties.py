"""Property checks with generated rows: parsing agrees with Python, decoding inverts encoding."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions import jsoncodec as J
from cardiowatch.functions import text as TX
from cardiowatch.operators.messages import decode_messages

_cells = st.one_of(
    st.text(alphabet="0123456789._-+eE ", max_size=8),
    st.sampled_from(["nan", "NaN", "inf", "-Infinity", "1_000", "1__0", "_1", "1e1_0", "\t7 ", "٣", "0x10"]),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
)


def _python_float(s):
    try:
        return float(s.strip())
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_cells, min_size=1, max_size=40))
def test_number_parsing_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    text = TX.normalize_text(F.col("c"))
    got = df.select(TX.coerce_double(text).alias("d")).collect()
    for c, r in zip(cells, got):
        want = _python_float(c) if c.strip() else None
        if want is not None and not c.strip().isascii():
            continue
        if want is None:
            assert r["d"] is None, c
        elif math.isnan(want):
            assert r["d"] is not None and math.isnan(r["d"]), c
        else:
            assert r["d"] == want, (c, r["d"], want)


_text = st.one_of(st.none(), st.text(max_size=6), st.sampled_from(["M", " Flat", "é", "\"q\"", "a\\b"]))
_int = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
_dbl = st.one_of(st.none(), st.floats(allow_infinity=False), st.just(float("nan")))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_int, _text, _text, _int, _int, _int, _text, _int, _text, _dbl, _text, _int, _text, _int),
                min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, S.PAYLOAD_SCHEMA)
    pairs = [(c, J.json_number(F.col(c)) if c in S.INTEGER_COLUMNS + S.DOUBLE_COLUMNS + ["row_number"]
              else J.json_string(F.col(c))) for c in S.PAYLOAD_COLUMNS]
    envelopes = df.select(
        F.encode(J.json_object(pairs), "UTF-8").alias("value"),
        F.lit(None).cast("timestamp").alias("kafka_timestamp"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("long").alias("kafka_offset"),
    )
    back = decode_messages(envelopes).select(*S.PAYLOAD_COLUMNS).collect()
    for want, got in zip(rows, back):
        for c, w, g in zip(S.PAYLOAD_COLUMNS, want, got):
            if isinstance(w, float) and math.isnan(w):
                assert isinstance(g, float) and math.isnan(g), c
            else:
                assert g == w, (c, g, w)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_positions_match_sorting(spark, rows, parts):
    from cardiowatch.operators.ordering import global_positions

    data = [(g, k, i) for i, (g, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, id int")
    got = global_positions(df, [F.col("k").desc(), F.col("id")], group_by=["g"], out="pos", num_partitions=parts).collect()
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: p for p, r in enumerate(members, start=1)})
    assert {r["id"]: r["pos"] for r in got} == expected
