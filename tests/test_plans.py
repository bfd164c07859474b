"""Physical plan checks: no Python in the data path, no single-task pass over data rows."""

from __future__ import annotations

import pytest

from cardiowatch.plans import intake, messages, modeling, serving, store


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = [
    modeling.score_risk, messages.scored_messages, messages.json_decode, intake.csv_to_table,
    serving.serialize_rows, messages.decode_quality, serving.clinical_breakdown,
]


@pytest.mark.parametrize("query", NO_PYTHON, ids=[q.__name__ for q in NO_PYTHON])
def test_no_python_evaluation(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


RANKED = [serving.slicer_detail, store.ingest_audit, intake.csv_to_table, modeling.stratified_split]


@pytest.mark.parametrize("query", RANKED, ids=[q.__name__ for q in RANKED])
def test_single_partition_only_over_per_task_counts(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i:i + 6])
            assert "_task" in below, below


def test_store_lookup_is_bounded_and_pushed_down(spark, tables_dir):
    plan = messages.unstored_backlog(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kafka_partition), IsNotNull(kafka_offset)" in plan
    assert "kafka_offset" in plan and ">=" in plan


def test_label_filter_reaches_the_scan(spark, tables_dir):
    plan = serving.label_filter(spark, tables_dir, "risk")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(prediction_label,risk)" in plan
