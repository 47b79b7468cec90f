"""Physical plan shapes that matter at scale: column pruning and filter
pushdown reach the scan, no Python runs on incident rows, top-k is bounded
per task, and pairs are formed without nested loops or cartesian products."""

from __future__ import annotations

import pytest

from blotter.plans import beats, calendar, locations, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(calendar.hour_weekday_profile(spark, tiny_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line)
    assert "ReadSchema: struct<incident_id:bigint,occurred:string,updated_on:string>" in scan


@pytest.mark.parametrize("build", [
    calendar.monthly_incident_counts, locations.top_blocks_per_year, beats.beat_correlation_matrix,
    quality.incident_class_flags, beats.beat_weekly_anomalies,
])
def test_no_python_evaluation_or_nested_loops(spark, tiny_dir, build):
    plan = _plan(build(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_is_bounded_per_task(spark, tiny_dir):
    from blotter.plans.common import timed
    plan = _plan(locations.top_blocks(timed(spark, tiny_dir)))
    assert "TakeOrderedAndProject" in plan


def test_dedup_combines_before_shuffle(spark, tiny_dir):
    plan = _plan(calendar.monthly_incident_counts(spark, tiny_dir))
    assert "partial_max" in plan
