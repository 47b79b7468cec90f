"""Laws that hold for any input: totals survive zero filling, correlations
stay in [-1, 1], and the partitioning of shuffles changes no result."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of_spark
from blotter.operators import series as S
from blotter.plans import beats, calendar, forecasting, locations, periods
from blotter.plans.common import timed


def test_dense_panel_keeps_total(spark, tiny_dir):
    panel = locations.block_year_dense_panel(spark, tiny_dir)
    per_block = panel.groupBy("block").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_block) == (5, 5)
    total = panel.agg(F.sum("n")).first()[0]
    want = timed(spark, tiny_dir).where(F.col("block").isNotNull() & F.col("yr").between(2015, 2019)).count()
    assert total == want


def test_correlations_are_bounded_and_complete(spark, tiny_dir):
    m = beats.beat_correlation_matrix(spark, tiny_dir)
    n_beats = beats.beat_year_series_vectors(spark, tiny_dir).count()
    assert m.count() == n_beats * (n_beats - 1) // 2
    lo, hi = m.agg(F.min("r"), F.max("r")).first()
    assert -1.0 <= lo <= hi <= 1.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(min_value=0, max_value=9)), min_size=1, max_size=60))
def test_dense_series_keeps_counts(spark, cells):
    df = spark.createDataFrame(cells, "k string, p int")
    got = {r.k: r.series for r in S.dense_series(df, ["k"], F.col("p"), 10).collect()}
    for k in {c[0] for c in cells}:
        want = [sum(1 for c in cells if c == (k, i)) for i in range(10)]
        assert got[k] == want


@pytest.mark.parametrize("build", [
    calendar.hour_weekday_profile, locations.top_blocks_per_year, periods.district_rolling_28_day,
    beats.beat_pair_correlation, forecasting.beat_week_lag_features,
])
def test_partitioning_changes_nothing(spark, tiny_dir, build):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(build(spark, tiny_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(build(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=80))
def test_global_position_matches_sorting(spark, ns):
    from blotter.operators.ranking import global_position
    rows = [(f"k{i:03d}", n) for i, n in enumerate(ns)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    got = {r.key: r.pos for r in global_position(df, [F.col("n").desc(), F.col("key").asc()], "pos").collect()}
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda kv: (-kv[1], kv[0])))}
    assert got == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', max_size=12), min_size=1, max_size=20))
def test_csv_split_matches_python_csv_on_random_lines(spark, lines):
    import csv
    import io
    from blotter.functions.csvline import split_csv_line
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_csv_line("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader(io.StringIO(line)), [""])
        assert got[i] == want, (line, got[i], want)


_UPDATES = ["01/01/2020 10:00:00 AM", "02/01/2020 10:00:00 AM", "garbage", None, ""]
_VALUES = ["A", "B", "c", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(_UPDATES), st.sampled_from(_VALUES),
                          st.sampled_from(_VALUES)), min_size=1, max_size=30))
def test_merge_matches_brute_force(spark, rows):
    from blotter.operators.current import current_incidents
    from blotter.sources.tables import EXTRACT_SCHEMA
    base = {f.name: None for f in EXTRACT_SCHEMA.fields}
    records = [{**base, "incident_id": i, "updated_on": u, "block": b, "arrest": a} for i, u, b, a in rows]
    df = spark.createDataFrame(records, EXTRACT_SCHEMA)
    got = {r.incident_id: (r.block, r.arrest, r.updated_on) for r in current_incidents(df).collect()}

    def readable(u):
        return {"01/01/2020 10:00:00 AM": 1, "02/01/2020 10:00:00 AM": 2}.get(u)

    want = {}
    for i in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == i]
        top = max((readable(r[1]) or 0) for r in mine)
        tied = [r for r in mine if (readable(r[1]) or 0) == top]

        def largest(values):
            present = [v for v in values if v is not None]
            return max(present) if present else None

        want[i] = (largest([r[2] for r in tied]), largest([r[3] for r in tied]), largest([r[1] for r in tied]))
    assert got == want
