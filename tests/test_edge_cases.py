"""Hand-sized inputs with known answers, and properties checked against
brute-force versions computed in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.csvline import split_csv_line
from blotter.functions.stats import student_t_two_sided_p
from blotter.functions.values import is_true, iso_weekday, parse_wall_clock, read_flag, week_start
from blotter.operators import comparison as CP
from blotter.operators import correlation as CR
from blotter.operators import ranking as R
from blotter.operators import series as S
from blotter.operators.current import current_incidents, latest_merge
from blotter.operators.features import category_index, lag_features, train_test_split
from blotter.operators.forecast import regression_metrics
from blotter.operators.sampling import bernoulli_sample
from blotter.sources.reports import read_csv_report, write_csv_report
from blotter.sources.tables import EXTRACT_SCHEMA, Tables


def test_wall_clock_parsing(spark):
    texts = ["01/01/2017 12:05:00 AM", "01/01/2017 12:05:00 PM", "12/31/2018 07:44:59 PM",
             "02/30/2019 01:00:00 AM", "00/00/0000 00:00:00 AM", "2012-04-26 19:44:00", "", None,
             "03/10/2019 02:30:00 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wall_clock("t")).collect()]
    assert got == [
        dt.datetime(2017, 1, 1, 0, 5), dt.datetime(2017, 1, 1, 12, 5), dt.datetime(2018, 12, 31, 19, 44, 59),
        None, None, None, None, None,
        # A daylight-saving gap on the local clock is kept as written.
        dt.datetime(2019, 3, 10, 2, 30),
    ]


def test_flags(spark):
    texts = ["true", " TRUE ", "t", "Y", "yes", "1", "false", "F", "no", "n", "0", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_true("t"), read_flag("t")).collect()
    assert [r[0] for r in rows] == [True] * 6 + [False] * 8
    assert [r[1] for r in rows] == [True] * 6 + [False] * 5 + [None] * 3


def test_calendar_parts(spark):
    days = [dt.date(2016, 1, 1), dt.date(2017, 1, 1), dt.date(2018, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(week_start("d"), iso_weekday("d")).collect()
    assert [r[0] for r in rows] == [dt.date(2015, 12, 28), dt.date(2016, 12, 26), dt.date(2018, 12, 31)]
    assert [r[1] for r in rows] == [5, 7, 1]


@pytest.mark.parametrize("line", [
    "a,,b", ",a", 'x,"y, z",w', '"x,""y""",z', '"unclosed, text', 'ab"c,d', "a,", '""', '"ab"cd,e',
    "é,\"ü, x\"", "  spaced  , kept ",
])
def test_csv_split_matches_python_csv(spark, line):
    got = spark.createDataFrame([(line,)], "l string").select(split_csv_line("l")).first()[0]
    assert got == next(csv.reader(io.StringIO(line)))


def test_top_k_ties_and_nulls(spark):
    rows = [("a",)] * 2 + [("b",)] * 3 + [("c",)] * 2 + [(None,)] * 3
    df = spark.createDataFrame(rows, "key string")
    got = [tuple(r) for r in R.top_k(df, "key", 3).collect()]
    assert got == [(1, "b", 3), (2, None, 3), (3, "a", 2)]


def test_dense_series_zero_fill(spark):
    rows = [("A", 0)] * 1 + [("B", 1)] * 2 + [("C", 0)] * 3 + [("C", 2)] * 1 + [("C", 7)] * 1
    df = spark.createDataFrame(rows, "k string, p int")
    got = {r.k: r.series for r in S.dense_series(df, ["k"], F.col("p"), 3).collect()}
    assert got == {"A": [1, 0, 0], "B": [0, 2, 0], "C": [3, 0, 1]}


def _pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_all_pairs_against_brute_force(spark, buckets):
    series = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [3, 0, 1], "D": [2, 2, 2], "E": [0, 5, 1], "F": [9, 1, 4]}
    df = spark.createDataFrame([(k, v) for k, v in series.items()], "beat string, series array<bigint>")
    got = {(r.key_a, r.key_b): r.r for r in CR.all_pair_correlations(df, "beat", buckets).collect()}
    want = {(a, b): _pearson(series[a], series[b]) for a, b in itertools.combinations(sorted(series), 2)}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None) == (v is None)
        if v is not None:
            assert got[k] == pytest.approx(v, abs=1e-12)
    assert got[("A", "B")] == pytest.approx(1.0)
    assert got[("A", "C")] == pytest.approx(-0.654654, abs=1e-6)


def test_top_pairs_rank_and_drop_constant(spark):
    series = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [3, 0, 1], "D": [2, 2, 2]}
    df = spark.createDataFrame([(k, v) for k, v in series.items()], "beat string, series array<bigint>")
    got = [tuple(r) for r in CR.top_correlated_pairs(df, "beat", 10).collect()]
    assert [g[:3] for g in got] == [(1, "A", "B"), (2, "A", "C"), (3, "B", "C")]


def _ttest(a, b):
    df = len(a) + len(b) - 2
    ma, mb = np.mean(a), np.mean(b)
    ss = sum((x - ma) ** 2 for x in a) + sum((x - mb) ** 2 for x in b)
    t = (ma - mb) / math.sqrt(ss / df * (1 / len(a) + 1 / len(b)))
    return ma - mb, t, df


@pytest.mark.parametrize("a,b,p", [([2, 4, 6], [1, 2, 3], 0.196261), ([2, 4, 6], [1, 3], None)])
def test_two_sample_ttest(spark, a, b, p):
    rows = [(True, float(x)) for x in a] + [(False, float(x)) for x in b]
    df = spark.createDataFrame(rows, "first boolean, v double")
    r = CP.two_sample_ttest(df, "v", F.col("first")).first()
    diff, t, dof = _ttest(a, b)
    assert (r.n1, r.n2, r.df) == (len(a), len(b), dof)
    assert r.mean_diff == pytest.approx(diff) and r.t == pytest.approx(t)
    if p is not None:
        assert r.p == pytest.approx(p, abs=1e-6)
    swapped = CP.two_sample_ttest(df, "v", ~F.col("first")).first()
    assert swapped.t == pytest.approx(-r.t) and swapped.p == pytest.approx(r.p)


def test_degenerate_ttest(spark):
    empty = spark.createDataFrame([(True, 1.0), (True, 2.0)], "first boolean, v double")
    r = CP.two_sample_ttest(empty, "v", F.col("first")).first()
    assert r.n2 == 0 and r.t is None and r.p is None
    flat = spark.createDataFrame([(True, 1.0), (True, 1.0), (False, 1.0), (False, 1.0)], "first boolean, v double")
    r = CP.two_sample_ttest(flat, "v", F.col("first")).first()
    assert r.t is None and r.p is None and r.mean_diff == 0.0


def test_p_values(spark):
    cases = [(0.0, 5.0, 1.0), (1.0, 1.0, 0.5), (2.0, 2.0, 0.183503)]
    df = spark.createDataFrame(cases, "t double, df double, want double")
    for r in df.select("want", student_t_two_sided_p(F.col("t"), F.col("df")).alias("p")).collect():
        assert r.p == pytest.approx(r.want, abs=1e-6)
    far = spark.createDataFrame([(6.825973981067508, 8542.0)], "t double, df double")
    p = far.select(student_t_two_sided_p(F.col("t"), F.col("df"))).first()[0]
    assert abs(p - 9.328938965503266e-12) / 9.328938965503266e-12 < 1e-9


def test_period_rate_denominator(spark):
    # One period with rows in two years; one cell has three rows in one year.
    rows = [(dt.date(2010, 3, 1), 2010, 3, "7")] * 3 + [(dt.date(2009, 4, 1), 2009, 4, "7")]
    df = spark.createDataFrame(rows, "day date, yr int, month int, ward string")
    got = {(r.ward, r.month): r.rate for r in CP.period_rates(df, "ward", dt.date(2011, 5, 16)).collect()}
    assert got[("7", 3)] == 1.5


def _weekly_rows(spark, counts, beat="0111", flag=0, start=dt.date(2020, 1, 6)):
    rows = []
    for i, c in enumerate(counts):
        for _ in range(c or 0):
            rows.append((beat, start + dt.timedelta(days=7 * i + 2), flag))
    return rows


def test_lag_features_do_not_cross_beats(spark):
    rows = _weekly_rows(spark, [1, 2, None, 4, 5, 6, 7]) + _weekly_rows(spark, [9, 0, 0, 0, 0, 0, 3], beat="0222")
    df = spark.createDataFrame(rows, "beat string, day date, violent int")
    got = {(r.beat, r.week_start): [r.n, r.lag_1, r.lag_2, r.lag_3, r.lag_4, r.lag_5]
           for r in lag_features(df).collect()}
    assert got[("0111", dt.date(2020, 2, 10))] == [6, 5, 4, 0, 2, 1]
    assert got[("0111", dt.date(2020, 2, 17))] == [7, 6, 5, 4, 0, 2]
    assert got[("0222", dt.date(2020, 2, 17))] == [3, 0, 0, 0, 0, 0]
    assert len(got) == 4


def test_category_index_order(spark):
    rows = [("0002",)] * 3 + [("0001",)] * 3 + [("0003",)] + [("12A",)] * 9 + [(None,)] * 9
    df = spark.createDataFrame(rows, "beat string")
    got = [tuple(r) for r in category_index(df).orderBy("idx").collect()]
    assert got == [("0001", 3, 0), ("0002", 3, 1), ("0003", 1, 2)]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0, 1, 1.0), (0, 2, 2.0), (0, 3, 5.0), (1, 4, 4.0), (1, 4, 5.0)],
                               "flag int, n bigint, prediction double")
    got = {r.flag: r for r in regression_metrics(df, ["flag"]).collect()}
    assert got[0].rmse == pytest.approx(1.154701, abs=1e-6) and got[0].r2 == pytest.approx(-1.0)
    assert got[1].r2 is None


def test_split_is_repeatable_disjoint_and_complete(spark):
    rows = [(f, f"{b:04d}", dt.date(2020, 1, 6) + dt.timedelta(days=7 * w), 1)
            for f in (0, 1) for b in range(40) for w in range(60)]
    df = spark.createDataFrame(rows, "flag int, beat string, week_start date, n bigint")
    a = {tuple(r[:3]): r.is_train for r in train_test_split(df).collect()}
    b = {tuple(r[:3]): r.is_train for r in train_test_split(df.repartition(7).orderBy("beat")).collect()}
    assert a == b and len(a) == len(rows)
    share = sum(a.values()) / len(a)
    assert abs(share - 0.75) < 0.02


def test_sample_is_repeatable(spark):
    df = spark.range(200_000).withColumnRenamed("id", "incident_id")
    one = {r[0] for r in bernoulli_sample(df, "incident_id", 0.01, 3).collect()}
    two = {r[0] for r in bernoulli_sample(df.repartition(5), "incident_id", 0.01, 3).collect()}
    assert one == two
    assert abs(len(one) - 2000) < 4 * math.sqrt(2000) + 1


def _extract_rows(spark, rows):
    base = {f.name: None for f in EXTRACT_SCHEMA.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], EXTRACT_SCHEMA)


def test_current_incident_merge(spark):
    # Made-up records: two versions of incident 1 with a tie at the latest
    # update time, and an incident whose update times cannot be read.
    rows = [
        {"incident_id": 1, "block": "A", "arrest": "false", "updated_on": "01/01/2020 10:00:00 AM"},
        {"incident_id": 1, "block": "B", "arrest": None, "updated_on": "02/01/2020 10:00:00 AM"},
        {"incident_id": 1, "block": None, "arrest": "true", "updated_on": "02/01/2020 10:00:00 AM"},
        {"incident_id": 1, "block": "Z", "arrest": "true", "updated_on": "garbage"},
        {"incident_id": 2, "block": "Q", "updated_on": None},
        {"incident_id": 2, "block": "R", "updated_on": ""},
    ]
    got = {r.incident_id: r for r in current_incidents(_extract_rows(spark, rows)).collect()}
    assert (got[1].block, got[1].arrest) == ("B", "true")
    assert got[1].updated_ts == dt.datetime(2020, 2, 1, 10)
    assert got[2].block == "R" and got[2].updated_ts is None


def test_latest_merge_with_hot_key(spark):
    # One key holds most rows; partial aggregation folds it before the shuffle.
    rows = [(7, i % 50, f"v{i:05d}") for i in range(20_000)] + [(8, 1, "x")]
    df = spark.createDataFrame(rows, "k long, o int, v string").repartition(16)
    got = {r.k: r.v for r in latest_merge(df, "k", "o").collect()}
    assert got == {7: "v19999", 8: "x"}


def test_csv_report_round_trip(spark, tmp_path):
    # Made-up block texts chosen to be awkward for CSV.
    rows = [(1, "001XX N STATE ST", 5), (2, 'A, "quoted" ST', 4), (3, "  spaced ", 3), (4, "ÄÖÜ straße", 2),
            (5, None, 2), (6, "", 1)]
    df = spark.createDataFrame(rows, "rank int, block string, n bigint")
    path = str(tmp_path / "report")
    write_csv_report(df, path, ["rank"])
    back = read_csv_report(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with open(next(p for p in (tmp_path / "report").iterdir() if p.suffix == ".csv"), encoding="utf-8") as f:
        assert f.readline().strip() == "rank,block,n"


def test_export_csv_round_trip(spark, tiny_dir, tmp_path):
    from blotter.sources.tables import EXPORT_CSV_HEADER, read_export_csv
    from blotter.sources.reports import CSV_OPTIONS
    extract = Tables(spark, tiny_dir).extract()
    renamed = extract.toDF(*EXPORT_CSV_HEADER)
    path = str(tmp_path / "export_csv")
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    back = read_export_csv(spark, path)
    assert back.schema == extract.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, extract.collect()), key=repr)


def test_export_csv_without_line_breaks_is_read_in_splits(spark, tiny_dir, tmp_path):
    from blotter.sources.reports import CSV_OPTIONS
    from blotter.sources.tables import EXPORT_CSV_HEADER, read_export
    one_line = Tables(spark, tiny_dir).extract().where("concat_ws('', *) not rlike '[\\r\\n]'")
    path = str(tmp_path / "export_csv")
    one_line.toDF(*EXPORT_CSV_HEADER).coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        whole, split = (read_export(spark, path, kind) for kind in ("csv", "csv-lines"))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, one_line.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_wall_clock_is_zone_free(spark):
    from blotter.functions.values import hour_start, wall_clock_literal
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A session zone with a daylight-saving gap at 02:00-03:00 on 2021-03-14.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("03/14/2021 02:30:00 AM",), ("12/31/2016 11:59:59 PM",)], "t string")
        rows = df.select(parse_wall_clock("t").alias("ts")).select(
            "ts", hour_start("ts").alias("h"), (F.col("ts") >= wall_clock_literal("2017-01-01 00:00:00")).alias("ge")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.ts, r.h, r.ge) for r in rows] == [
        (dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 2, 0), True),
        (dt.datetime(2016, 12, 31, 23, 59, 59), dt.datetime(2016, 12, 31, 23, 0), False),
    ]


def test_all_key_series_keeps_out_of_range_and_null_keys(spark):
    rows = [("A", 0), ("A", 2), (None, 1), (None, 1), ("Z", 9)]
    df = spark.createDataFrame(rows, "k string, p int")
    got = {r.k: r.series for r in S.all_key_series(df, ["k"], F.col("p"), 3).collect()}
    assert got == {"A": [1, 0, 1], None: [0, 2, 0], "Z": [0, 0, 0]}
