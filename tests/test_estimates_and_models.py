"""Queries whose answers are estimates, samples or fitted models, checked
against exact brute-force answers and held-out baselines."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import duck
from blotter.plans import beats, forecasting, quality
from blotter.plans.common import timed


def test_distinct_block_estimates_within_tolerance(spark, small_dir):
    got = {(r.beat, r.year): r.blocks for r in beats.approx_distinct_blocks_by_beat_year(spark, small_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(small_dir).execute(beats.EXACT_DISTINCT_BLOCKS_BY_BEAT_YEAR_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (1 if v < 20 else 0.05 * v), k


def test_weekly_quantiles_against_sorted_counts(spark, tiny_dir):
    t = timed(spark, tiny_dir).where(F.col("beat").rlike("^[0-9]+$"))
    weeks_of = t.select("beat", F.date_sub("day", F.weekday("day")).alias("w"))
    lo, hi = weeks_of.agg(F.min("w"), F.max("w")).first()
    total_weeks = (hi - lo).days // 7 + 1
    counts = Counter((r.beat, r.w) for r in weeks_of.collect())
    per_beat: dict[str, list[int]] = {}
    for (beat, _), n in counts.items():
        per_beat.setdefault(beat, []).append(n)
    got = {r.beat: r for r in beats.approx_weekly_count_quantiles(spark, tiny_dir).collect()}
    assert set(got) == set(per_beat)
    for beat, nonzero in per_beat.items():
        series = sorted(nonzero + [0] * (total_weeks - len(nonzero)))
        for q, value in ((0.5, got[beat].p50), (0.9, got[beat].p90)):
            exact = next(c for c in series if sum(1 for x in series if x <= c) >= q * total_weeks)
            assert value == exact
        assert got[beat].weeks == total_weeks


def test_stratified_sample_counts(spark, small_dir):
    sample = quality.stratified_year_sample(spark, small_dir)
    ids = [r.incident_id for r in sample.select("incident_id").collect()]
    assert len(ids) == len(set(ids))
    per_year = dict(timed(spark, small_dir).groupBy("yr").count().collect())
    kept = dict(sample.groupBy("year").count().collect())
    for year, m in per_year.items():
        expected = 0.01 * m
        assert abs(kept.get(year, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_split_share_per_class(spark, tiny_dir):
    split = forecasting.beat_week_train_test_split(spark, tiny_dir)
    for r in split.groupBy("flag").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_train").cast("double")).alias("s")).collect():
        if r.n >= 2000:
            assert abs(r.s - 0.75) <= 0.02


def test_forest_beats_training_mean(spark, tiny_dir):
    pred = forecasting.forecast_predictions(spark, tiny_dir)
    rows = forecasting.lag_rows(spark, tiny_dir)
    split = forecasting.FT.split_flag(["flag", "beat", "week_start"])
    train = rows.where(split).groupBy("flag").agg(F.avg("n").alias("m"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    scored = pred.join(train, "flag")
    stats = scored.groupBy("flag").agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("n"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("m") - F.col("n"), 2))).alias("base"),
        F.min(F.col("prediction") - F.col("lo")).alias("below"),
        F.max(F.col("prediction") - F.col("hi")).alias("above"),
    ).collect()
    assert len(stats) == 2
    for r in stats:
        assert r.rmse <= 1.05 * r.base
        assert r.below >= -1e-9 and r.above <= 1e-9


def test_chronological_forest_beats_training_mean(spark, tiny_dir):
    metrics = {r.flag: r for r in forecasting.forecast_chronological_split(spark, tiny_dir).collect()}
    rows = forecasting.lag_rows(spark, tiny_dir)
    before = F.col("week_start") < F.lit("2019-01-01").cast("date")
    means = dict(rows.where(before).groupBy("flag").agg(F.avg("n")).collect())
    base = {r.flag: r.b for r in rows.where(~before).groupBy("flag").agg(
        F.sqrt(F.avg(F.pow(F.col("n") - F.when(F.col("flag") == 0, means[0]).otherwise(means[1]), 2))).alias("b")
    ).collect()}
    for flag, m in metrics.items():
        assert m.rmse <= 1.05 * base[flag]
        assert m.r2 is None or m.r2 <= 1


@pytest.mark.parametrize("flag", [0, 1])
def test_naive_metrics_laws(spark, tiny_dir, flag):
    r = next(r for r in forecasting.naive_forecast_metrics(spark, tiny_dir).collect() if r.flag == flag)
    assert r.rmse >= 0 and (r.r2 is None or r.r2 <= 1)


def test_gbt_tuning_beats_training_mean(spark, tiny_dir):
    from blotter.operators.forecast import gbt_cross_validated
    rows = forecasting.stable_lag_rows(spark, tiny_dir)
    got = {r.flag: r for r in gbt_cross_validated(rows, folds=2, depths=(2, 3), iterations=(5,)).collect()}
    split = forecasting.FT.split_flag(["flag", "beat", "week_start"])
    means = dict(rows.where(split).groupBy("flag").agg(F.avg("n")).collect())
    for flag, r in got.items():
        base = rows.where(~split & (F.col("flag") == flag)).agg(
            F.sqrt(F.avg(F.pow(F.col("n") - F.lit(means[flag]), 2)))).first()[0]
        assert r.max_depth in (2, 3) and r.max_iter == 5
        assert r.rmse <= 1.05 * base


def test_recursive_forecast_shape(spark, tiny_dir):
    out = forecasting.forecast_recursive_four_weeks(spark, tiny_dir)
    rows = forecasting.lag_rows(spark, tiny_dir)
    series = rows.select("flag", "beat").distinct().count()
    assert out.count() == 4 * series
    per = out.groupBy("flag", "beat").agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"),
                                          F.count_distinct("step").alias("steps"))
    assert per.where((F.datediff("b", "a") != 21) | (F.col("steps") != 4)).count() == 0
    last = rows.agg(F.max("week_start")).first()[0]
    assert out.where(F.col("step") == 1).agg(F.min("week_start")).first()[0] > last
