"""Weekly beat forecasting: class counts, lag features, beat index and
feature vectors, the repeatable split, and random-forest forecasts with
their error metrics.

The lag feature table is the input of every model; it is checkpointed to the
shared folder once per job, so model fitting (many passes) never replays the
scan and aggregation, and a lost executor recomputes only from the
checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import features as FT
from blotter.operators import forecast as FC
from blotter.plans.common import current, timed, with_current
from blotter.session import materialize, scratch_path, shared_dir
from blotter.sources.reports import write_metrics


def weekly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly incident counts per beat (exact text), violent and other."""
    return FT.weekly_class_counts(timed(spark, folder))


WEEKLY_CLASS_COUNTS_SQL = with_current(
    "SELECT violent AS flag, beat, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS n FROM t GROUP BY ALL"
)


def lag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lag features of the incidents in ``folder`` (helper of the jobs)."""
    return FT.lag_features(timed(spark, folder))


def stable_lag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lag features checkpointed to the shared folder for repeated passes."""
    shared_dir(spark)
    return materialize(lag_rows(spark, folder))


def beat_week_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid beat's weekly count per class with its five previous
    weekly counts over a zero-filled calendar."""
    return lag_rows(spark, folder)


LAG_CTES_SQL = """
v AS (SELECT violent AS flag, beat, CAST(date_trunc('week', day) AS DATE) AS ws
      FROM t WHERE regexp_full_match(beat, '[0-9]+')),
bounds AS (SELECT min(ws) AS lo, max(ws) AS hi FROM v),
cal AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS ws FROM bounds),
g AS (SELECT fb.flag, fb.beat, cal.ws, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT flag, beat FROM v) fb CROSS JOIN cal
      LEFT JOIN (SELECT flag, beat, ws, count(*) AS n FROM v GROUP BY ALL) c
        ON c.flag = fb.flag AND c.beat = fb.beat AND c.ws = cal.ws),
lagged AS (
  SELECT flag, beat, ws AS week_start, n,
    lag(n, 1) OVER w AS lag_1, lag(n, 2) OVER w AS lag_2, lag(n, 3) OVER w AS lag_3,
    lag(n, 4) OVER w AS lag_4, lag(n, 5) OVER w AS lag_5
  FROM g WINDOW w AS (PARTITION BY flag, beat ORDER BY ws)),
lags AS (SELECT * FROM lagged WHERE week_start >= (SELECT lo FROM bounds) + INTERVAL 35 DAY)"""

BEAT_WEEK_LAG_FEATURES_SQL = with_current("SELECT * FROM lags", LAG_CTES_SQL)


def beat_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Valid beats numbered by incident count, most frequent first."""
    return FT.category_index(current(spark, folder))


_INDEX_CTE_SQL = """
idx AS (SELECT beat, n, CAST(row_number() OVER (ORDER BY n DESC, beat) - 1 AS INTEGER) AS idx
        FROM (SELECT beat, count(*) AS n FROM cur WHERE regexp_full_match(beat, '[0-9]+') GROUP BY beat))"""

BEAT_CATEGORY_INDEX_SQL = with_current("SELECT beat, n, idx FROM idx", _INDEX_CTE_SQL)


def beat_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of each lag row's vector: one-hot beat, then lags.

    The lag rows (incidents with a time) and the beat index (all incidents)
    both come from one narrow, materialized projection of the current
    incidents, so the export is merged once."""
    cur = materialize(current(spark, folder).select("beat", "ts", "day", "violent"))
    lags = FT.lag_features(cur.where(F.col("ts").isNotNull()))
    return FT.feature_entries(lags, FT.category_index(cur))


BEAT_FEATURE_VECTORS_SQL = with_current(
    """SELECT flag, beat, week_start, CAST(slot AS INTEGER) AS slot, value, CAST(k + 6 AS INTEGER) AS size FROM (
  SELECT l.flag, l.beat, l.week_start, coalesce(i.idx, k.k) AS slot, 1.0 AS value, k.k
  FROM lags l LEFT JOIN idx i ON i.beat = l.beat, kk k
  UNION ALL SELECT flag, beat, week_start, k + 1, CAST(lag_1 AS DOUBLE), k FROM lags, kk WHERE lag_1 <> 0
  UNION ALL SELECT flag, beat, week_start, k + 2, CAST(lag_2 AS DOUBLE), k FROM lags, kk WHERE lag_2 <> 0
  UNION ALL SELECT flag, beat, week_start, k + 3, CAST(lag_3 AS DOUBLE), k FROM lags, kk WHERE lag_3 <> 0
  UNION ALL SELECT flag, beat, week_start, k + 4, CAST(lag_4 AS DOUBLE), k FROM lags, kk WHERE lag_4 <> 0
  UNION ALL SELECT flag, beat, week_start, k + 5, CAST(lag_5 AS DOUBLE), k FROM lags, kk WHERE lag_5 <> 0)""",
    LAG_CTES_SQL + "," + _INDEX_CTE_SQL + ",\nkk AS (SELECT count(*) AS k FROM idx)",
)


def beat_week_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each lag row marked training or held out, about 75/25, by a hash of
    its key and a seed."""
    return FT.train_test_split(lag_rows(spark, folder))


def naive_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting each week's count by the previous week's, per class."""
    return FC.regression_metrics(lag_rows(spark, folder), ["flag"], "n", "lag_1")


NAIVE_FORECAST_METRICS_SQL = with_current(
    """SELECT flag, count(*) AS n, sqrt(avg((lag_1 - n) * (lag_1 - n))) AS rmse,
  1 - sum((lag_1 - n) * (lag_1 - n)) / nullif(sum((n - m) * (n - m)), 0) AS r2
FROM (SELECT *, avg(n) OVER (PARTITION BY flag) AS m FROM lags) GROUP BY flag""",
    LAG_CTES_SQL,
)


def _keep_models(spark: SparkSession, name: str, enc, models: dict) -> str:
    """Save the feature encoder and one fitted forest per class under the
    shared folder."""
    root = scratch_path(spark, name)
    enc.write().overwrite().save(f"{root}/encoder")
    for flag, model in models.items():
        model.write().overwrite().save(f"{root}/flag={flag}")
    return root


def weekly_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: a random forest (20 trees, depth 5) on one-hot beat and
    five lags, fitted on a repeatable 75% and scored on the rest; held-out
    n, rmse and r2, also written as labelled metrics per class."""
    rows = stable_lag_rows(spark, folder)
    enc, models, pred = FC.forecast_holdout(rows)
    _keep_models(spark, "weekly_count_forecast_models", enc, models)
    metrics = materialize(FC.regression_metrics(pred, ["flag"]))
    write_metrics(metrics, scratch_path(spark, "weekly_count_forecast_metrics"), ["flag"])
    return metrics


def forecast_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the per-class forests."""
    rows = stable_lag_rows(spark, folder)
    enc, models, pred = FC.forecast_holdout(rows)
    _keep_models(spark, "forecast_predictions_models", enc, models)
    return pred


def forecast_chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: forest fitted on weeks before 2019, scored on 2019 onward."""
    rows = stable_lag_rows(spark, folder)
    enc, models, pred = FC.forecast_chronological(rows, dt.date(2019, 1, 1))
    _keep_models(spark, "forecast_chronological_models", enc, models)
    metrics = materialize(FC.regression_metrics(pred, ["flag"]))
    write_metrics(metrics, scratch_path(spark, "forecast_chronological_metrics"), ["flag"])
    return metrics


def forecast_rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and month of 2020: refit on all earlier weeks, score the
    month's weeks."""
    rows = stable_lag_rows(spark, folder)
    return FC.rolling_backtest(rows, 2020).select("flag", "month_start", "n", "rmse")


def forecast_gbt_cross_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree forecaster per class tuned by 3-fold cross-validation
    over depth and iterations; chosen settings and held-out error."""
    return FC.gbt_cross_validated(stable_lag_rows(spark, folder))


def forecast_recursive_four_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Each beat's next four weekly counts per class, each prediction fed
    back as the newest lag."""
    return FC.recursive_forecast(stable_lag_rows(spark, folder), 4)

