"""Weekly count forecasting with Spark ML, one model per class.

Features are the one-hot beat (with an extra slot for beats the encoder has
not seen) followed by the five lags; the label is the week's count.

Each job encodes its rows once and checkpoints the encoded table, so every
model fit reads prepared vectors instead of replaying the aggregation. A beat
that has no training rows only ever has zeros in its one-hot column during
training, so trees never split on it and it is scored like an unseen beat;
encoding once is therefore equivalent to encoding per training set.
Independent fits (per class, per forecast origin) are submitted from a small
thread pool: Spark runs their jobs concurrently, which hides the per-job
latency of tree training on a large cluster as well as on one machine.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.features import LAG_COLUMNS, split_flag
from blotter.session import materialize

FLAGS = (0, 1)
CONCURRENT_FITS = 4
KEY = ["flag", "beat", "week_start"]


def encoder() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="beat", outputCol="beat_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["beat_idx"], outputCols=["beat_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["beat_vec", *LAG_COLUMNS], outputCol="features"),
    ])


def encode(lag_rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoder on the rows and return it with the encoded rows
    (key, n, label, features), checkpointed."""
    model = encoder().fit(lag_rows)
    encoded = model.transform(lag_rows.withColumn("label", F.col("n").cast("double")))
    return model, materialize(encoded.select(*KEY, "n", "label", "features"))


def forest(trees: int = 20, depth: int = 5, seed: int = 42) -> RandomForestRegressor:
    return RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)


def parallel(tasks: dict, fn):
    """fn(task) for every task, a few at a time; returns {key: result}."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        futures = {k: pool.submit(fn, t) for k, t in tasks.items()}
        return {k: f.result() for k, f in futures.items()}


def regression_metrics(pred: DataFrame, by: list[str], label: str = "n", prediction: str = "prediction") -> DataFrame:
    """Per group: n, rmse and r2 (NULL when the labels do not vary)."""
    y = F.col(label).cast("double")
    err = F.col(prediction).cast("double") - y
    out = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(y).alias("_var"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") > 0, F.col("_var")))
    return out.select(*by, "n", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def fit_per_flag(encoded: DataFrame, train: Column, trees: int = 20, depth: int = 5,
                 seed: int = 42) -> dict[int, RandomForestRegressionModel]:
    """One forest per class, fitted on that class's training rows."""
    tasks = {flag: encoded.where((F.col("flag") == flag) & train) for flag in FLAGS}
    return parallel(tasks, lambda rows: forest(trees, depth, seed).fit(rows))


def score(encoded: DataFrame, test: Column, models: dict[int, RandomForestRegressionModel]) -> DataFrame:
    """Predictions of every class on its test rows: key, n, prediction."""
    parts = [
        m.transform(encoded.where((F.col("flag") == flag) & test)).select(*KEY, "n", "prediction")
        for flag, m in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_holdout(lag_rows: DataFrame, seed: int = 42, trees: int = 20, depth: int = 5):
    """Fit on a repeatable 75% of each class and predict the rest.

    Returns (encoder model, models per class, held-out predictions)."""
    enc, encoded = encode(lag_rows)
    train = split_flag(KEY, seed)
    models = fit_per_flag(encoded, train, trees, depth, seed)
    return enc, models, score(encoded, ~train, models)


def forecast_chronological(lag_rows: DataFrame, cutoff: dt.date, seed: int = 42):
    """Fit on weeks before the cutoff, score weeks from it on."""
    enc, encoded = encode(lag_rows)
    train = F.col("week_start") < F.lit(cutoff)
    models = fit_per_flag(encoded, train, seed=seed)
    return enc, models, score(encoded, ~train, models)


def _month_starts(year: int) -> list[tuple[dt.date, dt.date]]:
    return [(dt.date(year, m, 1), dt.date(year + (m == 12), m % 12 + 1, 1)) for m in range(1, 13)]


def rolling_backtest(lag_rows: DataFrame, year: int, seed: int = 42) -> DataFrame:
    """For each class and month of ``year``: refit on all weeks before the
    month's first day and score that month's weeks.

    Output: flag, month_start, n, rmse, and baseline_rmse, the rmse of the
    training mean on the same rows."""
    _, encoded = encode(lag_rows)
    months = _month_starts(year)
    week = F.col("week_start")
    # Training means of every (class, origin) in one aggregation.
    means_row = encoded.groupBy("flag").agg(
        *[F.avg(F.when(week < F.lit(o), F.col("label"))).alias(f"m{i}") for i, (o, _) in enumerate(months)]
    ).collect()
    means = {(r["flag"], i): r[f"m{i}"] for r in means_row for i in range(len(months))}
    tasks = {
        (flag, i): encoded.where((F.col("flag") == flag) & (week < F.lit(o)))
        for flag in FLAGS for i, (o, _) in enumerate(months) if means.get((flag, i)) is not None
    }
    models = parallel(tasks, lambda rows: forest(seed=seed).fit(rows))
    parts = []
    for (flag, i), model in models.items():
        origin, end = months[i]
        test = encoded.where((F.col("flag") == flag) & (week >= F.lit(origin)) & (week < F.lit(end)))
        pred = model.transform(test).withColumn("baseline", F.lit(means[(flag, i)]))
        parts.append(pred.groupBy("flag").agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
            F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("label"), 2))).alias("baseline_rmse"),
        ).select("flag", F.lit(origin).alias("month_start"), "n", "rmse", "baseline_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gbt_cross_validated(lag_rows: DataFrame, seed: int = 42, folds: int = 3,
                        depths=(3, 5), iterations=(5, 10)) -> DataFrame:
    """Tune a boosted-tree forecaster per class by k-fold cross-validation on
    the training share, refit with the best settings and score the held-out
    rows. Output: flag, max_depth, max_iter, cv_rmse, n, rmse, r2."""
    _, encoded = encode(lag_rows)
    train = split_flag(KEY, seed)
    gbt = GBTRegressor(labelCol="label", featuresCol="features", seed=seed)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, list(depths)).addGrid(gbt.maxIter, list(iterations)).build()
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")

    def tune(flag: int) -> DataFrame:
        cv = CrossValidator(estimator=gbt, estimatorParamMaps=grid, evaluator=evaluator,
                            numFolds=folds, seed=seed, parallelism=CONCURRENT_FITS)
        model = cv.fit(encoded.where((F.col("flag") == flag) & train))
        best = min(range(len(grid)), key=lambda i: model.avgMetrics[i])
        pred = model.bestModel.transform(encoded.where((F.col("flag") == flag) & ~train))
        return regression_metrics(pred, ["flag"]).select(
            "flag",
            F.lit(grid[best][gbt.maxDepth]).cast("int").alias("max_depth"),
            F.lit(grid[best][gbt.maxIter]).cast("int").alias("max_iter"),
            F.lit(float(model.avgMetrics[best])).alias("cv_rmse"),
            "n", "rmse", "r2",
        )

    results = parallel({flag: flag for flag in FLAGS}, tune)
    return results[0].unionByName(results[1])


def recursive_forecast(lag_rows: DataFrame, steps: int = 4, seed: int = 42) -> DataFrame:
    """Forecast each beat's next ``steps`` weeks per class, feeding each
    prediction back as lag_1. Models are fitted on all rows of the class.

    Output: flag, beat, step, week_start, prediction. The state of each step
    holds one row per (flag, beat); its lineage is cut at every step.
    """
    enc, encoded = encode(lag_rows)
    models = fit_per_flag(encoded, F.lit(True), seed=seed)
    last = lag_rows.groupBy("flag", "beat").agg(
        F.max_by(F.struct("week_start", "n", *LAG_COLUMNS), "week_start").alias("r")
    )
    state = last.select(
        "flag", "beat",
        F.date_add(F.col("r.week_start"), 7).alias("week_start"),
        F.col("r.n").cast("double").alias("lag_1"),
        *[F.col(f"r.lag_{i - 1}").cast("double").alias(f"lag_{i}") for i in range(2, 6)],
    )
    outputs = []
    for step in range(1, steps + 1):
        features = enc.transform(state)
        parts = [
            models[flag].transform(features.where(F.col("flag") == flag)).select(
                "flag", "beat", "week_start", *LAG_COLUMNS, "prediction")
            for flag in FLAGS
        ]
        pred = materialize(parts[0].unionByName(parts[1]))
        outputs.append(pred.select("flag", "beat", F.lit(step).alias("step"), "week_start", "prediction"))
        state = pred.select(
            "flag", "beat", F.date_add("week_start", 7).alias("week_start"),
            F.col("prediction").alias("lag_1"),
            *[F.col(f"lag_{i - 1}").alias(f"lag_{i}") for i in range(2, 6)],
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
