"""Weekly beat counts per class, lag features, category index and vectors.

Lag features come from one dense weekly series per (class, beat): counts are
aggregated to cells, each series is expanded over the whole calendar, and the
lag rows are generated from the array by position. That costs two
aggregations and no join or window, and a series is bounded by the calendar
length however many incidents a beat has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import is_valid_beat, week_start
from blotter.operators import series as S
from blotter.operators.ranking import global_position
from blotter.session import materialize

LAG_COLUMNS = [f"lag_{i}" for i in range(1, 6)]


def weekly_class_counts(timed: DataFrame) -> DataFrame:
    """Rows per (flag, beat, week_start); beat exact text, NULL its own."""
    return timed.groupBy(
        F.col("violent").alias("flag"), "beat", week_start("day").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n"))


def valid_beat_rows(timed: DataFrame) -> DataFrame:
    return timed.where(is_valid_beat("beat"))


def weekly_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, Monday-start week), materialized: the cells are small
    (keys times calendar weeks) and feed both the calendar bounds and the
    series, so the incidents are aggregated once."""
    cells = rows.groupBy(*keys, week_start("day").alias("_w")).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(cells)


def calendar_bounds(cells: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last week of the weekly cells (two scalars)."""
    found = cells.agg(F.min("_w").alias("lo"), F.max("_w").alias("hi")).first()
    if found is None or found["lo"] is None:
        return None
    return found["lo"], found["hi"]


def weekly_series(cells: DataFrame, keys: list[str], first: dt.date, weeks: int) -> DataFrame:
    """Dense weekly count series per key over ``weeks`` weeks from ``first``."""
    indexed = cells.withColumn("_p", S.week_index(F.col("_w"), first.isoformat()))
    return S.series_from_cells(indexed, keys, weeks)


def lag_features(timed: DataFrame, lags: int = 5) -> DataFrame:
    """Per flag, every beat seen in that flag × every calendar week after the
    first ``lags``: n and lag_1..lag_lags, with zeros for empty weeks.

    Output: flag, beat, week_start, n, lag_1..lag_lags.
    """
    rows = valid_beat_rows(timed).withColumn("flag", F.col("violent"))
    cells = weekly_cells(rows, ["flag", "beat"])
    bounds = calendar_bounds(cells)
    schema = "flag int, beat string, week_start date, n bigint, " + ", ".join(f"lag_{i} bigint" for i in range(1, lags + 1))
    if bounds is None:
        return rows.sparkSession.createDataFrame([], schema)
    first, last = bounds
    weeks = (last - first).days // 7 + 1
    if weeks <= lags:
        return rows.sparkSession.createDataFrame([], schema)
    ser = S.spread(weekly_series(cells, ["flag", "beat"], first, weeks))
    s = F.col("series")
    start = F.lit(first)

    def row_at(i):
        fields = [F.date_add(start, i * 7).alias("week_start"), s[i].alias("n")]
        fields += [s[i - j].alias(f"lag_{j}") for j in range(1, lags + 1)]
        return F.struct(*fields)

    gen = F.transform(F.sequence(F.lit(lags), F.lit(weeks - 1)), row_at)
    return ser.select("flag", "beat", F.inline(gen))


def category_index(timed: DataFrame) -> DataFrame:
    """Valid beats numbered by incident count, most frequent first, ties by
    ascending beat: beat, n, idx. Unlisted beats use index = row count.

    The numbering is a distributed global position over one row per beat.
    """
    counts = valid_beat_rows(timed).groupBy("beat").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_position(counts, [F.col("n").desc(), F.col("beat").asc()], "idx")
    return ranked.select("beat", "n", "idx")


def feature_entries(lag_rows: DataFrame, index: DataFrame, lags: int = 5) -> DataFrame:
    """Non-zero entries of each lag row's feature vector: one-hot beat index
    (slot K for beats missing from the index) then the lags as doubles.

    Output: flag, beat, week_start, slot, value, size with size = K + 1 + lags.
    The index holds one row per beat; it is broadcast when a count proves it
    small.
    """
    k = index.count()
    lookup = index.select("beat", "idx")
    joined = lag_rows.join(lookup, on="beat", how="left")
    entries = F.array(
        F.struct(F.coalesce("idx", F.lit(k)).cast("int").alias("slot"), F.lit(1.0).alias("value")),
        *[F.struct(F.lit(k + j).cast("int").alias("slot"), F.col(f"lag_{j}").cast("double").alias("value"))
          for j in range(1, lags + 1)],
    )
    nonzero = F.filter(entries, lambda e: e["value"] != 0.0)
    out = joined.select("flag", "beat", "week_start", F.inline(nonzero))
    return out.withColumn("size", F.lit(k + 1 + lags).cast("int"))


def split_flag(keys: list[str], seed: int = 42, train_share: float = 0.75) -> F.Column:
    """True for training rows. Depends only on the key values and the seed, so
    reruns, reordering and repartitioning give the same split."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    return h < F.lit(int(round(train_share * 10_000)))


def train_test_split(lag_rows: DataFrame, seed: int = 42, train_share: float = 0.75) -> DataFrame:
    """Lag rows with ``is_train``, keyed on (flag, beat, week_start)."""
    return lag_rows.select(
        "flag", "beat", "week_start", "n",
        split_flag(["flag", "beat", "week_start"], seed, train_share).alias("is_train"),
    )
