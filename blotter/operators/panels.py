"""Zero-filled panels over a fixed calendar, and changes between periods.

All panels are built from per-key count series (see ``series``), so the
shuffles move aggregated cells, and window functions only run over dense
panels whose partitions are bounded by the calendar length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators import series as S


def year_panel(df: DataFrame, key: str, first: int, last: int, keys_df: DataFrame | None = None) -> DataFrame:
    """Counts for every key × year in [first, last], 0 where none.

    Keys are those of ``df`` (rows with any year in range) unless ``keys_df``
    names them.
    """
    length = last - first + 1
    ser = S.dense_series(df, [key], S.year_index(F.col("yr"), first), length)
    if keys_df is not None:
        ser = S.densify_keys(keys_df, ser, [key], length)
    return S.explode_series(ser, [key], lambda i: (i + first).cast("int"), "year", "n")


def series_vectors(df: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """One ordered vector of yearly counts per key, with its total."""
    ser = S.dense_series(df, [key], S.year_index(F.col("yr"), first), last - first + 1)
    total = F.aggregate("series", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return ser.select(key, F.col("series").alias("counts"), total.alias("total"))


def month_panel(df: DataFrame, key: str, keys_df: DataFrame, first: int, last: int) -> DataFrame:
    """Counts for every key of ``keys_df`` × month of years [first, last]."""
    length = (last - first + 1) * 12
    ser = S.dense_series(df, [key], S.month_index(F.col("ts"), first), length)
    ser = S.densify_keys(keys_df, ser, [key], length)
    start = F.lit(dt.date(first, 1, 1))
    return S.explode_series(ser, [key], lambda i: F.add_months(start, i), "month_start", "n")


def day_panel(df: DataFrame, key: str, keys_df: DataFrame, first: str, last: str) -> DataFrame:
    """Counts for every key of ``keys_df`` × date in [first, last]."""
    length = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    ser = S.dense_series(df, [key], S.day_index(F.col("day"), first), length)
    ser = S.densify_keys(keys_df, ser, [key], length)
    start = F.lit(dt.date.fromisoformat(first))
    return S.explode_series(ser, [key], lambda i: F.date_add(start, i), "day", "n")


def trailing_sum(panel: DataFrame, key: str, order: str, value: str, width: int, name: str) -> DataFrame:
    """Sum of ``value`` over the ``width`` rows ending at each row of a dense
    panel. Each window partition holds one key's calendar."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(width - 1), 0)
    return panel.withColumn(name, F.sum(value).over(w))


def rank_within(panel: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Row number within each group; partitions hold one period's keys."""
    return panel.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))


def attach_district(timed: DataFrame, beats: DataFrame) -> DataFrame:
    """Each incident's district from the beat table, matched on exact beat
    text; incidents whose beat is not listed are dropped."""
    lookup = beats.select(F.col("beat").alias("_beat"), F.col("district").alias("_district"))
    joined = timed.join(lookup, timed["beat"] == F.col("_beat"), "inner")
    return joined.drop("_beat").withColumn("district", F.col("_district")).drop("_district")
