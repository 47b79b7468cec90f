"""Calendar profiles: average counts per month, weekday or hour.

Each profile counts rows per calendar cell (a year-month, a date, a
date-hour), then averages those counts per profile slot. Cells without rows
are absent, so averages run over the cells that have rows. Both steps are
hash aggregations with partial aggregation before each shuffle; the second one
only sees cells, whose number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import is_true, iso_weekday


def count_profile(df: DataFrame, cell: list[Column], slot: list[Column], count_name: str) -> DataFrame:
    """Rows per cell, then per slot: ``avg_count`` and the number of cells.

    ``slot`` columns must be functions of the ``cell`` columns; they are
    computed once per cell, after the first aggregation.
    """
    cells = df.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    return cells.groupBy(*slot).agg(
        F.avg("_n").alias("avg_count"),
        F.count(F.lit(1)).alias(count_name),
    )


def seasonal_average(timed: DataFrame) -> DataFrame:
    """Per calendar month: rows over the distinct years having rows in it.

    Expects ``yr`` and ``month`` columns. Output: month, avg_count, years,
    ordered by month.
    """
    out = count_profile(timed, [F.col("yr"), F.col("month")], [F.col("month")], "years")
    return out.select("month", "avg_count", "years").orderBy("month")


def arrests(timed: DataFrame) -> DataFrame:
    """Rows whose arrest text reads as yes."""
    return timed.where(is_true("arrest"))


def month_profile(timed: DataFrame) -> DataFrame:
    return seasonal_average(timed)


def weekday_profile(timed: DataFrame) -> DataFrame:
    """Per weekday (Monday = 1): mean daily count over dates with rows."""
    cells = timed.groupBy("day").agg(F.count(F.lit(1)).alias("_n"))
    out = cells.groupBy(iso_weekday("day").alias("weekday")).agg(
        F.avg("_n").alias("avg_count"), F.count(F.lit(1)).alias("days")
    )
    return out.orderBy("weekday")


def hour_profile(timed: DataFrame) -> DataFrame:
    """Per hour 0-23: mean count per (date, hour) cell with rows."""
    out = count_profile(timed, [F.col("day"), F.hour("ts").alias("hour")], [F.col("hour")], "cells")
    return out.orderBy("hour")


def hour_weekday_profile(timed: DataFrame) -> DataFrame:
    """Per (weekday, hour): mean count per (date, hour) cell with rows."""
    cells = timed.groupBy("day", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    out = cells.groupBy(iso_weekday("day").alias("weekday"), "hour").agg(
        F.avg("_n").alias("avg_count"), F.count(F.lit(1)).alias("cells")
    )
    return out.orderBy("weekday", "hour")


def seasonal_average_by(timed: DataFrame, key: str) -> DataFrame:
    """Seasonal average per key value (NULL a value of its own)."""
    out = count_profile(
        timed, [F.col(key), F.col("yr"), F.col("month")], [F.col(key), F.col("month")], "years"
    )
    return out.select(key, "month", "avg_count", "years")


def share_by(timed: DataFrame, key: str, flag: Column, count_name: str, share_name: str) -> DataFrame:
    """Per (key, year): incidents, those with the flag, and their share."""
    out = timed.groupBy(F.col(key), F.col("yr").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(flag, 1)).alias(count_name),
    )
    return out.withColumn(share_name, F.col(count_name) / F.col("incidents"))


def monthly_counts(timed: DataFrame) -> DataFrame:
    """Per (year, month): incidents, arrests and violent incidents."""
    return timed.groupBy(F.col("yr").alias("year"), "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_true("arrest"), 1)).alias("arrests"),
        F.count(F.when(F.col("violent") == 1, 1)).alias("violent"),
    )
