"""Zero-filled count series.

Counts are first aggregated to (key, period) cells with partial aggregation,
then each key's cells are gathered into one map and expanded over the full
period range. A key's map is bounded by the number of periods (years, months,
weeks of the calendar), never by the number of incidents, so a key that holds
a large share of the rows costs no more than any other. No grid is joined or
cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before per-row work that multiplies them.

    Per-key series tables are small in bytes, so adaptive execution packs
    them into few partitions; expanding them (one row per period, or a
    model's many passes) would then run in a single task. An explicit
    partition count is kept by adaptive execution."""
    return df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism))


def cell_counts(df: DataFrame, keys: list[str], period: Column) -> DataFrame:
    """Rows per (keys, period index); ``period`` yields an int index."""
    return df.groupBy(*keys, period.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))


def dense_series(df: DataFrame, keys: list[str], period: Column, length: int) -> DataFrame:
    """One row per key present in ``df`` with ``series``: array<bigint> of
    ``length`` counts, index i holding the rows whose period index is i and 0
    where none. Rows whose index lies outside [0, length) are ignored."""
    return series_from_cells(cell_counts(df, keys, period), keys, length)


def series_from_cells(cells: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Dense series from aggregated cells (keys, ``_p`` index, ``_n`` count).

    A key's cells are sorted by period and the array is built in one linear
    pass: each cell contributes the zeros of the gap before it, then its
    count, and zeros pad the end.
    """
    cells = cells.where((F.col("_p") >= 0) & (F.col("_p") < length))
    per_key = cells.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_p", "_n"))).alias("_c"))
    c = F.col("_c")
    zero = F.lit(0).cast("bigint")

    def piece(e: Column, j: Column) -> Column:
        prev_end = F.when(j == 0, F.lit(0)).otherwise(c[j - 1]["_p"] + 1)
        return F.concat(F.array_repeat(zero, e["_p"] - prev_end), F.array(e["_n"]))

    body = F.flatten(F.transform(c, piece))
    tail = F.array_repeat(zero, F.lit(length - 1) - c[F.size(c) - 1]["_p"])
    return per_key.select(*keys, F.concat(body, tail).alias("series"))


def densify_keys(keys_df: DataFrame, series_df: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Give every key of ``keys_df`` a series, all zeros for keys absent from
    ``series_df``. Both sides hold one row per key; keys match null-safely,
    so a NULL key is a key like any other."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), length)
    right = series_df.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "series")
    cond = [keys_df[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    joined = keys_df.join(right, on=cond, how="left")
    return joined.select(*[keys_df[k] for k in keys], F.coalesce(F.col("series"), zeros).alias("series"))


def all_key_series(df: DataFrame, keys: list[str], period: Column, length: int) -> DataFrame:
    """Dense series for every key of ``df``, including keys whose rows all
    fall outside [0, length) (their series is all zeros). Keys and series
    come from the same cell aggregation, which the plan computes once."""
    cells = cell_counts(df, keys, period)
    return densify_keys(cells.select(*keys).distinct(), series_from_cells(cells, keys, length), keys, length)


def explode_series(df: DataFrame, keys: list[str], period_value, name: str = "period", value: str = "n") -> DataFrame:
    """Long form of a series: one row per (key, index). ``period_value`` maps
    the int index column to the output period value."""
    exploded = df.select(*keys, F.posexplode("series").alias("_i", value))
    return exploded.select(*keys, period_value(F.col("_i")).alias(name), value)


def year_index(year_col: Column, first_year: int) -> Column:
    return year_col - F.lit(first_year)


def month_index(ts_col: Column, first_year: int) -> Column:
    return (F.year(ts_col) - F.lit(first_year)) * 12 + F.month(ts_col) - 1


def week_index(week_start_col: Column, first_week: str) -> Column:
    return (F.datediff(week_start_col, F.lit(first_week).cast("date")) / 7).cast("int")


def day_index(day_col: Column, first_day: str) -> Column:
    return F.datediff(day_col, F.lit(first_day).cast("date"))
