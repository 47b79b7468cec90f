"""Sketches and samples: distinct counts, weekly count quantiles and a
repeatable stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.features import calendar_bounds, valid_beat_rows, weekly_cells, weekly_series


def approx_distinct_per(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per key group.

    Sketches merge map-side, so the shuffle carries one small sketch per group
    and task whatever the group's size."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_d"))


def weekly_quantiles(timed: DataFrame, qs=(0.5, 0.9)) -> DataFrame:
    """Per valid beat: number of calendar weeks and the q-quantiles of its
    zero-filled weekly counts, the smallest count c with at least q·weeks
    counts <= c.

    Each beat's dense series is bounded by the calendar, so it is sorted in
    place and the quantile read by position; the answer is exact.
    """
    cells = weekly_cells(valid_beat_rows(timed), ["beat"])
    bounds = calendar_bounds(cells)
    if bounds is None:
        return timed.sparkSession.createDataFrame([], "beat string, weeks bigint, p50 bigint, p90 bigint")
    first, last = bounds
    weeks = (last - first).days // 7 + 1
    ser = weekly_series(cells, ["beat"], first, weeks).withColumn("_s", F.array_sort("series"))
    out = [F.lit(weeks).cast("bigint").alias("weeks")]
    for q in qs:
        # Position of the smallest count with at least q * weeks counts at or below it.
        pos = max(1, -(-int(round(q * 1_000_000)) * weeks // 1_000_000))
        out.append(F.col("_s")[pos - 1].alias(f"p{int(round(q * 100))}"))
    return ser.select("beat", *out)


def bernoulli_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its
    key and the seed: the same seed and input give the same sample under any
    partitioning, and rows are kept independently in every stratum."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(u < F.lit(int(fraction * scale)))
