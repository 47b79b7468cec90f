"""Pearson correlation between every pair of count series.

Each key's series is reduced to its sums (n, Σx, Σx²) once. Pairs are formed
by a bucketed equi-join instead of a nested-loop or cartesian join: keys are
hashed into B buckets, every series is copied to the B bucket pairs it takes
part in, and the join on the bucket pair spreads the quadratic pair work
evenly over B(B+1)/2 tasks. Σxy comes from ``zip_with`` over the two arrays,
so no per-period join (which would have only a handful of join keys) is
needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.stats import pearson_from_sums
from blotter.session import materialize

PAIRS_PER_TASK = 2_000_000


def _bucket_count(keys: int) -> int:
    """Buckets so that one bucket pair holds about PAIRS_PER_TASK pairs."""
    return max(1, math.ceil(keys / math.sqrt(PAIRS_PER_TASK)))


def all_pair_correlations(series: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """r for every unordered pair of keys, ``key_a < key_b`` as text.

    ``series`` has one row per key with ``series``: array<bigint> of equal
    length. r is NULL when either series is constant.
    Output: key_a, key_b, r.
    """
    if buckets is None:
        series = materialize(series)
        buckets = _bucket_count(series.count())
    stats = series.select(
        F.col(key).alias("k"),
        F.col("series").alias("s"),
        F.size("series").cast("long").alias("n"),
        F.aggregate("series", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("sx"),
        F.aggregate("series", F.lit(0).cast("bigint"), lambda a, x: a + x * x).alias("sxx"),
    )
    b = F.pmod(F.xxhash64("k"), F.lit(buckets)).cast("int")
    stats = stats.withColumn("b", b)
    # Left copies go to bucket pairs (b, j), j >= b; right copies to (i, b), i <= b.
    left = stats.select(
        *[F.col(c).alias(f"{c}_a") for c in ("k", "s", "n", "sx", "sxx", "b")],
        F.explode(F.sequence(F.col("b"), F.lit(buckets - 1))).alias("pair_hi"),
    ).withColumn("pair_lo", F.col("b_a"))
    right = stats.select(
        *[F.col(c).alias(f"{c}_b") for c in ("k", "s", "n", "sx", "sxx", "b")],
        F.explode(F.sequence(F.lit(0), F.col("b"))).alias("pair_lo"),
    ).withColumn("pair_hi", F.col("b_b"))
    joined = left.join(right, on=["pair_lo", "pair_hi"], how="inner")
    # Within one bucket every pair meets twice; keep the ordered one. Across
    # buckets a pair meets once, in either key order.
    joined = joined.where((F.col("b_a") != F.col("b_b")) | (F.col("k_a") < F.col("k_b")))
    sxy = F.aggregate(F.zip_with("s_a", "s_b", lambda x, y: x * y), F.lit(0).cast("bigint"), lambda a, x: a + x)
    r = pearson_from_sums(F.col("n_a"), F.col("sx_a"), F.col("sx_b"), F.col("sxx_a"), F.col("sxx_b"), sxy)
    swap = F.col("k_a") > F.col("k_b")
    return joined.select(
        F.when(swap, F.col("k_b")).otherwise(F.col("k_a")).alias("key_a"),
        F.when(swap, F.col("k_a")).otherwise(F.col("k_b")).alias("key_b"),
        r.alias("r"),
    )


def top_correlated_pairs(series: DataFrame, key: str, k: int = 300, digits: int = 9) -> DataFrame:
    """The k pairs with the largest signed r: rank, key_a, key_b, r.

    Ranking uses r rounded to ``digits`` places, then the keys, so float noise
    cannot change which pairs make the cut. Pairs without r are left out.
    """
    pairs = all_pair_correlations(series, key).where(F.col("r").isNotNull())
    order = [F.round("r", digits).desc(), F.col("key_a").asc(), F.col("key_b").asc()]
    best = pairs.orderBy(*order).limit(k)
    # The window sees at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "key_a", "key_b", "r")
