"""Rankings: top locations overall and per year, and how concentrated they are.

Counting is a hash aggregation with map-side combine, so a location holding a
large share of all rows is reduced before the shuffle. The global top-k is an
``orderBy().limit()``, which Spark plans as ``TakeOrderedAndProject``: each
task keeps only its k best rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize


def _rank_order(n: str, key: str):
    return [F.col(n).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most frequent key values: rank, key, n. Ties by ascending key,
    NULL last; NULL keys form one group."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(*_rank_order("n", key)).limit(k)
    # The window sees at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(*_rank_order("n", key))).cast("int")
    return best.select(rank.alias("rank"), key, "n")


def top_k_per(df: DataFrame, group: str, key: str, k: int = 10) -> DataFrame:
    """The k most frequent key values within each group: group, rank, key, n."""
    return top_counts_per(df.groupBy(group, key).agg(F.count(F.lit(1)).alias("n")), group, key, k)


def top_counts_per(counts: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """The k largest counts ``n`` of each group, ranked; tasks drop all but
    their own k best before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*_rank_order("n", key))).cast("int")
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "rank", key, "n")


def concentration_per(df: DataFrame, group: str, key: str, k: int = 10) -> DataFrame:
    """Per group: total rows, the top key and its share, and the share of the
    k largest keys.

    Totals are plain sums, and only the k best keys of a group are ranked, so
    no task sorts all keys of a group."""
    counts = materialize(df.groupBy(group, key).agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"))
    first = F.col("rank") == 1
    best = top_counts_per(counts, group, key, k).groupBy(F.col(group).alias("_group")).agg(
        F.max(F.when(first, F.col(key))).alias(f"top_{key}"), F.max("n").alias("top_n"), F.sum("n").alias("_topk"))
    return totals.join(best, totals[group].eqNullSafe(best["_group"])).select(
        group, "total", f"top_{key}", "top_n",
        (F.col("top_n") / F.col("total")).alias("top_share"),
        (F.col("_topk") / F.col("total")).alias(f"top{k}_share"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Key values holding at least ``share`` of all rows: key, est_n, total.

    Counts are exact (a hash aggregation is cheap and exact at any scale), so
    the estimate carries no error. The per-key counts are materialized once;
    the total is summed from them and brought to the driver as one scalar.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("est_n")))
    total = counts.agg(F.sum("est_n")).first()[0] or 0
    return counts.where(F.col(key).isNotNull() & (F.col("est_n") >= F.lit(share * total))).select(
        key, "est_n", F.lit(total).cast("bigint").alias("total")
    )


def global_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """0-based position of every row in a total order, without gathering the
    rows in one task.

    Rows are range-partitioned on the order and materialized (so the sampled
    range bounds stay fixed), numbered within their partition, and offset by
    the sizes of the earlier partitions: one count per partition is the only
    thing brought to the driver. ``order`` must be a total order (end it with
    a unique key)."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    sizes = dict(ranged.groupBy("_part").count().collect())
    offsets, running = {}, 0
    for part in sorted(sizes):
        offsets[part] = running
        running += sizes[part]
    offset = F.element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]), F.col("_part")) if offsets \
        else F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return ranged.withColumn(name, (offset + local).cast("int")).drop("_part")
