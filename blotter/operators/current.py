"""Collapse the incident export to one current row per incident.

The export repeats some records and keeps older versions of others. The
current row of an incident is built from its rows with the latest
``updated_on`` (unreadable times count as earliest); when several rows tie,
each field takes its largest non-null value.

This is one hash-partitioned aggregation: ``max(struct(updated, field))`` per
field picks the latest rows first and, among ties, the largest non-null value
(NULL sorts lowest). Partial aggregation runs before the shuffle, so an
incident id that carries a large share of the rows is collapsed map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import parse_wall_clock, violent_flag

_UPDATED = "_updated"


def latest_merge(df: DataFrame, key: str | list[str], order: str = _UPDATED) -> DataFrame:
    """Per key: rows with the largest ``order`` value, merged field-wise to the
    largest non-null value. ``order`` must already be a column of ``df``."""
    keys = [key] if isinstance(key, str) else list(key)
    fields = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.max(F.struct(F.col(order).alias("k"), F.col(f).alias("v")))["v"].alias(f) for f in fields]
    return df.groupBy(*keys).agg(F.max(order).alias(order), *aggs)


def current_incidents(extract: DataFrame) -> DataFrame:
    """One row per incident_id with its current field texts.

    Adds typed columns: ``ts`` (occurred as timestamp_ntz, NULL when
    unreadable), ``updated_ts``, ``day``, ``yr``, ``month`` and ``violent``.
    Columns a caller does not use are pruned by the optimizer, both from the
    aggregation and from the Parquet scan.
    """
    merged = latest_merge(extract.withColumn(_UPDATED, parse_wall_clock("updated_on")), "incident_id")
    ts = parse_wall_clock("occurred")
    return (
        merged.withColumnRenamed(_UPDATED, "updated_ts")
        .withColumn("ts", ts)
        .withColumn("day", F.to_date("ts"))
        .withColumn("yr", F.year("ts"))
        .withColumn("month", F.month("ts"))
        .withColumn("violent", violent_flag("iucr"))
    )


def timed_incidents(extract: DataFrame) -> DataFrame:
    """Current incidents whose occurrence time can be read."""
    return current_incidents(extract).where(F.col("ts").isNotNull())


def dedup_with_counts(extract: DataFrame) -> DataFrame:
    """Current incidents plus ``versions`` (distinct rows) and ``copies`` (rows).

    Exact repeats are first folded into one row with a multiplicity; that
    aggregation groups on every field, so it also runs partially before its
    shuffle. The second aggregation then sees each distinct row once.
    """
    fields = list(extract.columns)
    distinct_rows = extract.groupBy(*fields).agg(F.count(F.lit(1)).alias("_copies"))
    with_order = distinct_rows.withColumn(_UPDATED, parse_wall_clock("updated_on"))
    other = [c for c in fields if c != "incident_id"]
    aggs = [F.max(F.struct(F.col(_UPDATED).alias("k"), F.col(f).alias("v")))["v"].alias(f) for f in other]
    return with_order.groupBy("incident_id").agg(
        F.max(_UPDATED).alias("updated_ts"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("copies"),
        *aggs,
    )
