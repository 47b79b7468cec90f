"""The history of incidents as intervals in which nothing of interest changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions.values import empty_to_null, parse_wall_clock, read_flag
from blotter.operators.feedaudit import snapshot_versions


def validity_intervals(versions: DataFrame, key: str, at: str, state: list[str]) -> DataFrame:
    """Merge runs of versions with equal ``state`` into intervals.

    ``versions`` has one row per key and time. An interval lasts from its first
    version until the next interval of the same key; null states are equal. A
    state that comes back later starts a new interval. Runs are first shortened
    within each month, so that a key with very many versions is spread over
    tasks and only its changes meet. Returns key, valid_from, valid_to and state.
    """
    now = F.struct(*state)

    def changes(df: DataFrame, *together: str | Column) -> DataFrame:
        before = F.lag(now).over(Window.partitionBy(*together).orderBy(at))
        return df.withColumn("_changed", ~now.eqNullSafe(before)).where("_changed").drop("_changed")

    kept = changes(changes(versions, key, F.year(at), F.month(at)), key)
    until = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return kept.select(key, F.col(at).alias("valid_from"), until.alias("valid_to"), *state)


def incident_history(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """Intervals of equal iucr, ward and arrest flag per incident, by the
    export's rows and all valid delta lines. Versions without a readable update
    time are left out; those that share it merge to the largest text per field."""
    versions = snapshot_versions(extract, lines).select("incident_id", parse_wall_clock("updated_on").alias("updated"), "iucr", "ward", "arrest")
    merged = versions.where("updated is not null").groupBy("incident_id", "updated").agg(*[F.max(c).alias(c) for c in ("iucr", "ward", "arrest")])
    states = merged.select("incident_id", "updated", empty_to_null("iucr").alias("iucr"), empty_to_null("ward").alias("ward"), read_flag("arrest").alias("arrest"))
    return validity_intervals(states, "incident_id", "updated", ["iucr", "ward", "arrest"])


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows valid at a moment, at most one per incident."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
