"""A monthly summary per offence category, kept current as delta files arrive.

Beside the folders of the incident table (see ``snapshot``), ``summary/v=<n>``
holds the summary after run n. An update takes the old states of the incidents
that new files touch out of the last summary and adds their new ones, so that
it counts only those incidents again. Which runs a summary covers follows from
its number alone: an update that stopped halfway is made up for by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.values import empty_to_null, is_true, parse_wall_clock
from blotter.operators import snapshot as SN
from blotter.operators.feedaudit import merge_text
from blotter.session import materialize

_SUMMARY = "summary"
_FIELDS = ("incident_id", "updated_on", "primary_type", "occurred", "arrest")


def _monthly(incidents: DataFrame, sign: int) -> DataFrame:
    """Incidents and arrests per category and month, to be added or, with sign -1, taken out."""
    month = F.trunc(F.to_date(parse_wall_clock("occurred")), "month")
    return (
        incidents.groupBy(empty_to_null("primary_type").alias("primary_type"), month.alias("month_start"))
        .agg((sign * F.count("*")).alias("incidents"), (sign * F.count_if(is_true("arrest"))).alias("arrests"))
        .where("month_start is not null")
    )


def _newest(spark: SparkSession, root: str) -> int:
    """The run up to which there is a summary; 0 if there is none."""
    return max((n for n, _, complete in SN._parts(spark, os.path.join(root, _SUMMARY)) if complete), default=0)


def _summarise(spark: SparkSession, root: str) -> None:
    """Bring the summary up to the newest run of the incident table."""
    covered, newest = _newest(spark, root), max(SN.runs(spark, root))
    if covered == newest:
        return
    brought = merge_text(SN.versions_after(spark, root, covered).select(*_FIELDS))
    if covered:
        brought = materialize(brought)
        touched = SN.versions_until(spark, root, covered).select(*_FIELDS).join(brought.select("incident_id"), "incident_id", "left_semi")
        before = materialize(merge_text(touched))
        parts = monthly_summary(spark, root).unionByName(_monthly(before, -1)).unionByName(_monthly(merge_text(before.unionByName(brought)), 1))
        summary = parts.groupBy("primary_type", "month_start").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")).where("incidents > 0")
    else:
        summary = _monthly(brought, 1)
    # An unfinished folder of a stopped update is replaced.
    summary.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, _SUMMARY, f"v={newest}"))


def update(spark: SparkSession, root: str, lines: DataFrame, extract: DataFrame | None = None) -> DataFrame:
    """Apply the delta files not applied before and return the summary.

    ``extract`` seeds the incident table on the first run. Without new files
    nothing is written. ``snapshot.current_table``, ``monthly_summary`` and
    ``snapshot.rejected_lines`` load the three tables from ``root``."""
    SN.apply_files(spark, root, lines, extract)
    _summarise(spark, root)
    return monthly_summary(spark, root)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """primary_type, month_start, incidents and arrests as last summarised."""
    return spark.read.parquet(os.path.join(root, _SUMMARY, f"v={_newest(spark, root)}"))
