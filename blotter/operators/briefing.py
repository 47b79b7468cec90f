"""Briefing of recent incidents per district and offence category, compared
with a year before, and SQL over the incidents for questions it leaves open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table name by which SQL texts read the incidents.
INCIDENTS = "incidents"

Span = tuple[dt.date, dt.date]

_DAILY_SQL = f"""
SELECT to_date(occurred) AS day, district, primary_type, count(*) AS n
FROM {INCIDENTS} WHERE occurred IS NOT NULL GROUP BY ALL"""


def query_incidents(incidents: DataFrame, sql: str) -> DataFrame:
    """The result of a SQL text that reads ``incidents`` as the table of that name."""
    incidents.createOrReplaceTempView(INCIDENTS)
    return incidents.sparkSession.sql(sql)


def periods(day: dt.date) -> dict[str, tuple[Span, Span]]:
    """First and last day of each period that ends on ``day``, and of its like a year earlier."""
    leap_day = (day.month, day.day) == (2, 29)
    before = day.replace(year=day.year - 1, day=28 if leap_day else day.day)

    def both(first) -> tuple[Span, Span]:
        return (first(day), day), (first(before), before)

    return {
        "week": both(lambda end: end - dt.timedelta(days=6)),
        "four_weeks": both(lambda end: end - dt.timedelta(days=27)),
        "year": both(lambda end: end.replace(month=1, day=1)),
    }


def briefing(incidents: DataFrame, day: dt.date) -> DataFrame:
    """Incidents per period, district and category, with all subtotals, and their change in percent.

    ``incidents`` has one row per incident with occurred, district and
    primary_type; null is a district and a category of its own. Incidents are
    first counted per day, so that periods and subtotals are built from counts.
    """
    spans = [(name, now, span) for name, pair in periods(day).items() for now, span in zip((True, False), pair)]
    hits = F.array_compact(F.array(*(
        F.when(F.col("day").between(F.lit(first), F.lit(last)), F.struct(F.lit(name).alias("period"), F.lit(now).alias("now")))
        for name, now, (first, last) in spans)))
    placed = query_incidents(incidents, _DAILY_SQL).select("district", "primary_type", "n", F.explode(hits).alias("hit"))
    counts = placed.groupBy("hit.period", "district", "primary_type").agg(
        F.sum(F.when(F.col("hit.now"), F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(F.col("hit.now"), 0).otherwise(F.col("n"))).alias("n_before"))
    totals = counts.groupingSets(
        [["period"], ["period", "district"], ["period", "primary_type"], ["period", "district", "primary_type"]], "period", "district", "primary_type",
    ).agg(F.grouping("district").alias("no_district"), F.grouping("primary_type").alias("no_type"), F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    level = (F.when(F.col("no_district") + F.col("no_type") == 2, "all").when(F.col("no_type") == 1, "district")
             .when(F.col("no_district") == 1, "type").otherwise("district_type"))
    change = F.try_divide(100.0 * (F.col("n") - F.col("n_before")), F.col("n_before"))
    return totals.select("period", level.alias("level"), "district", "primary_type", "n", "n_before", change.alias("pct_change"))
