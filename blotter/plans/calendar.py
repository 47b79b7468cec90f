"""Calendar summaries of current incidents: seasonal averages, arrest
profiles, monthly counts and shares per district or category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.values import is_true
from blotter.operators import profiles as P
from blotter.plans.common import timed, with_current
from blotter.sources.reports import publish_chart


def monthly_seasonal_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average incidents per calendar month over the years having incidents
    in that month; written as a chart table ordered by month."""
    return publish_chart(spark, P.seasonal_average(timed(spark, folder)), "monthly_seasonal_average", ["month"])


MONTHLY_SEASONAL_AVERAGE_SQL = with_current("""
SELECT mon AS month, count(*) / count(DISTINCT yr) AS avg_count, count(DISTINCT yr) AS years
FROM t GROUP BY mon ORDER BY mon""")


def arrest_profile_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrests per calendar month over the years with arrests in it."""
    return publish_chart(spark, P.month_profile(P.arrests(timed(spark, folder))), "arrest_profile_month", ["month"])


ARREST_PROFILE_MONTH_SQL = with_current("""
SELECT mon AS month, avg(n) AS avg_count, count(*) AS years
FROM (SELECT mon, yr, count(*) AS n FROM t WHERE is_arrest GROUP BY mon, yr)
GROUP BY mon ORDER BY mon""")


def arrest_profile_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrests per date for each weekday (Monday = 1)."""
    return publish_chart(spark, P.weekday_profile(P.arrests(timed(spark, folder))), "arrest_profile_weekday", ["weekday"])


ARREST_PROFILE_WEEKDAY_SQL = with_current("""
SELECT CAST(isodow(day) AS INTEGER) AS weekday, avg(n) AS avg_count, count(*) AS days
FROM (SELECT day, count(*) AS n FROM t WHERE is_arrest GROUP BY day)
GROUP BY 1 ORDER BY 1""")


def arrest_profile_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrests per (date, hour) cell for each hour 0-23."""
    return publish_chart(spark, P.hour_profile(P.arrests(timed(spark, folder))), "arrest_profile_hour", ["hour"])


ARREST_PROFILE_HOUR_SQL = with_current("""
SELECT h AS hour, avg(n) AS avg_count, count(*) AS cells
FROM (SELECT day, CAST(hour(ts) AS INTEGER) AS h, count(*) AS n FROM t WHERE is_arrest GROUP BY day, h)
GROUP BY h ORDER BY h""")


def hour_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average incidents per (date, hour) cell for each weekday and hour."""
    return P.hour_weekday_profile(timed(spark, folder))


HOUR_WEEKDAY_PROFILE_SQL = with_current("""
SELECT CAST(isodow(day) AS INTEGER) AS weekday, h AS hour, avg(n) AS avg_count, count(*) AS cells
FROM (SELECT day, CAST(hour(ts) AS INTEGER) AS h, count(*) AS n FROM t GROUP BY day, h)
GROUP BY 1, 2 ORDER BY 1, 2""")


def seasonal_average_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal monthly average for each recorded district (NULL its own)."""
    return P.seasonal_average_by(timed(spark, folder), "district")


SEASONAL_AVERAGE_BY_DISTRICT_SQL = with_current("""
SELECT district, mon AS month, count(*) / count(DISTINCT yr) AS avg_count, count(DISTINCT yr) AS years
FROM t GROUP BY district, mon""")


def monthly_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and violent incidents per year and month."""
    return P.monthly_counts(timed(spark, folder))


MONTHLY_INCIDENT_COUNTS_SQL = with_current("""
SELECT yr AS year, mon AS month, count(*) AS n, count(*) FILTER (WHERE is_arrest) AS arrests,
       count(*) FILTER (WHERE violent = 1) AS violent
FROM t GROUP BY yr, mon""")


def arrest_rate_by_type_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of incidents with an arrest per recorded category and year."""
    out = P.share_by(timed(spark, folder), "primary_type", is_true("arrest"), "arrests", "arrest_rate")
    return out.select("primary_type", "year", "incidents", "arrests", "arrest_rate")


ARREST_RATE_BY_TYPE_YEAR_SQL = with_current("""
SELECT primary_type, yr AS year, count(*) AS incidents, count(*) FILTER (WHERE is_arrest) AS arrests,
       count(*) FILTER (WHERE is_arrest) / count(*) AS arrest_rate
FROM t GROUP BY primary_type, yr""")


def domestic_share_by_district_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of incidents marked domestic per recorded district and year."""
    out = P.share_by(timed(spark, folder), "district", is_true("domestic"), "domestic", "share")
    return out.select("district", "year", "incidents", "domestic", "share")


DOMESTIC_SHARE_BY_DISTRICT_YEAR_SQL = with_current("""
SELECT district, yr AS year, count(*) AS incidents,
       count(*) FILTER (WHERE coalesce(lower(trim(domestic)) IN ('true','t','yes','y','1'), false)) AS domestic,
       count(*) FILTER (WHERE coalesce(lower(trim(domestic)) IN ('true','t','yes','y','1'), false)) / count(*) AS share
FROM t GROUP BY district, yr""")


