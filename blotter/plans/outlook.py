"""What commanders ask for each day: the briefing of recent incidents, and how
likely new incidents are to lead to an arrest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import briefing as BR
from blotter.operators import likelihood as LK
from blotter.operators.feedaudit import merge_versions, snapshot_versions
from blotter.plans.common import FALSE_SQL, TRUE_SQL, parse_time_sql, tables, timed
from blotter.plans.feed import FEED_CTES_SQL
from blotter.session import materialize, scratch_path
from blotter.sources.reports import publish_chart

REPORT_DAY = dt.date(2021, 6, 30)
FIRST_SCORED_DAY = dt.date(2019, 1, 1)


def write_district_briefing(spark: SparkSession, folder: str, path: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Write the briefing of ``day`` to ``path`` as CSV and return it as read back."""
    tb = tables(spark, folder)
    report = BR.briefing(merge_versions(snapshot_versions(tb.extract(), tb.feed_lines())), day)
    return publish_chart(spark, report, "district_briefing", ["period", "level", "district", "primary_type"], path)


def district_briefing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and category in the last week, four weeks and year
    to date, delta files included, against a year before."""
    return write_district_briefing(spark, folder, scratch_path(spark, "district_briefing"))


DISTRICT_BRIEFING_REPORT_SQL = f"""
WITH {FEED_CTES_SQL},
vers AS (SELECT incident_id, {parse_time_sql('updated_on')} AS u, primary_type, occurred, district FROM incident_extract
         UNION ALL SELECT incident_id, updated_on, fields[6], fields[3], fields[12] FROM fv),
latest AS (
  SELECT nullif(max(vers.primary_type), '') AS primary_type, nullif(max(vers.district), '') AS district,
    CAST({parse_time_sql('max(vers.occurred)')} AS DATE) AS day
  FROM vers JOIN (SELECT incident_id, max(u) AS u FROM vers GROUP BY incident_id) m
    ON vers.incident_id = m.incident_id AND vers.u IS NOT DISTINCT FROM m.u
  GROUP BY vers.incident_id),
spans(period, now, first, last) AS (VALUES
  ('week', true, DATE '2021-06-24', DATE '2021-06-30'), ('week', false, DATE '2020-06-24', DATE '2020-06-30'),
  ('four_weeks', true, DATE '2021-06-03', DATE '2021-06-30'), ('four_weeks', false, DATE '2020-06-03', DATE '2020-06-30'),
  ('year', true, DATE '2021-01-01', DATE '2021-06-30'), ('year', false, DATE '2020-01-01', DATE '2020-06-30'))
SELECT period, CASE grouping(district, primary_type) WHEN 3 THEN 'all' WHEN 1 THEN 'district' WHEN 2 THEN 'type' ELSE 'district_type' END AS level,
  district, primary_type, count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE NOT now) AS n_before,
  100.0 * (count(*) FILTER (WHERE now) - count(*) FILTER (WHERE NOT now)) / nullif(count(*) FILTER (WHERE NOT now), 0) AS pct_change
FROM latest JOIN spans ON day BETWEEN first AND last
GROUP BY GROUPING SETS ((period), (period, district), (period, primary_type), (period, district, primary_type))"""


def arrest_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of an arrest for every incident from 2019 on, by a model
    learned from earlier ones; the model is kept under the shared folder."""
    rows = materialize(LK.arrest_features(timed(spark, folder)))
    path = scratch_path(spark, "arrest_model")
    LK.fit_arrest_model(rows.where(F.col("day") < F.lit(FIRST_SCORED_DAY)), path)
    return LK.score_arrests(rows.where(F.col("day") >= F.lit(FIRST_SCORED_DAY)), path)


#: The incidents that ``arrest_likelihood`` scores, and the error of guessing each category's earlier arrest share.
GUESSED_ARRESTS_SQL = f"""
known AS (SELECT incident_id, primary_type, yr, is_arrest FROM t WHERE lower(trim(arrest)) IN {TRUE_SQL} OR lower(trim(arrest)) IN {FALSE_SQL}),
shares AS (SELECT primary_type, avg(is_arrest::INT) AS share FROM known WHERE yr < 2019 GROUP BY primary_type)
SELECT count(*), avg((coalesce(share, (SELECT avg(is_arrest::INT) FROM known WHERE yr < 2019)) - is_arrest::INT) ** 2)
FROM known LEFT JOIN shares ON known.primary_type IS NOT DISTINCT FROM shares.primary_type WHERE yr >= 2019"""
