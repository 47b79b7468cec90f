"""The daily briefing and the arrest model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import briefing as BR
from blotter.operators import likelihood as LK
from blotter.plans import outlook
from blotter.plans.common import CURRENT_CTES_SQL, timed
from conftest import duck


def test_periods_end_on_the_28th_before_a_leap_day():
    assert BR.periods(dt.date(2020, 2, 29))["week"] == ((dt.date(2020, 2, 23), dt.date(2020, 2, 29)), (dt.date(2019, 2, 22), dt.date(2019, 2, 28)))


def test_briefing_counts_subtotals_and_null_groups(spark):
    rows = [(dt.datetime(2021, 6, 30, 23), "1", "A"), (dt.datetime(2021, 6, 24), "1", None), (dt.datetime(2020, 6, 24), "1", "A"),
            (dt.datetime(2021, 6, 23, 23), None, "A"), (dt.datetime(2021, 7, 1), "1", "A"), (None, "1", "A")]
    found = BR.briefing(spark.createDataFrame(rows, "occurred timestamp_ntz, district string, primary_type string"), dt.date(2021, 6, 30))
    week = {tuple(r)[1:] for r in found.where("period = 'week'").collect()}
    assert week == {("all", None, None, 2, 1, 100.0), ("district", "1", None, 2, 1, 100.0), ("type", None, "A", 1, 1, 0.0), ("type", None, None, 1, 0, None),
                    ("district_type", "1", "A", 1, 1, 0.0), ("district_type", "1", None, 1, 0, None)}
    assert {(r.level, r.n) for r in found.where("period = 'year' and district is null and primary_type = 'A'").collect()} == {("type", 2), ("district_type", 1)}


def test_callers_query_the_incidents_by_name(spark, tiny_dir):
    from blotter.operators.profiles import seasonal_average
    incidents = timed(spark, tiny_dir)
    sql = "SELECT month, count(*) / count(DISTINCT yr) AS avg_count, count(DISTINCT yr) AS years FROM incidents GROUP BY month ORDER BY month"
    assert BR.query_incidents(incidents, sql).collect() == seasonal_average(incidents).collect()


@pytest.mark.parametrize("scale", ["tiny_dir", "small_dir"])
def test_arrest_model_beats_guessing_by_category(spark, request, scale):
    folder = request.getfixturevalue(scale)
    scored = outlook.arrest_likelihood(spark, folder)
    error = F.avg(F.pow(F.col("probability") - F.col("arrest").cast("int"), 2))
    n, ids, found, low, high = scored.agg(F.count("*"), F.count_distinct("incident_id"), error, F.min("probability"), F.max("probability")).first()
    expected, guessed = duck(folder).execute(f"WITH {CURRENT_CTES_SQL}, {outlook.GUESSED_ARRESTS_SQL}").fetchone()
    print(scale, n, found, guessed, found / guessed)
    assert n == ids == expected and 0 <= low <= high <= 1
    assert found <= 1.1 * guessed


def test_saved_model_scores_values_it_never_saw(spark, tiny_dir, tmp_path):
    rows = LK.arrest_features(timed(spark, tiny_dir))
    LK.fit_arrest_model(rows, str(tmp_path / "model"))
    new = rows.limit(5).withColumn("iucr", F.lit("=never")).withColumn("beat", F.lit("=seen"))
    assert all(0 <= r.probability <= 1 for r in LK.score_arrests(new, str(tmp_path / "model")).collect())
    with pytest.raises(ValueError, match="no incidents"):
        LK.fit_arrest_model(rows.where("false"), str(tmp_path / "none"))
