"""Period comparisons and district or category panels: ward-month rates and
t-tests around a cutoff date, weekend against weekday counts, zero-filled
district panels and yearly category trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.values import is_true, iso_weekday
from blotter.operators import comparison as CP
from blotter.operators import panels as PN
from blotter.operators import quality as Q
from blotter.operators import series as S
from blotter.plans.common import current, tables, timed, ttest_sql, with_current
from blotter.session import materialize, scratch_path, shared_dir
from blotter.sources.reports import write_metrics

CUTOFF = dt.date(2011, 5, 16)


def ward_period_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per year for each (period, ward, month of year), with the
    periods split after 2011-05-16."""
    return CP.period_rates(timed(spark, folder), "ward", CUTOFF)


_RATES_SQL = """
lab AS (SELECT *, CASE WHEN day <= DATE '2011-05-16' THEN 'first' ELSE 'second' END AS period FROM t{where}),
yrs AS (SELECT {by}period, count(DISTINCT yr) AS years FROM lab GROUP BY {by}period),
cells AS (SELECT {by}period, ward, mon AS month, count(*) AS n FROM lab GROUP BY {by}period, ward, mon),
rates AS (SELECT {cby}c.period, c.ward, c.month, c.n, y.years, c.n / y.years AS rate
          FROM cells c JOIN yrs y ON {join}c.period = y.period)"""

WARD_PERIOD_RATES_SQL = with_current(
    "SELECT period, ward, month, n, years, rate FROM rates",
    _RATES_SQL.format(where="", by="", cby="", join=""),
)


def _ttest_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return ttest_sql(f"""
SELECT {sel}n1, n2, m1 - m2 AS mean_diff,
  CASE WHEN df >= 1 AND pooled > 0 THEN (m1 - m2) / sqrt(pooled * (1.0 / n1 + 1.0 / n2)) END AS t, df
FROM (
  SELECT {sel}n1, n2, m1, m2, CAST(n1 + n2 - 2 AS DOUBLE) AS df,
    (coalesce(v1 * n1, 0) + coalesce(v2 * n2, 0)) / nullif(CAST(n1 + n2 - 2 AS DOUBLE), 0) AS pooled
  FROM (
    SELECT {sel}count(*) FILTER (WHERE period = 'first') AS n1, count(*) FILTER (WHERE period = 'second') AS n2,
      avg(rate) FILTER (WHERE period = 'first') AS m1, avg(rate) FILTER (WHERE period = 'second') AS m2,
      var_pop(rate) FILTER (WHERE period = 'first') AS v1, var_pop(rate) FILTER (WHERE period = 'second') AS v2
    FROM rates {group}))""", by)


def ward_term_rate_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled two-sample t-test of first- against second-period ward-month
    rates; also written as labelled (metric, value) rows."""
    shared_dir(spark)
    out = materialize(CP.rate_ttest(timed(spark, folder), "ward", CUTOFF))
    write_metrics(out, scratch_path(spark, "ward_term_rate_ttest"))
    return out


WARD_TERM_RATE_TTEST_SQL = with_current(
    _ttest_sql(""), _RATES_SQL.format(where="", by="", cby="", join=""),
)


def ward_term_ttest_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The ward-month rate t-test run separately for violent and other
    offences."""
    t = timed(spark, folder).withColumn("flag", F.col("violent"))
    return CP.rate_ttest(t, "ward", CUTOFF, by=["flag"])


WARD_TERM_TTEST_BY_CLASS_SQL = with_current(
    _ttest_sql("flag"),
    _RATES_SQL.format(where="", by="violent AS flag, ", cby="c.flag, ", join="c.flag = y.flag AND ")
    .replace("GROUP BY violent AS flag, ", "GROUP BY violent, "),
)


def weekend_weekday_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """t-test of daily counts on weekend days against weekdays, over every
    date of 2001-2020 (0 where none)."""
    t = timed(spark, folder).withColumn("_all", F.lit(1))
    keys = spark.range(1).select(F.lit(1).alias("_all"))
    daily = PN.day_panel(t, "_all", keys, "2001-01-01", "2020-12-31")
    return CP.two_sample_ttest(daily, "n", iso_weekday("day") >= 6)


WEEKEND_WEEKDAY_TTEST_SQL = with_current(
    ttest_sql("""SELECT n1, n2, m1 - m2 AS mean_diff,
  CASE WHEN df >= 1 AND pooled > 0 THEN (m1 - m2) / sqrt(pooled * (1.0 / n1 + 1.0 / n2)) END AS t, df
FROM (SELECT n1, n2, m1, m2, CAST(n1 + n2 - 2 AS DOUBLE) AS df,
        (coalesce(v1 * n1, 0) + coalesce(v2 * n2, 0)) / CAST(n1 + n2 - 2 AS DOUBLE) AS pooled
      FROM (SELECT count(*) FILTER (WHERE w) AS n1, count(*) FILTER (WHERE NOT w) AS n2,
              avg(n) FILTER (WHERE w) AS m1, avg(n) FILTER (WHERE NOT w) AS m2,
              var_pop(n) FILTER (WHERE w) AS v1, var_pop(n) FILTER (WHERE NOT w) AS v2
            FROM (SELECT isodow(d.day) >= 6 AS w, coalesce(c.n, 0) AS n
                  FROM (SELECT CAST(unnest(range(DATE '2001-01-01', DATE '2021-01-01', INTERVAL 1 DAY)) AS DATE) AS day) d
                  LEFT JOIN (SELECT day, count(*) AS n FROM t GROUP BY day) c ON c.day = d.day)))"""),
)


def _districts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tb = tables(spark, folder)
    beats = tb.beats()
    located = PN.attach_district(timed(spark, folder), beats)
    return located, beats.select("district").distinct()


def district_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts 2001-2020 for every district of the beat table, via
    each incident's listed beat; 0 where none."""
    located, districts = _districts(spark, folder)
    return PN.month_panel(located, "district", districts, 2001, 2020)


_DISTRICT_T_SQL = """
dt AS (SELECT b.district, t.* EXCLUDE (district) FROM t JOIN beat_areas b ON t.beat = b.beat),
ds AS (SELECT DISTINCT district FROM beat_areas)"""

DISTRICT_MONTH_PANEL_SQL = with_current(
    """SELECT ds.district, CAST(m.m AS DATE) AS month_start, coalesce(c.n, 0) AS n
FROM ds CROSS JOIN (SELECT unnest(range(DATE '2001-01-01', DATE '2021-01-01', INTERVAL 1 MONTH)) AS m) m
LEFT JOIN (SELECT district, date_trunc('month', day) AS ms, count(*) AS n FROM dt GROUP BY 1, 2) c
  ON c.district = ds.district AND c.ms = m.m""",
    _DISTRICT_T_SQL,
)


def district_rolling_28_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts 2001-2020 per district of the beat table with the
    trailing 28-day total; each window partition is one district's calendar."""
    located, districts = _districts(spark, folder)
    panel = PN.day_panel(located, "district", districts, "2001-01-01", "2020-12-31")
    return PN.trailing_sum(panel, "district", "day", "n", 28, "n_28").select("district", "day", "n", "n_28")


DISTRICT_ROLLING_28_DAY_SQL = with_current(
    """SELECT district, day, n, sum(n) OVER (PARTITION BY district ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS n_28
FROM (SELECT ds.district, CAST(d.d AS DATE) AS day, coalesce(c.n, 0) AS n
      FROM ds CROSS JOIN (SELECT unnest(range(DATE '2001-01-01', DATE '2021-01-01', INTERVAL 1 DAY)) AS d) d
      LEFT JOIN (SELECT district, day, count(*) AS n FROM dt GROUP BY 1, 2) c ON c.district = ds.district AND c.day = d.d)""",
    _DISTRICT_T_SQL,
)


def primary_type_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly 2001-2020 counts per category of the code table (NULL for
    unmatched codes) with the change from the year before."""
    tb = tables(spark, folder)
    cat = Q.categories(timed(spark, folder), tb.codes())
    ser = S.all_key_series(cat, ["category"], S.year_index(F.col("yr"), 2001), 20)
    s = F.col("series")
    gen = F.transform(
        F.sequence(F.lit(0), F.lit(19)),
        lambda i: F.struct((i + 2001).cast("int").alias("year"), s[i].alias("n"), F.when(i > 0, s[i - 1]).alias("prev_n")),
    )
    long = ser.select("category", F.inline(gen)).withColumn("change", F.col("n") - F.col("prev_n"))
    pct = F.try_divide(F.col("change").cast("double"), F.when(F.col("prev_n") != 0, F.col("prev_n")).cast("double"))
    return long.withColumn("pct_change", pct)


PRIMARY_TYPE_YEARLY_TREND_SQL = with_current(
    """SELECT category, year, n, prev_n, n - prev_n AS change, (n - prev_n) / nullif(prev_n, 0) AS pct_change
FROM (SELECT category, year, n, lag(n) OVER (PARTITION BY category ORDER BY year) AS prev_n
      FROM (SELECT k.category, CAST(y.y AS INTEGER) AS year, coalesce(c.n, 0) AS n
            FROM (SELECT DISTINCT category FROM ct) k
            CROSS JOIN (SELECT unnest(range(2001, 2021)) AS y) y
            LEFT JOIN (SELECT category, yr, count(*) AS n FROM ct GROUP BY 1, 2) c
              ON c.category IS NOT DISTINCT FROM k.category AND c.yr = y.y))""",
    "ct AS (SELECT t.*, c.primary_type AS category FROM t LEFT JOIN iucr_codes c ON t.iucr = c.iucr)",
)


def beat_incident_density(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per square kilometre for every beat of the beat table and
    year 2001-2020 (0 where none), so beats of different size compare."""
    tb = tables(spark, folder)
    beats = tb.beats()
    t = timed(spark, folder).where(F.col("yr").between(2001, 2020))
    panel = PN.year_panel(t, "beat", 2001, 2020, keys_df=beats.select("beat"))
    areas = beats.select("beat", "district", "area_sq_km")
    out = panel.join(areas, on="beat", how="inner")
    return out.select(
        "beat", "district", "year", "n", "area_sq_km",
        F.try_divide(F.col("n").cast("double"), F.when(F.col("area_sq_km") > 0, F.col("area_sq_km"))).alias("per_sq_km"),
    )


BEAT_INCIDENT_DENSITY_SQL = with_current(
    """SELECT b.beat, b.district, CAST(y.y AS INTEGER) AS year, coalesce(c.n, 0) AS n, b.area_sq_km,
  coalesce(c.n, 0) / CASE WHEN b.area_sq_km > 0 THEN b.area_sq_km END AS per_sq_km
FROM beat_areas b CROSS JOIN (SELECT unnest(range(2001, 2021)) AS y) y
LEFT JOIN (SELECT beat, yr, count(*) AS n FROM t GROUP BY 1, 2) c ON c.beat = b.beat AND c.yr = y.y""",
)


def ward_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts 2001-2020 for wards 1 to 50, 0 where none, split into the
    periods before and after 2011-05-16; the month of the cutoff has a row for
    each."""
    split = (CUTOFF.year - 2001) * 12 + CUTOFF.month - 1
    month = S.month_index(F.col("ts"), 2001)
    inside = timed(spark, folder).where((F.col("yr") >= 2001) & (F.col("yr") <= 2020))
    # The cutoff's month takes two places of a ward's series, later months move up by one.
    place = month + (CP.label_period(F.col("day"), CUTOFF) == "second").cast("int")
    wards = spark.range(1, 51).select(F.col("id").cast("string").alias("ward"))
    series = S.densify_keys(wards, S.dense_series(inside, ["ward"], place, 241), ["ward"], 241)
    later = F.col("place") > split
    return S.explode_series(series, ["ward"], lambda i: i, "place", "n").select(
        "ward", F.add_months(F.lit(dt.date(2001, 1, 1)), F.col("place") - later.cast("int")).alias("month_start"),
        F.when(later, "second").otherwise("first").alias("period"), "n")


def beat_area_arrest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrests per incident for every listed beat and
    year 2001-2020; the rate is NULL where there are no incidents."""
    counts = timed(spark, folder).groupBy("beat", F.col("yr").alias("year")).agg(
        F.count("*").alias("incidents"), F.count_if(is_true("arrest")).alias("arrests"))
    years = tables(spark, folder).beats().select("beat", F.explode(F.sequence(F.lit(2001), F.lit(2020))).alias("year"))
    return years.join(counts, ["beat", "year"], "left").select(
        "beat", "year", F.coalesce("incidents", F.lit(0)).alias("incidents"), F.coalesce("arrests", F.lit(0)).alias("arrests"),
        (F.col("arrests") / F.col("incidents")).alias("arrest_rate"))


def ward_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every current incident with its ward, or the one that most incidents of
    its block have (the smallest on a tie), and where it comes from."""
    valid = F.when(F.col("ward").rlike(r"^([1-9]|[1-4][0-9]|50)\z"), F.col("ward"))
    incidents = current(spark, folder).select("incident_id", F.when(F.col("block") != "", F.col("block")).alias("block"), valid.alias("own"))
    counts = incidents.where("block is not null and own is not null").groupBy("block", "own").agg(F.count("*").alias("n"))
    usual = counts.groupBy("block").agg(F.max(F.struct("n", (-F.col("own").cast("int")).alias("ward")))["ward"].alias("ward"))
    filled = usual.select("block", (-F.col("ward")).cast("string").alias("usual"))
    return incidents.join(filled, "block", "left").select(
        "incident_id", F.coalesce("own", "usual").alias("ward"),
        F.when(F.col("own").isNotNull(), "recorded").when(F.col("usual").isNotNull(), "block").otherwise("none").alias("source"))
