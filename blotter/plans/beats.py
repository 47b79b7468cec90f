"""Beat series: yearly vectors, pairwise correlations, year-over-year
change, weekly anomalies and quantiles, and distinct-block estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import correlation as CR
from blotter.operators import panels as PN
from blotter.operators import sampling as SM
from blotter.operators import series as S
from blotter.operators.features import calendar_bounds, valid_beat_rows, weekly_cells, weekly_series
from blotter.plans.common import timed, with_current
from blotter.session import materialize, scratch_path
from blotter.sources.reports import read_csv_report, write_csv_report


def _beats_in(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    return valid_beat_rows(timed(spark, folder)).where(F.col("yr").between(first, last))


_BEATS_T_SQL = "(SELECT * FROM t WHERE regexp_full_match(beat, '[0-9]+'))"


def beat_year_series_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid beat: its 2015-2019 yearly counts in order, and their sum."""
    out = PN.series_vectors(_beats_in(spark, folder, 2015, 2019), "beat", 2015, 2019)
    return out


BEAT_YEAR_SERIES_VECTORS_SQL = with_current(f"""
SELECT beat, [{", ".join(f"count(*) FILTER (WHERE yr = {y})" for y in range(2015, 2020))}] AS counts,
       count(*) AS total
FROM {_BEATS_T_SQL} WHERE yr BETWEEN 2015 AND 2019 GROUP BY beat""")


def beat_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of the 2015-2019 yearly series of every pair of valid beats
    (NULL when either series is constant)."""
    ser = S.dense_series(_beats_in(spark, folder, 2015, 2019), ["beat"], S.year_index(F.col("yr"), 2015), 5)
    out = CR.all_pair_correlations(ser, "beat")
    return out.select(F.col("key_a").alias("beat_a"), F.col("key_b").alias("beat_b"), "r")


_PAIRS_SQL = """
s AS (SELECT beat, yr, count(*) AS n FROM {src} WHERE yr BETWEEN 2015 AND 2019 GROUP BY beat, yr),
b AS (SELECT DISTINCT beat FROM s),
y AS ({years}),
g AS (SELECT b.beat, y.yr, coalesce(s.n, 0) AS n FROM b CROSS JOIN y LEFT JOIN s ON s.beat = b.beat AND s.yr = y.yr),
p AS (
  SELECT x.beat AS beat_a, z.beat AS beat_b,
    CASE WHEN var_pop(x.n) > 0 AND var_pop(z.n) > 0 THEN corr(x.n, z.n) END AS r
  FROM g x JOIN g z ON x.yr = z.yr AND x.beat < z.beat GROUP BY x.beat, z.beat)"""

BEAT_CORRELATION_MATRIX_SQL = with_current(
    "SELECT beat_a, beat_b, r FROM p",
    _PAIRS_SQL.format(src=_BEATS_T_SQL, years="SELECT unnest(range(2015, 2020)) AS yr"),
)


def _ranked(pairs: DataFrame) -> DataFrame:
    return pairs.select("rank", F.col("key_a").alias("beat_a"), F.col("key_b").alias("beat_b"), "r")


def beat_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The 300 beat pairs whose yearly 2015-2019 counts correlate most.

    Series run over the years of the range that have any such incident; the
    ranked pairs are written as CSV, one column per beat."""
    out = pair_correlation_ranking(timed(spark, folder))
    path = scratch_path(spark, "beat_pair_correlation")
    write_csv_report(out, path, ["rank"])
    return read_csv_report(spark, path, out.schema)


def pair_correlation_ranking(timed_df: DataFrame, first: int = 2015, last: int = 2019, k: int = 300) -> DataFrame:
    """Top-k valid-beat pairs by Pearson r of yearly counts over the years of
    the range that have incidents. The observed years are at most
    last - first + 1 values."""
    rows = valid_beat_rows(timed_df).where(F.col("yr").between(first, last))
    cells = materialize(S.cell_counts(rows, ["beat"], S.year_index(F.col("yr"), first)))
    keep = sorted(r[0] for r in cells.select("_p").distinct().collect())
    ser = S.series_from_cells(cells, ["beat"], last - first + 1)
    ser = ser.withColumn("series", F.filter("series", lambda x, i: i.isin(keep)))
    return _ranked(CR.top_correlated_pairs(ser, "beat", k))


BEAT_PAIR_CORRELATION_SQL = with_current(
    """SELECT CAST(row_number() OVER (ORDER BY round(r, 9) DESC, beat_a, beat_b) AS INTEGER) AS rank, beat_a, beat_b, r
FROM p WHERE r IS NOT NULL QUALIFY rank <= 300""",
    _PAIRS_SQL.format(src=_BEATS_T_SQL, years="SELECT DISTINCT yr FROM s"),
)


def monthly_correlated_beats(spark: SparkSession, folder: str) -> DataFrame:
    """The 300 beat pairs whose 60 monthly counts over 2015-2019 correlate most."""
    rows = _beats_in(spark, folder, 2015, 2019)
    ser = S.dense_series(rows, ["beat"], S.month_index(F.col("ts"), 2015), 60)
    return _ranked(CR.top_correlated_pairs(ser, "beat", 300))


MONTHLY_CORRELATED_BEATS_SQL = with_current(
    """SELECT CAST(row_number() OVER (ORDER BY round(r, 9) DESC, beat_a, beat_b) AS INTEGER) AS rank, beat_a, beat_b, r
FROM p WHERE r IS NOT NULL QUALIFY rank <= 300""",
    f"""
s AS (SELECT beat, (yr - 2015) * 12 + mon - 1 AS m, count(*) AS n FROM {_BEATS_T_SQL}
      WHERE yr BETWEEN 2015 AND 2019 GROUP BY 1, 2),
b AS (SELECT DISTINCT beat FROM s),
g AS (SELECT b.beat, mm.m, coalesce(s.n, 0) AS n FROM b CROSS JOIN (SELECT unnest(range(60)) AS m) mm
      LEFT JOIN s ON s.beat = b.beat AND s.m = mm.m),
p AS (SELECT x.beat AS beat_a, z.beat AS beat_b,
        CASE WHEN var_pop(x.n) > 0 AND var_pop(z.n) > 0 THEN corr(x.n, z.n) END AS r
      FROM g x JOIN g z ON x.m = z.m AND x.beat < z.beat GROUP BY 1, 2)""",
)


def year_over_year_beat_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid beat's yearly count 2001-2020 with the previous year's
    count, the change, and its rank by change within the year."""
    ser = S.all_key_series(valid_beat_rows(timed(spark, folder)), ["beat"], S.year_index(F.col("yr"), 2001), 20)
    s = F.col("series")
    gen = F.transform(
        F.sequence(F.lit(0), F.lit(19)),
        lambda i: F.struct(
            (i + 2001).cast("int").alias("year"), s[i].alias("n"),
            F.when(i > 0, s[i - 1]).alias("prev_n"),
        ),
    )
    long = ser.select("beat", F.inline(gen)).withColumn("change", F.col("n") - F.col("prev_n"))
    ranked = PN.rank_within(long, "year", [F.col("change").desc(), F.col("beat").asc()], "rank_up")
    return ranked.withColumn("rank_up", F.when(F.col("year") > 2001, F.col("rank_up")))


YEAR_OVER_YEAR_BEAT_CHANGE_SQL = with_current(
    """SELECT beat, year, n, prev_n, n - prev_n AS change,
  CASE WHEN year > 2001 THEN CAST(row_number() OVER (PARTITION BY year ORDER BY n - prev_n DESC, beat) AS INTEGER) END AS rank_up
FROM l""",
    f"""
s AS (SELECT beat, yr, count(*) AS n FROM {_BEATS_T_SQL} GROUP BY 1, 2),
b AS (SELECT DISTINCT beat FROM {_BEATS_T_SQL}),
g AS (SELECT b.beat, CAST(y.y AS INTEGER) AS year, coalesce(s.n, 0) AS n
      FROM b CROSS JOIN (SELECT unnest(range(2001, 2021)) AS y) y LEFT JOIN s ON s.beat = b.beat AND s.yr = y.y),
l AS (SELECT *, lag(n) OVER (PARTITION BY beat ORDER BY year) AS prev_n FROM g)""",
)


def beat_weekly_anomalies(spark: SparkSession, folder: str, history: int = 8, threshold: float = 3.0) -> DataFrame:
    """Beat-weeks whose count is at least ``threshold`` population standard
    deviations above the mean of the beat's previous ``history`` weeks.

    Each beat's weekly series is dense over the calendar, so the trailing
    window runs over a partition bounded by the calendar length. The test
    uses exact integer sums (h * n - S >= 0 and (h * n - S)^2 >= t^2 (h Q - S^2)),
    so no rounding decides a borderline week."""
    cells = weekly_cells(valid_beat_rows(timed(spark, folder)), ["beat"])
    bounds = calendar_bounds(cells)
    empty = "beat string, week_start date, n bigint, mean_8 double, std_8 double, z double"
    if bounds is None:
        return spark.createDataFrame([], empty)
    first, last = bounds
    weeks = (last - first).days // 7 + 1
    if weeks <= history:
        return spark.createDataFrame([], empty)
    ser = weekly_series(cells, ["beat"], first, weeks)
    long = ser.select("beat", F.posexplode("series").alias("i", "n"))
    w = Window.partitionBy("beat").orderBy("i").rowsBetween(-history, -1)
    h = history
    stats = long.select(
        "beat", "i", "n", F.sum("n").over(w).alias("s"), F.sum(F.col("n") * F.col("n")).over(w).alias("q"),
    ).where(F.col("i") >= h)
    spread = F.col("q") * h - F.col("s") * F.col("s")      # h^2 * variance
    lead = F.col("n") * h - F.col("s")                     # h * (n - mean)
    keep = (spread > 0) & (lead >= 0) & (lead * lead >= F.lit(threshold * threshold) * spread)
    return stats.where(keep).select(
        "beat",
        F.date_add(F.lit(first), (F.col("i") * 7).cast("int")).alias("week_start"),
        "n",
        (F.col("s") / h).alias("mean_8"),
        (F.sqrt(spread.cast("double")) / h).alias("std_8"),
        F.try_divide(lead.cast("double"), F.sqrt(spread.cast("double"))).alias("z"),
    )


def approx_weekly_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of each valid beat's zero-filled weekly count."""
    return SM.weekly_quantiles(timed(spark, folder))


def approx_distinct_blocks_by_beat_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct blocks per valid beat and year (HyperLogLog++)."""
    rows = valid_beat_rows(timed(spark, folder)).withColumn("year", F.col("yr"))
    return SM.approx_distinct_per(rows, ["beat", "year"], "block").withColumnRenamed("_d", "blocks")


EXACT_DISTINCT_BLOCKS_BY_BEAT_YEAR_SQL = with_current(f"""
SELECT beat, yr AS year, count(DISTINCT block) AS blocks FROM {_BEATS_T_SQL} GROUP BY beat, yr""")



BEAT_WEEKLY_ANOMALIES_SQL = with_current(
    """SELECT beat, week_start, n, s / 8.0 AS mean_8, sqrt(8 * q - s * s) / 8.0 AS std_8, (8 * n - s) / sqrt(8 * q - s * s) AS z
FROM (SELECT *, sum(n) OVER w AS s, sum(n * n) OVER w AS q, row_number() OVER (PARTITION BY beat ORDER BY week_start) AS r
      FROM g WINDOW w AS (PARTITION BY beat ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
WHERE r > 8 AND 8 * q - s * s > 0 AND 8 * n - s >= 0 AND (8 * n - s) * (8 * n - s) >= 9 * (8 * q - s * s)""",
    f"""
v AS (SELECT beat, CAST(date_trunc('week', day) AS DATE) AS ws FROM {_BEATS_T_SQL}),
bounds AS (SELECT min(ws) AS lo, max(ws) AS hi FROM v),
cal AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS ws FROM bounds),
g AS (SELECT b.beat, cal.ws AS week_start, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT beat FROM v) b CROSS JOIN cal
      LEFT JOIN (SELECT beat, ws, count(*) AS n FROM v GROUP BY ALL) c ON c.beat = b.beat AND c.ws = cal.ws)""",
)
