"""Location rankings and panels: top blocks, concentration, heavy hitters,
the block-year panel and the ranked CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.values import wall_clock_literal
from blotter.operators import panels as PN
from blotter.operators import ranking as R
from blotter.plans.common import timed, with_current
from blotter.session import scratch_path
from blotter.sources.reports import read_csv_report, write_csv_report

TOP_BLOCKS_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("block", T.StringType()), T.StructField("n", T.LongType()),
])


def top_blocks(timed_df: DataFrame, first_year: int = 2017, last_year: int = 2019, k: int = 10) -> DataFrame:
    """The k blocks with most incidents whose time lies in the year range."""
    lo = wall_clock_literal(f"{first_year:04d}-01-01 00:00:00")
    hi = wall_clock_literal(f"{last_year + 1:04d}-01-01 00:00:00")
    in_range = timed_df.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return R.top_k(in_range, "block", k)


def top_blocks_2017_2019(spark: SparkSession, folder: str) -> DataFrame:
    """Ten blocks with most incidents from 2017 through 2019, written as a
    ranked CSV report and returned as read back."""
    path = scratch_path(spark, "top_blocks_2017_2019")
    write_csv_report(top_blocks(timed(spark, folder)), path, ["rank"])
    return read_csv_report(spark, path, TOP_BLOCKS_SCHEMA)


TOP_BLOCKS_2017_2019_SQL = with_current("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, block ASC NULLS LAST) AS INTEGER) AS rank, block, n
FROM (SELECT block, count(*) AS n FROM t
      WHERE ts >= TIMESTAMP '2017-01-01 00:00:00' AND ts < TIMESTAMP '2020-01-01 00:00:00' GROUP BY block)
QUALIFY rank <= 10""")


def report_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The top-blocks report written as CSV and read back with its schema;
    equal to the computed rows, awkward block texts included."""
    return top_blocks_2017_2019(spark, folder)


REPORT_CSV_ROUNDTRIP_SQL = TOP_BLOCKS_2017_2019_SQL


def top_blocks_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ten blocks with most incidents in each year."""
    t = timed(spark, folder).withColumn("year", F.col("yr"))
    return R.top_k_per(t, "year", "block", 10)


TOP_BLOCKS_PER_YEAR_SQL = with_current("""
SELECT yr AS year, CAST(row_number() OVER (PARTITION BY yr ORDER BY n DESC, block ASC NULLS LAST) AS INTEGER) AS rank,
       block, n
FROM (SELECT yr, block, count(*) AS n FROM t GROUP BY yr, block)
QUALIFY rank <= 10""")


def hot_block_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: incidents, the busiest block and its share, and the share
    of the ten busiest blocks."""
    t = timed(spark, folder).withColumn("year", F.col("yr"))
    return R.concentration_per(t, "year", "block", 10)


HOT_BLOCK_SHARE_BY_YEAR_SQL = with_current("""
SELECT yr AS year, sum(n) AS total, max(block) FILTER (WHERE r = 1) AS top_block,
       max(n) FILTER (WHERE r = 1) AS top_n, max(n) FILTER (WHERE r = 1) / sum(n) AS top_share,
       sum(n) FILTER (WHERE r <= 10) / sum(n) AS top10_share
FROM (SELECT yr, block, n, row_number() OVER (PARTITION BY yr ORDER BY n DESC, block ASC NULLS LAST) AS r
      FROM (SELECT yr, block, count(*) AS n FROM t GROUP BY yr, block))
GROUP BY yr""")


def approx_heavy_hitter_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks holding at least one percent of all timed current incidents."""
    return R.heavy_hitters(timed(spark, folder), "block", 0.01)


APPROX_HEAVY_HITTER_BLOCKS_SQL = with_current("""
SELECT block, n AS est_n, total FROM (
  SELECT block, count(*) AS n, (SELECT count(*) FROM t) AS total FROM t WHERE block IS NOT NULL GROUP BY block)
WHERE n >= 0.01 * total""")


def block_year_dense_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every block with incidents in 2015-2019 × each of those
    years, 0 where none."""
    t = timed(spark, folder).where(F.col("block").isNotNull() & F.col("yr").between(2015, 2019))
    return PN.year_panel(t, "block", 2015, 2019)


BLOCK_YEAR_DENSE_PANEL_SQL = with_current("""
SELECT b.block, CAST(y.year AS INTEGER) AS year, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT block FROM t WHERE block IS NOT NULL AND yr BETWEEN 2015 AND 2019) b
CROSS JOIN (SELECT unnest(range(2015, 2020)) AS year) y
LEFT JOIN (SELECT block, yr, count(*) AS n FROM t WHERE block IS NOT NULL AND yr BETWEEN 2015 AND 2019 GROUP BY 1, 2) c
  ON c.block = b.block AND c.yr = y.year""")
