"""Clusters of incidents in space and time: monthly hot spots and burglaries
that follow others close by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import spacetime as ST
from blotter.plans.common import timed, with_current

HALF_MILE = 2640


def space_time_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-spot score of every half-mile square with incidents and every month
    of 2001-2020."""
    return ST.hot_spots(timed(spark, folder), HALF_MILE, 2001, 2020)


SPACE_TIME_HOTSPOTS_SQL = with_current(
    """SELECT grid_col, grid_row, CAST(DATE '2001-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS month_start, n,
  (s - mean * w) / nullif(sqrt(var * (cells * w - w * w) / (cells - 1)), 0) AS z
FROM near, (SELECT avg(n) AS mean, var_pop(n) AS var, CAST(count(*) AS DOUBLE) AS cells FROM cells)""",
    f"""
p AS (SELECT CAST(floor(x_coordinate / {HALF_MILE}) AS BIGINT) AS grid_col, CAST(floor(y_coordinate / {HALF_MILE}) AS BIGINT) AS grid_row,
        (yr - 2001) * 12 + mon - 1 AS m
      FROM t WHERE yr BETWEEN 2001 AND 2020 AND isfinite(x_coordinate) AND isfinite(y_coordinate)),
cells AS (SELECT q.grid_col, q.grid_row, i.m, coalesce(k.n, 0) AS n
          FROM (SELECT DISTINCT grid_col, grid_row FROM p) q CROSS JOIN (SELECT unnest(range(240)) AS m) i
          LEFT JOIN (SELECT grid_col, grid_row, m, count(*) AS n FROM p GROUP BY ALL) k
            ON k.grid_col = q.grid_col AND k.grid_row = q.grid_row AND k.m = i.m),
steps AS (SELECT unnest([-1, 0, 1]) AS d),
near AS (SELECT a.grid_col, a.grid_row, a.m, any_value(a.n) AS n, sum(b.n) AS s, count(*) AS w
         FROM (SELECT cells.*, grid_col + e.d AS c, grid_row + f.d AS r, m + g.d AS o FROM cells, steps e, steps f, steps g) a
         JOIN cells b ON b.grid_col = a.c AND b.grid_row = a.r AND b.m = a.o
         GROUP BY a.grid_col, a.grid_row, a.m)""",
)


def burglary_near_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For each burglary, the burglaries of the 14 days before it within 1,000
    feet."""
    return ST.near_repeats(timed(spark, folder).where(F.col("primary_type") == "BURGLARY"), feet=1000, days=14)


BURGLARY_NEAR_REPEATS_SQL = with_current(
    """SELECT a.incident_id, a.ts AS occurred, count(b.incident_id) AS near_before, max(b.ts) AS previous_at
FROM b a LEFT JOIN b ON b.ts < a.ts AND b.ts >= a.ts - INTERVAL 336 HOUR
  AND (a.x_coordinate - b.x_coordinate) ** 2 + (a.y_coordinate - b.y_coordinate) ** 2 <= 1000000
GROUP BY a.incident_id, a.ts""",
    "b AS (SELECT * FROM t WHERE primary_type = 'BURGLARY' AND isfinite(x_coordinate) AND isfinite(y_coordinate))",
)
