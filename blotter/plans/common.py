"""Shared inputs of the jobs, and SQL fragments of their reference queries.

Every job takes a folder holding the incident tables. The SQL fragments state
the same inputs in portable SQL (DuckDB dialect) over views named after the
tables; the reference queries built from them are what the tests compare each
job against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.current import current_incidents, timed_incidents
from blotter.sources.tables import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current incidents, readable time or not."""
    return current_incidents(tables(spark, folder).extract())


def timed(spark: SparkSession, folder: str) -> DataFrame:
    """Current incidents whose occurrence time can be read."""
    return timed_incidents(tables(spark, folder).extract())


# Readable times: MM/dd/yyyy hh:mm:ss AM|PM, with every position fixed.
TIME_PATTERN_SQL = r"\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"


def parse_time_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{TIME_PATTERN_SQL}') "
        f"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
    )


_TEXT_FIELDS = (
    "case_number", "occurred", "block", "iucr", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "year", "updated_on", "latitude", "longitude",
)

VIOLENT_SQL = (
    "('0110','0130','0261','0262','0263','0264','0265','0266','0271','0272','0273','0274','0275',"
    "'0281','0291','0312','0313','031A','031B','0320','0325','0326','0330','0331','0334','0337',"
    "'033A','033B','0340','1753','1754')"
)
TRUE_SQL = "('true','t','yes','y','1')"
FALSE_SQL = "('false','f','no','n','0')"

# CTEs: cur = current incidents (every field merged, ts parsed);
# t = those with a readable time, with day, yr, mon and violent.
CURRENT_CTES_SQL = f"""
_e AS (SELECT *, {parse_time_sql('updated_on')} AS _u FROM incident_extract),
_m AS (SELECT incident_id, max(_u) AS _u FROM _e GROUP BY incident_id),
_c AS (
  SELECT _e.incident_id, max(_e._u) AS updated_ts,
  {", ".join(f"max(_e.{f}) AS {f}" for f in _TEXT_FIELDS)}
  FROM _e JOIN _m ON _e.incident_id = _m.incident_id AND _e._u IS NOT DISTINCT FROM _m._u
  GROUP BY _e.incident_id
),
cur AS (
  SELECT *, {parse_time_sql('occurred')} AS ts,
  CASE WHEN iucr IN {VIOLENT_SQL} THEN 1 ELSE 0 END AS violent,
  coalesce(lower(trim(arrest)) IN {TRUE_SQL}, false) AS is_arrest
  FROM _c
),
t AS (
  SELECT *, CAST(ts AS DATE) AS day, CAST(year(ts) AS INTEGER) AS yr, CAST(month(ts) AS INTEGER) AS mon
  FROM cur WHERE ts IS NOT NULL
)"""


def with_current(body: str, ctes: str = "") -> str:
    """A reference query over the current-incident CTEs, plus ``ctes``."""
    extra = f",\n{ctes.strip().lstrip(',')}" if ctes.strip() else ""
    return f"WITH {CURRENT_CTES_SQL}{extra}\n{body}"


def p_value_sql(t: str, df: str) -> str:
    """Two-sided Student t p-value for integer df, as a closed-form series:
    for even df, 1 - sin(a) * sum_k c_k cos(a)^(2k); for odd df,
    1 - (2 / pi) * (a + sin(a) * sum_k d_k cos(a)^(2k+1)), with a = atan(|t| / sqrt(df))."""
    sin = f"(abs({t}) / sqrt({df} + {t} * {t}))"
    lncos = f"(0.5 * ln({df} / ({df} + {t} * {t})))"
    even = (
        f"(1 - {sin} * list_sum(list_transform(range(0, CAST({df} / 2 AS BIGINT)), "
        f"lambda k: exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1) + 2 * k * {lncos}))))"
    )
    odd = (
        f"(1 - 2 / pi() * (atan(abs({t}) / sqrt({df})) + {sin} * coalesce(list_sum(list_transform("
        f"range(0, CAST(({df} - 1) / 2 AS BIGINT)), "
        f"lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5) + (2 * k + 1) * {lncos}))), 0)))"
    )
    return f"CASE WHEN {t} IS NULL OR {df} < 1 THEN NULL WHEN CAST({df} AS BIGINT) % 2 = 0 THEN {even} ELSE {odd} END"


def ttest_sql(inner: str, by: str = "") -> str:
    """Wrap a query giving (by, n1, n2, mean_diff, t, df) with the p column."""
    sel = f"{by}, " if by else ""
    return f"SELECT {sel}n1, n2, mean_diff, t, df, {p_value_sql('t', 'df')} AS p FROM ({inner})"
