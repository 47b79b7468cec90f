"""Export hygiene: typing, deduplication, validation reports, code and beat
audits, class flags and a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.values import parse_wall_clock, read_flag
from blotter.operators import quality as Q
from blotter.operators import sampling as SM
from blotter.operators.current import dedup_with_counts
from blotter.plans.common import (
    CURRENT_CTES_SQL, FALSE_SQL, TRUE_SQL, VIOLENT_SQL, current, parse_time_sql, tables, timed, with_current,
)
from blotter.session import scratch_path


def incident_extract_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row typed: parsed time, calendar parts, flags. The number
    of rows whose time cannot be read is counted from that column alone and
    recorded."""
    typed = Q.type_extract(tables(spark, folder).extract())
    unreadable = typed.agg(F.lit("unreadable_occurred").alias("metric"), F.count_if(F.col("occurred").isNull()).alias("rows"))
    unreadable.write.parquet(scratch_path(spark, "typed_extract_counts"))
    return typed


def _flag_sql(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) IN {TRUE_SQL} THEN true WHEN lower(trim({c})) IN {FALSE_SQL} THEN false END"


INCIDENT_EXTRACT_TYPING_SQL = f"""
SELECT incident_id, ts AS occurred, CAST(ts AS DATE) AS day, CAST(year(ts) AS INTEGER) AS year,
  CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(date_trunc('week', ts) AS DATE) AS week_start, {parse_time_sql('updated_on')} AS updated_on,
  {_flag_sql('arrest')} AS arrest, {_flag_sql('domestic')} AS domestic, block, beat, ward
FROM (SELECT *, {parse_time_sql('occurred')} AS ts FROM incident_extract)"""


def incident_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per incident with its version and copy counts,
    written as the incident table."""
    d = dedup_with_counts(tables(spark, folder).extract())
    out = d.select(
        "incident_id",
        parse_wall_clock("occurred").alias("occurred"),
        "block", "iucr", read_flag("arrest").alias("arrest"), "beat", "ward",
        F.col("updated_ts").alias("updated_on"), "versions", "copies",
    )
    path = scratch_path(spark, "incident_table")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INCIDENT_DEDUP_LATEST_SQL = f"""WITH {CURRENT_CTES_SQL},
cnt AS (SELECT incident_id, count(*) AS copies, count(DISTINCT incident_extract) AS versions
        FROM incident_extract GROUP BY incident_id)
SELECT cur.incident_id, ts AS occurred, block, iucr, {_flag_sql('arrest')} AS arrest, beat, ward,
  updated_ts AS updated_on, versions, copies
FROM cur JOIN cnt ON cur.incident_id = cnt.incident_id"""


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty texts and invalid values per checked export column;
    written with the run time."""
    tb = tables(spark, folder)
    path = scratch_path(spark, "data_quality_report")
    Q.quality_report(tb.extract(), tb.codes()).withColumn("run_at", F.localtimestamp()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("run_at")


def _quality_rule_sql(name: str) -> str:
    rules = {
        "occurred": f"{parse_time_sql('occurred')} IS NOT NULL",
        "updated_on": f"{parse_time_sql('updated_on')} IS NOT NULL",
        "arrest": f"lower(trim(arrest)) IN {TRUE_SQL} OR lower(trim(arrest)) IN {FALSE_SQL}",
        "domestic": f"lower(trim(domestic)) IN {TRUE_SQL} OR lower(trim(domestic)) IN {FALSE_SQL}",
        "beat": "regexp_full_match(beat, '[0-9]{4}')",
        "ward": "regexp_full_match(ward, '[1-9]|[1-4][0-9]|50')",
        "community_area": "regexp_full_match(community_area, '[1-9]|[1-6][0-9]|7[0-7]')",
        "iucr": "c.iucr IS NOT NULL",
        "year": f"CASE WHEN {parse_time_sql('occurred')} IS NOT NULL "
                f"THEN year = lpad(CAST(year({parse_time_sql('occurred')}) AS VARCHAR), 4, '0') "
                "ELSE regexp_full_match(year, '[0-9]{4}') END",
        "latitude": "true",
    }
    rule = rules[name]
    empty = "false" if name == "latitude" else f"e.{name} = ''"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE e.{name} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE e.{name} IS NOT NULL AND {empty}) AS empties, "
        f"count(*) FILTER (WHERE e.{name} IS NOT NULL AND NOT ({empty}) AND NOT coalesce({rule}, false)) AS invalid "
        "FROM incident_extract e LEFT JOIN iucr_codes c ON e.iucr = c.iucr"
    )


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _quality_rule_sql(n) for n in (
        "occurred", "updated_on", "arrest", "domestic", "beat", "ward", "community_area", "iucr", "year", "latitude",
    )
)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows failing a check, with every failed check named; the
    quarantined and clean rows are written to their own tables."""
    tb = tables(spark, folder)
    return split_invalid_rows(spark, tb.extract(), tb.codes(), scratch_path(spark, "validated"))


def split_invalid_rows(spark: SparkSession, extract: DataFrame, codes: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows that pass every check to ``out_dir``/incidents and the
    others, with their failed checks, to ``out_dir``/quarantine; returns the
    quarantine table, which may be empty."""
    bad = Q.quarantined(extract, codes)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    Q.clean_rows(extract, codes).write.mode("overwrite").parquet(f"{out_dir}/incidents")
    return spark.read.schema(bad.schema).parquet(f"{out_dir}/quarantine")


QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT incident_id, occurred, arrest, beat, iucr, reasons FROM (
  SELECT e.*, list_filter([
      CASE WHEN NOT coalesce({parse_time_sql('occurred')} IS NOT NULL, false) THEN 'occurred' END,
      CASE WHEN NOT coalesce(lower(trim(arrest)) IN {TRUE_SQL} OR lower(trim(arrest)) IN {FALSE_SQL}, false) THEN 'arrest' END,
      CASE WHEN NOT coalesce(regexp_full_match(beat, '[0-9]{{4}}'), false) THEN 'beat' END,
      CASE WHEN c.iucr IS NULL THEN 'iucr' END], lambda x: x IS NOT NULL) AS reasons
  FROM incident_extract e LEFT JOIN iucr_codes c ON e.iucr = c.iucr)
WHERE len(reasons) > 0"""


def unknown_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Export codes missing from the code table, and whether trimming and
    upper-casing would match them."""
    tb = tables(spark, folder)
    return Q.unknown_codes(tb.extract(), tb.codes())


UNKNOWN_CODE_AUDIT_SQL = """
SELECT u.iucr, u.n, upper(trim(u.iucr)) AS cleaned, c.iucr IS NOT NULL AS matches_cleaned, c.primary_type
FROM (SELECT iucr, count(*) AS n FROM incident_extract WHERE iucr IS NOT NULL
      AND iucr NOT IN (SELECT iucr FROM iucr_codes) GROUP BY iucr) u
LEFT JOIN iucr_codes c ON c.iucr = upper(trim(u.iucr))"""


def unmapped_beat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Incident beats missing from the beat table, and unused listed beats."""
    return Q.unmapped_beats(current(spark, folder), tables(spark, folder).beats())


UNMAPPED_BEAT_AUDIT_SQL = with_current("""
SELECT 'unlisted' AS kind, beat, count(*) AS n FROM cur
WHERE beat IS NULL OR beat NOT IN (SELECT beat FROM beat_areas) GROUP BY beat
UNION ALL
SELECT 'unused', beat, 0 FROM beat_areas WHERE beat NOT IN (SELECT beat FROM cur WHERE beat IS NOT NULL)""")


def incident_class_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per current incident: violent flag, typed arrest, index code and
    category from the code table."""
    return Q.class_flags(current(spark, folder), tables(spark, folder).codes())


INCIDENT_CLASS_FLAGS_SQL = with_current(f"""
SELECT cur.incident_id, cur.iucr, CASE WHEN cur.iucr IN {VIOLENT_SQL} THEN 1 ELSE 0 END AS violent,
  {_flag_sql('cur.arrest')} AS arrest, c.index_code, c.primary_type AS category
FROM cur LEFT JOIN iucr_codes c ON cur.iucr = c.iucr""")


def stratified_year_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of timed current incidents; each is kept
    independently, so every occurrence year is sampled at the same rate."""
    t = timed(spark, folder).select("incident_id", F.col("yr").alias("year"), "block", "beat")
    return SM.bernoulli_sample(t, "incident_id", fraction, seed)

