"""The nightly report batch: read the export once, write every summary
report to its own folder, and return one line per report.

The current incidents are computed once and stored as Parquet in the shared
folder; every report reads that table, so the export is scanned and merged a
single time and a lost executor never forces the merge to be redone.
Reports replace their folders, so a rerun never appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.operators import comparison as CP
from blotter.operators import profiles as P
from blotter.operators.current import timed_incidents
from blotter.plans.beats import pair_correlation_ranking
from blotter.plans.locations import top_blocks
from blotter.session import scratch_path, shared_dir
from blotter.sources.reports import metrics_long, read_csv_report, write_csv_report
from blotter.sources.tables import read_export

# Columns of the current incidents that the reports read.
REPORT_INPUT = ("ts", "day", "yr", "month", "arrest", "beat", "block", "ward")

REPORT_ORDER = {
    "monthly_seasonal_average": ["month"],
    "top_blocks_2017_2019": ["rank"],
    "beat_pair_correlation": ["rank"],
    "ward_term_rate_ttest": ["t"],
    "arrest_profile_month": ["month"],
    "arrest_profile_weekday": ["weekday"],
    "arrest_profile_hour": ["hour"],
}


def build_reports(timed: DataFrame, cutoff: dt.date = dt.date(2011, 5, 16), top_k: int = 10,
                  pairs_k: int = 300) -> dict[str, DataFrame]:
    """Every nightly report over timed current incidents, by name."""
    arrests = P.arrests(timed)
    return {
        "monthly_seasonal_average": P.seasonal_average(timed),
        "top_blocks_2017_2019": top_blocks(timed, 2017, 2019, top_k),
        "beat_pair_correlation": pair_correlation_ranking(timed, 2015, 2019, pairs_k),
        "ward_term_rate_ttest": CP.rate_ttest(timed, "ward", cutoff),
        "arrest_profile_month": P.month_profile(arrests),
        "arrest_profile_weekday": P.weekday_profile(arrests),
        "arrest_profile_hour": P.hour_profile(arrests),
    }


def run_nightly(spark: SparkSession, extract_path: str, out_dir: str, cutoff: dt.date = dt.date(2011, 5, 16),
                top_k: int = 10, pairs_k: int = 300, extract_format: str = "parquet") -> DataFrame:
    """Write each report to ``out_dir/<report>`` as CSV and return (report,
    n_rows). The t-test is also written as labelled metrics, beside its row."""
    stored = scratch_path(spark, "nightly_incidents")
    timed_incidents(read_export(spark, extract_path, extract_format)).select(*REPORT_INPUT).write.parquet(stored)
    timed = spark.read.parquet(stored)
    counts = []
    for name, df in build_reports(timed, cutoff, top_k, pairs_k).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if name == "ward_term_rate_ttest":
            write_csv_report(metrics_long(df), f"{path}_metrics", ["metric"])
        write_csv_report(df, path, REPORT_ORDER[name])
        counts.append((name, read_csv_report(spark, path, df.schema).count()))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def nightly_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly batch over the tables in ``folder``, written under the
    shared folder."""
    out = f"{shared_dir(spark)}/nightly_reports"
    return run_nightly(spark, f"{folder.rstrip('/')}/incident_extract.parquet", out)


def report_rows(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one written report back with its schema."""
    return read_csv_report(spark, f"{out_dir.rstrip('/')}/{name}", schema)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})"


def _nightly_sql() -> str:
    from blotter.plans import beats, calendar, locations, periods
    parts = {
        "monthly_seasonal_average": calendar.MONTHLY_SEASONAL_AVERAGE_SQL,
        "top_blocks_2017_2019": locations.TOP_BLOCKS_2017_2019_SQL,
        "beat_pair_correlation": beats.BEAT_PAIR_CORRELATION_SQL,
        "ward_term_rate_ttest": periods.WARD_TERM_RATE_TTEST_SQL,
        "arrest_profile_month": calendar.ARREST_PROFILE_MONTH_SQL,
        "arrest_profile_weekday": calendar.ARREST_PROFILE_WEEKDAY_SQL,
        "arrest_profile_hour": calendar.ARREST_PROFILE_HOUR_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(n, q) for n, q in parts.items())


NIGHTLY_REPORT_BATCH_SQL = _nightly_sql()
