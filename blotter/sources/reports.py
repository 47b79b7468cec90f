"""Report sinks: chart tables, ranked CSV reports and labelled metrics.

CSV is written with one header line, double-quote quoting with doubled quotes
inside, no trimming of spaces, NULL as an unquoted empty field and empty text
as ``""``, so a report reads back exactly with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import scratch_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is the parser's null value and a quoted one
# its empty value; Spark then turns every field equal to ``nullValue`` into
# NULL. A control character that report text never holds stands for the
# unquoted empty field, so only it becomes NULL and ``""`` stays empty text.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_csv_report(df: DataFrame, path: str, order: list[str] | None = None, single_file: bool = True) -> None:
    """Replace the report at ``path`` with ``df`` as CSV.

    Summaries are small, so by default they are written sorted into one file;
    large outputs should pass ``single_file=False``.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv_report`` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def publish_chart(spark: SparkSession, df: DataFrame, name: str, order: list[str], path: str | None = None) -> DataFrame:
    """Write a chart table ordered by ``order`` and return it as read back."""
    path = path or scratch_path(spark, name)
    write_csv_report(df, path, order)
    return read_csv_report(spark, path, df.schema)


def metrics_long(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Labelled metrics: one (keys, metric, value) row per numeric column."""
    keys = list(keys or [])
    values = [c for c in df.columns if c not in keys]
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in values])
    return cast.unpivot(keys, values, "metric", "value")


def write_metrics(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Write ``df`` as labelled (metric, value) rows."""
    write_csv_report(metrics_long(df, keys), path, [*(keys or []), "metric"])
