"""Readers for the incident tables, each with a declared schema.

Declaring the schema keeps every text field as text (a code such as ``0110``
must not become the number 110) and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()

# Fields of the incident export, in export order.
EXTRACT_FIELDS = (
    ("incident_id", L), ("case_number", S), ("occurred", S), ("block", S), ("iucr", S),
    ("primary_type", S), ("description", S), ("location_description", S), ("arrest", S),
    ("domestic", S), ("beat", S), ("district", S), ("ward", S), ("community_area", S),
    ("fbi_code", S), ("x_coordinate", D), ("y_coordinate", D), ("year", S),
    ("updated_on", S), ("latitude", D), ("longitude", D),
)
EXTRACT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EXTRACT_FIELDS])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", S), T.StructField("line_no", I), T.StructField("line", S),
])

CODE_SCHEMA = T.StructType([
    T.StructField("iucr", S), T.StructField("primary_type", S), T.StructField("description", S),
    T.StructField("index_code", S), T.StructField("active", B), T.StructField("fbi_code", S),
])

BEAT_SCHEMA = T.StructType([
    T.StructField("beat", S), T.StructField("district", S), T.StructField("sector", S),
    T.StructField("area_sq_km", D),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The incident export: one row per exported record version, all text."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the daily delta CSV files, keyed by (file_name, line_no)."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """The offence-code table, one row per code."""
    return spark.read.schema(CODE_SCHEMA).parquet(path)


def read_beats(spark: SparkSession, path: str) -> DataFrame:
    """The patrol-beat table, one row per beat."""
    return spark.read.schema(BEAT_SCHEMA).parquet(path)


class Tables:
    """The four incident tables found in one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def extract(self) -> DataFrame:
        return read_extract(self.spark, table_path(self.folder, "incident_extract"))

    def feed_lines(self) -> DataFrame:
        return read_feed_lines(self.spark, table_path(self.folder, "incident_feed_lines"))

    def codes(self) -> DataFrame:
        return read_codes(self.spark, table_path(self.folder, "iucr_codes"))

    def beats(self) -> DataFrame:
        return read_beats(self.spark, table_path(self.folder, "beat_areas"))


# Header names of the export when it is delivered as CSV, in column order;
# the delta files use the same names plus a trailing Location.
EXPORT_CSV_HEADER = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude",
)


def read_export_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The fields of an export delivered as CSV files with one header line
    each, as text under the export's column names.

    The header names the 21 fields in order and may add Location, which is
    dropped. The schema is declared, never inferred, so a code such as 0110
    keeps its zero. Quotes and line breaks inside fields are honoured; an
    empty field is NULL. A record may then span lines, so one task reads each
    whole file. With ``line_breaks=False`` the caller states that no field holds
    a line break, and many tasks share a large file.
    """
    header = spark.read.option("header", "true").csv(path).columns
    names = [*EXPORT_CSV_HEADER, "Location"][:max(len(header), len(EXPORT_CSV_HEADER))]
    raw = (
        spark.read.schema(T.StructType([T.StructField(name, S) for name in names]))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # An unquoted empty field is NULL and a quoted "" is empty text.
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .csv(path)
    )
    return raw.select(*(F.col(f"`{header}`").alias(name) for (name, _), header in zip(EXTRACT_FIELDS, EXPORT_CSV_HEADER)))


def read_export_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The export delivered as CSV, typed like the Parquet export."""
    text = read_export_csv_text(spark, path, line_breaks)
    return text.select(*((F.col(name).try_cast(kind) if kind != S else F.col(name)).alias(name) for name, kind in EXTRACT_FIELDS))


def read_export(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """The incident export from ``parquet`` or ``csv`` files, or from ``csv-lines``: CSV whose fields hold no line breaks."""
    readers = {"parquet": read_extract, "csv": read_export_csv, "csv-lines": partial(read_export_csv, line_breaks=False)}
    return readers[file_format](spark, path)
