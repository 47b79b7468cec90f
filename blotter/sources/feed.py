"""Parse and validate the raw lines of the daily delta CSV files.

A line is valid when it splits into exactly 22 fields, its ID is ASCII
digits and both its Date and Updated On read as ``MM/dd/yyyy hh:mm:ss AM|PM``.
Header lines and empty lines are skipped; every other line is invalid and
goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csvline import with_fields
from blotter.functions.values import empty_to_null, parse_wall_clock, read_flag

# Header of every delta file: the export's 21 fields plus Location.
HEADER_FIELDS = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
)
HEADER_TEXT = ",".join(HEADER_FIELDS)
FIELD_COUNT = len(HEADER_FIELDS)

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Typed record columns, in output order.
RECORD_COLUMNS = (
    "incident_id", "case_number", "occurred", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area",
    "fbi_code", "x_coordinate", "y_coordinate", "year", "updated_on", "latitude", "longitude",
)


def file_day(file_name: str | Column) -> Column:
    """The date written in a delta file name after ``delta_``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"^delta_(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def field(i: int) -> Column:
    """Field i (0-based) of the ``fields`` column; NULL past the end."""
    return F.get(F.col("fields"), i)


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``fields``, ``n_fields``, ``kind`` (header, blank, valid, invalid)
    and ``reason`` (NULL unless invalid)."""
    split = with_fields(lines).withColumn("n_fields", F.size("fields"))
    id_ok = F.coalesce(field(0).rlike(r"^[0-9]+\z") & field(0).try_cast("bigint").isNotNull(), F.lit(False))
    date_ok = parse_wall_clock(field(2)).isNotNull()
    upd_ok = parse_wall_clock(field(18)).isNotNull()
    n = F.col("n_fields")
    kind = (
        F.when(F.col("line") == HEADER_TEXT, "header")
        .when(F.col("line") == "", "blank")
        .when((n == FIELD_COUNT) & id_ok & date_ok & upd_ok, "valid")
        .otherwise("invalid")
    )
    reason = (
        F.when(n != FIELD_COUNT, F.concat(F.lit("field count "), n.cast("string")))
        .when(~id_ok, "ID is not an integer")
        .when(~date_ok, "Date unreadable")
        .when(~upd_ok, "Updated On unreadable")
    )
    out = split.withColumn("kind", kind)
    return out.withColumn("reason", F.when(F.col("kind") == "invalid", reason))


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor the header, with their fields."""
    kept = with_fields(lines.where((F.col("line") != "") & (F.col("line") != HEADER_TEXT)))
    return kept.select("file_name", "line_no", "fields", F.size("fields").alias("n_fields"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their fields: file_name, line_no, line, fields."""
    return classify(lines).where(F.col("kind") == "valid").select("file_name", "line_no", "line", "fields")


def first_copies(valid: DataFrame) -> DataFrame:
    """Each distinct valid line text once, at its smallest (file_name, line_no).

    Identical texts meet in one aggregation with map-side combine, so a line
    redelivered many times is folded before the shuffle.
    """
    firsts = valid.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return firsts.select(F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"), "line")


def _number(c: Column) -> Column:
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def record_text(split: DataFrame) -> DataFrame:
    """The 21 record fields as text (Location dropped), named like the export
    columns, plus file_name and line_no. ``incident_id`` is a bigint."""
    names = [c for c in RECORD_COLUMNS]
    cols = [field(0).try_cast("bigint").alias("incident_id")]
    cols += [field(i).alias(names[i]) for i in range(1, len(names))]
    return split.select("file_name", "line_no", *cols)


def type_record(text: DataFrame) -> DataFrame:
    """Typed incident record from the text fields: times parsed, flags read,
    year and coordinates numeric, empty text NULL."""
    out = []
    for name in RECORD_COLUMNS:
        c = F.col(name)
        if name == "incident_id":
            out.append(c)
        elif name in ("occurred", "updated_on"):
            out.append(parse_wall_clock(c).alias(name))
        elif name in ("arrest", "domestic"):
            out.append(read_flag(c).alias(name))
        elif name == "year":
            out.append(F.when(c.rlike(r"^\d{4}\z"), c.try_cast("int")).alias(name))
        elif name in ("x_coordinate", "y_coordinate", "latitude", "longitude"):
            c = c if dict(text.dtypes)[name] == "string" else c.cast("string")
            out.append(_number(c).alias(name))
        else:
            out.append(empty_to_null(c).alias(name))
    keep = [c for c in text.columns if c not in RECORD_COLUMNS]
    return text.select(*keep, *out)


def ingest_records(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, each distinct line text once at its
    smallest (file_name, line_no)."""
    firsts = first_copies(valid_lines(lines).select("file_name", "line_no", "line"))
    return type_record(record_text(with_fields(firsts)))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines: file_name, line_no, line, reason."""
    return classify(lines).where(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


def valid_versions_text(lines: DataFrame) -> DataFrame:
    """Every valid line as record text with its ``updated_ts`` (all copies)."""
    rec = record_text(valid_lines(lines))
    return rec.withColumn("updated_ts", parse_wall_clock("updated_on"))
