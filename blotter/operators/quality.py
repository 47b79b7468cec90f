"""Typing and validation of the incident export.

Checks are column expressions evaluated in one pass. The only join is with
the offence-code table, whose file size tells Spark to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import (
    is_flag_text, iso_weekday, parse_wall_clock, read_flag, violent_flag, week_start,
)

def type_extract(extract: DataFrame) -> DataFrame:
    """Every export row typed, repeats kept."""
    ts = parse_wall_clock("occurred")
    day = F.to_date(ts)
    return extract.select(
        "incident_id",
        ts.alias("occurred"),
        day.alias("day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        iso_weekday(day).alias("weekday"),
        F.hour(ts).alias("hour"),
        week_start(day).alias("week_start"),
        parse_wall_clock("updated_on").alias("updated_on"),
        read_flag("arrest").alias("arrest"),
        read_flag("domestic").alias("domestic"),
        "block", "beat", "ward",
    )


def _with_code_match(extract: DataFrame, codes: DataFrame) -> DataFrame:
    lookup = codes.select(F.col("iucr").alias("_code")).distinct()
    joined = extract.join(lookup, extract["iucr"] == F.col("_code"), "left")
    return joined.withColumn("_code_ok", F.col("_code").isNotNull()).drop("_code")


_RANGE_1_50 = r"^([1-9]|[1-4][0-9]|50)\z"
_RANGE_1_77 = r"^([1-9]|[1-6][0-9]|7[0-7])\z"


def quality_report(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Per checked column: rows, nulls, empties and invalid values.

    One aggregation computes every count; ``stack`` turns the one wide row
    into one row per column.
    """
    df = _with_code_match(extract, codes)
    occ_ts = parse_wall_clock("occurred")
    rules: dict[str, Column] = {
        "occurred": occ_ts.isNotNull(),
        "updated_on": parse_wall_clock("updated_on").isNotNull(),
        "arrest": is_flag_text("arrest"),
        "domestic": is_flag_text("domestic"),
        "beat": F.col("beat").rlike(r"^[0-9]{4}\z"),
        "ward": F.col("ward").rlike(_RANGE_1_50),
        "community_area": F.col("community_area").rlike(_RANGE_1_77),
        "iucr": F.col("_code_ok"),
        "year": F.when(
            occ_ts.isNotNull(), F.col("year") == F.lpad(F.year(occ_ts).cast("string"), 4, "0")
        ).otherwise(F.col("year").rlike(r"^[0-9]{4}\z")),
        "latitude": F.lit(True),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, ok in rules.items():
        c = F.col(name)
        is_text = name != "latitude"
        empty = (c == "") if is_text else F.lit(False)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"),
            F.count(F.when(c.isNotNull() & empty, 1)).alias(f"{name}__empties"),
            F.count(F.when(c.isNotNull() & ~empty & ~F.coalesce(ok, F.lit(False)), 1)).alias(f"{name}__invalid"),
        ]
    wide = df.agg(*aggs)
    names = list(rules)
    stack = "stack({}, {}) as (column_name, nulls, empties, invalid)".format(
        len(names),
        ", ".join(f"'{n}', `{n}__nulls`, `{n}__empties`, `{n}__invalid`" for n in names),
    )
    long = wide.selectExpr("rows", stack)
    return long.select("column_name", "rows", "nulls", "empties", "invalid")


def quarantine_checks(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Every export row with ``reasons``: the failed checks among occurred,
    arrest, beat and iucr, in that order (empty when clean)."""
    df = _with_code_match(extract, codes)
    checks = [
        ("occurred", parse_wall_clock("occurred").isNotNull()),
        ("arrest", is_flag_text("arrest")),
        ("beat", F.coalesce(F.col("beat").rlike(r"^[0-9]{4}\z"), F.lit(False))),
        ("iucr", F.col("_code_ok")),
    ]
    failed = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks])
    reasons = F.filter(failed, lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).drop("_code_ok")


def quarantined(extract: DataFrame, codes: DataFrame) -> DataFrame:
    checked = quarantine_checks(extract, codes)
    return checked.where(F.size("reasons") > 0).select("incident_id", "occurred", "arrest", "beat", "iucr", "reasons")


def clean_rows(extract: DataFrame, codes: DataFrame) -> DataFrame:
    checked = quarantine_checks(extract, codes)
    return checked.where(F.size("reasons") == 0).drop("reasons")


def unknown_codes(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used in the export that the code table lacks exactly, with the
    code they would match after trimming and upper-casing."""
    used = extract.where(F.col("iucr").isNotNull()).groupBy("iucr").agg(F.count(F.lit(1)).alias("n"))
    known = codes.select("iucr", "primary_type")
    unknown = used.join(known.select("iucr"), on="iucr", how="left_anti")
    cleaned = unknown.withColumn("cleaned", F.upper(F.regexp_replace("iucr", r"^\s+|\s+\z", "")))
    lookup = known.select(F.col("iucr").alias("_c"), F.col("primary_type"))
    out = cleaned.join(lookup, cleaned["cleaned"] == F.col("_c"), "left")
    return out.select("iucr", "n", "cleaned", F.col("_c").isNotNull().alias("matches_cleaned"), "primary_type")


def class_flags(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Per current incident: violent flag, typed arrest, index code and
    category from the code table (exact code match)."""
    lookup = codes.select(F.col("iucr").alias("_c"), "index_code", F.col("primary_type").alias("category"))
    joined = current.join(lookup, current["iucr"] == F.col("_c"), "left")
    return joined.select(
        "incident_id", "iucr", violent_flag("iucr").alias("violent"), read_flag("arrest").alias("arrest"),
        "index_code", "category",
    )


def unmapped_beats(current: DataFrame, beats: DataFrame) -> DataFrame:
    """Incident beats missing from the beat table (NULL included) with their
    incidents, and listed beats without incidents."""
    used = current.groupBy("beat").agg(F.count(F.lit(1)).alias("n"))
    listed = beats.select("beat")
    unlisted = used.join(listed, on="beat", how="left_anti").select(F.lit("unlisted").alias("kind"), "beat", "n")
    unused = listed.join(used.select("beat"), on="beat", how="left_anti").select(
        F.lit("unused").alias("kind"), "beat", F.lit(0).cast("bigint").alias("n")
    )
    return unlisted.unionByName(unused)


def categories(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``category``: primary_type of the exactly matching code, else NULL."""
    lookup = codes.select(F.col("iucr").alias("_c"), F.col("primary_type").alias("category"))
    return current.join(lookup, current["iucr"] == F.col("_c"), "left").drop("_c")

