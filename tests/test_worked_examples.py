"""Jobs on a few rows written here, against results worked out by hand. All incidents are invented."""

from __future__ import annotations

import csv
import datetime as dt
from types import SimpleNamespace

import pytest

from blotter import session
from blotter.functions.csvline import split_csv_line
from blotter.functions.values import is_valid_beat, parse_wall_clock
from blotter.operators import quality as Q
from blotter.plans import locations, periods
from blotter.sources.feed import HEADER_FIELDS
from blotter.sources.tables import BEAT_SCHEMA, CODE_SCHEMA, EXTRACT_SCHEMA, FEED_LINE_SCHEMA

LATER = "01/01/2020 01:00:00 AM"


def incident(number, occurred="05/16/2011 12:05:00 AM", updated_on=LATER, **fields):
    row = dict.fromkeys(EXTRACT_SCHEMA.names) | {"incident_id": number, "occurred": occurred, "updated_on": updated_on} | fields
    return tuple(row[name] for name in EXTRACT_SCHEMA.names)


def line(number, updated_on, arrest="false"):
    fields = dict.fromkeys(HEADER_FIELDS, "") | {"ID": str(number), "Date": "01/01/2021 01:00:00 AM", "Updated On": updated_on, "Arrest": arrest}
    return ",".join(fields.values())


@pytest.fixture
def folder(spark, tmp_path):
    def write(incidents=(), lines=(), beats=(), codes=()):
        for name, rows, schema in (("incident_extract", incidents, EXTRACT_SCHEMA), ("incident_feed_lines", lines, FEED_LINE_SCHEMA),
                                   ("beat_areas", beats, BEAT_SCHEMA), ("iucr_codes", codes, CODE_SCHEMA)):
            spark.createDataFrame(list(rows), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_long_quoted_fields_split_like_the_csv_module(spark):
    csv.field_size_limit(1_000_000)
    lines = ['1,"' + 'a,""b' * 60_000 + '",2', '1,"' + "x,y" * 100_000, '"",,"a""b"']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_csv_line("line")).collect()]
    assert got == [next(csv.reader([x])) for x in lines]


def test_a_line_break_at_the_end_makes_keys_and_times_invalid(spark):
    row = spark.createDataFrame([("0111\n", LATER + "\n")], "beat string, at string").select(is_valid_beat("beat"), parse_wall_clock("at")).first()
    assert tuple(row) == (False, None)


def test_white_space_around_codes_is_removed_before_matching(spark):
    codes = spark.createDataFrame([("031A", "ROBBERY", "", "I", True, "")], CODE_SCHEMA)
    extract = spark.createDataFrame([incident(1, iucr="\t031a ")], EXTRACT_SCHEMA)
    assert rows(Q.unknown_codes(extract, codes)) == [("\t031a ", 1, "031A", True, "ROBBERY")]


def test_only_local_sessions_get_a_private_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)


def test_ward_months_split_at_the_cutoff(spark, folder):
    path = folder([incident(1, ward="7"), incident(2, "05/17/2011 01:00:00 PM", ward="7"), incident(3, "12/31/2020 01:00:00 PM", ward="50"), incident(4, ward=" 7")])
    panel = rows(periods.ward_month_panel(spark, path))
    assert len(panel) == 50 * 241
    assert [r for r in panel if r[3]] == [("50", dt.date(2020, 12, 1), "second", 1), ("7", dt.date(2011, 5, 1), "first", 1), ("7", dt.date(2011, 5, 1), "second", 1)]


def test_arrests_per_incident_of_listed_beats(spark, folder):
    path = folder([incident(1, beat="0111", arrest=" Y"), incident(2, beat="0111"), incident(3, beat="0999")], beats=[("0111", "001", "011", 1.0)])
    panel = rows(periods.beat_area_arrest_rate(spark, path))
    assert len(panel) == 20 and ("0111", 2011, 2, 1, 0.5) in panel and ("0111", 2012, 0, 0, None) in panel


def test_missing_wards_come_from_the_block(spark, folder):
    path = folder([incident(i, block=block, ward=ward) for i, (block, ward) in enumerate([("A", "10"), ("A", "9"), ("A", "x"), ("B", None), ("", "3"), ("", None)])])
    assert rows(periods.ward_backfill(spark, path)) == [(0, "10", "recorded"), (1, "9", "recorded"), (2, "9", "block"), (3, None, "none"), (4, "3", "recorded"), (5, None, "none")]


def test_block_shares_of_a_year(spark, folder):
    blocks = ["B", "B", "A", "A", None, *(f"C{i:02}" for i in range(15))]
    path = folder([incident(i, block=block) for i, block in enumerate(blocks)])
    assert rows(locations.hot_block_share_by_year(spark, path)) == [(2011, 20, "A", 2, 0.1, 0.6)]
