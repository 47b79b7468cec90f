"""The nightly batch writes every report; each reads back as its query's
result, and a rerun replaces rather than appends."""

from __future__ import annotations

import os

from conftest import assert_same
from blotter.plans import beats, calendar, locations, nightly
from blotter.sources.reports import read_csv_report


def test_reports_read_back_as_their_results(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "reports")
    extract = os.path.join(tiny_dir, "incident_extract.parquet")
    first = {r.report: r.n_rows for r in nightly.run_nightly(spark, extract, out).collect()}
    second = {r.report: r.n_rows for r in nightly.run_nightly(spark, extract, out).collect()}
    assert first == second and set(first) == set(nightly.REPORT_ORDER)
    cases = {
        "monthly_seasonal_average": (calendar.monthly_seasonal_average, calendar.MONTHLY_SEASONAL_AVERAGE_SQL),
        "top_blocks_2017_2019": (locations.top_blocks_2017_2019, locations.TOP_BLOCKS_2017_2019_SQL),
        "beat_pair_correlation": (beats.beat_pair_correlation, beats.BEAT_PAIR_CORRELATION_SQL),
        "arrest_profile_hour": (calendar.arrest_profile_hour, calendar.ARREST_PROFILE_HOUR_SQL),
    }
    for name, (build, sql) in cases.items():
        schema = build(spark, tiny_dir).schema
        back = read_csv_report(spark, os.path.join(out, name), schema)
        assert back.count() == first[name]
        assert_same(back, tiny_dir, sql)
    metrics = read_csv_report(spark, os.path.join(out, "ward_term_rate_ttest_metrics"), "metric string, value double")
    values = {r.metric: r.value for r in metrics.collect()}
    row = read_csv_report(spark, os.path.join(out, "ward_term_rate_ttest"), "n1 long, n2 long, mean_diff double, t double, df double, p double").first()
    assert values == row.asDict()


def test_command_line(spark, tiny_dir, tmp_path, capsys):
    from blotter.cli import main
    out = str(tmp_path / "cli")
    rows = dict(main(["nightly", "--extract", os.path.join(tiny_dir, "incident_extract.parquet"), "--out", out,
                      "--top-k", "5"]))
    assert rows["top_blocks_2017_2019"] == 5 and rows["ward_term_rate_ttest"] == 1
    assert "monthly_seasonal_average" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "arrest_profile_hour"))
