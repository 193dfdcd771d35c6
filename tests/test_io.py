"""CSV reading by header name, the key=value sink, and the report suite's
failure isolation."""

from __future__ import annotations

import os
import tempfile

import pytest

from storelens.plans import catalog, reports, suite
from storelens.sources.csv import scan_csv
from storelens.sources.keyvalue import read_lines, render_key_value, write_key_value

HEADER = list(reversed(catalog.REQUIRED_RAW_COLUMNS)) + ["extra"]


def _csv_row(values: dict) -> str:
    def q(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n'):
            return '"' + v.replace('"', '""') + '"'
        return v
    return ",".join(q(values.get(c)) for c in HEADER)


def test_scan_csv_by_header_with_quoting(spark):
    # Made-up listing rows for the test, with awkward text fields.
    base = {c: f"v_{c}" for c in catalog.REQUIRED_RAW_COLUMNS}
    tricky = dict(base, summary='Fun, fast "best"\nsecond line', title="Café & Co: ünïcode  ", genre="Art & Design")
    missing = dict(base, developerWebsite=None)
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(HEADER) + "\n" + _csv_row(tricky) + "\n" + _csv_row(missing) + "\n")
    rows = scan_csv(spark, folder).collect()
    assert len(rows) == 2
    got = {r.developerWebsite: r for r in rows}
    t = got["v_developerWebsite"]
    assert t.summary == 'Fun, fast "best"\nsecond line' and t.title == "Café & Co: ünïcode  "
    assert t.genre == "Art & Design" and None in got
    assert list(rows[0].asDict()) == list(catalog.REQUIRED_RAW_COLUMNS)


def test_scan_csv_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("appId,title\napp.1,x\n")
    with pytest.raises(ValueError, match="developer"):
        scan_csv(spark, folder)


def test_key_value_lines(spark):
    df = spark.createDataFrame([("Art & Design", None), ("a, b", 3)], "genre string, appId bigint")
    assert sorted(r.line for r in render_key_value(df).collect()) == [
        "genre=Art & Design,appId=None", "genre=a, b,appId=3"]


def test_sink_replaces_folder_contents(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    write_key_value(spark.createDataFrame([("x", 1)], "genre string, appId bigint"), path)
    write_key_value(spark.createDataFrame([("y", 2), ("z", 3)], "genre string, appId bigint"), path)
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["genre=y,appId=2", "genre=z,appId=3"]


def test_failing_report_leaves_others_written(spark, sf0001, monkeypatch):
    from storelens import jobs

    def broken(prepared):
        raise RuntimeError("made-up failure for the test")

    patched = tuple((n, broken if n == "average_price_of_in_app_products" else f) for n, f in reports.CODED_REPORTS)
    monkeypatch.setattr(suite, "CODED_REPORTS", patched)
    out = tempfile.mkdtemp(prefix="suite-")
    with pytest.raises(suite.ReportFailures, match="average_price_of_in_app_products"):
        suite.run_report_suite(jobs.raw_listings(spark, sf0001), out)
    written = {d for d in os.listdir(out) if not d.startswith("_")}
    assert len(written) == 11 and "average_price_of_in_app_products" not in written
