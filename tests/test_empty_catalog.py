"""Reports and statistics over an empty export: no rows or NULL measures,
never an error."""

from __future__ import annotations

import pytest

from storelens.plans import catalog, reports

RAW_SCHEMA = ", ".join(f"{c} string" for c in catalog.RAW_COLUMNS)


@pytest.fixture(scope="module")
def empty_prepared(spark):
    return catalog.prepare_catalog(spark.createDataFrame([], RAW_SCHEMA))


@pytest.mark.parametrize("name", [n for n, _ in reports.CODED_REPORTS])
def test_coded_reports_are_empty(empty_prepared, name):
    fn = dict(reports.CODED_REPORTS)[name]
    assert fn(empty_prepared).collect() == []


def test_missing_required_column_fails(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA).drop("genre")
    with pytest.raises(ValueError, match="genre"):
        catalog.typed_catalog(raw)
