"""The batch report job: read the raw export once, prepare it, write the
twelve coded reports as ``column=value`` text folders.

The prepared catalog is written once as a Parquet table in the output
folder; this cuts the lineage (a lost executor re-reads the table rather
than re-running the whole-row de-duplication) and every report then scans
only the columns it needs. Reports are submitted concurrently from a small
thread pool so that Spark's scheduler overlaps their stages. Each report is
written on its own, so one failing report leaves the others' folders intact;
the failures are raised together at the end.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from storelens.plans.catalog import prepare_catalog
from storelens.plans.reports import CODED_REPORTS
from storelens.sources.keyvalue import write_key_value
from storelens.sources.tables import write_table


class ReportFailures(RuntimeError):
    """Raised after all other reports were written, naming those that failed."""


def run_report_suite(raw: DataFrame, out_dir: str, parallelism: int = 4) -> list[str]:
    """Prepare the raw export and write every coded report; return the report folder names."""
    prepared = write_table(prepare_catalog(raw), os.path.join(out_dir, "_prepared_catalog"))
    return write_reports(prepared, out_dir, parallelism)


def write_reports(prepared: DataFrame, out_dir: str, parallelism: int = 4) -> list[str]:
    """Write every coded report on a saved catalog under ``out_dir``; return the
    report folder names."""
    def write_one(item):
        name, report = item
        try:
            write_key_value(report(prepared), os.path.join(out_dir, name))
            return name, None
        except Exception as exc:  # keep going: other reports must still be written
            return name, exc

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(write_one, CODED_REPORTS))
    failed = {name: exc for name, exc in results if exc is not None}
    if failed:
        raise ReportFailures(f"reports failed: {sorted(failed)}") from next(iter(failed.values()))
    return [name for name, _ in CODED_REPORTS]
