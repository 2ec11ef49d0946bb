"""Every job runs over empty tables and returns the empty-input answer."""

import os

import pytest

from reelcart import schemas
from reelcart.cli import available_jobs

# Jobs whose answer has rows even without input: fixed domains and counts.
ROWS_WITHOUT_INPUT = {
    "calendar_revenue": 12,
    "catalog_snapshot_load": 8,
    "audit_orphan_references": 8,
    "audit_not_null": 24,
    "cleaning_audit": 1,
    "sales_summary": 1,
    "sales_summary_approx": 1,
    "film_reports": 1,
    "statistics_reports": 21,  # eight figures, twelve months and the count of rejected lines
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in schemas.ALL_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_over_empty_tables(spark, empty_folder, name):
    rows = available_jobs()[name](spark, empty_folder).collect()
    assert len(rows) == ROWS_WITHOUT_INPUT.get(name, 0)
    if name == "calendar_revenue":
        assert all(r.total is None for r in rows)
    if name in ("sales_summary", "sales_summary_approx"):
        assert rows[0]["count"] == 0 and rows[0]["mean"] is None
    if name in ("catalog_snapshot_load", "audit_orphan_references", "audit_not_null", "cleaning_audit"):
        assert all(v == 0 for r in rows for v in r if isinstance(v, int))
