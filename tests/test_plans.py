"""Shape of the physical plans: pushdown, pruning, no Cartesian products and
Python only where a Python function is the point."""

import contextlib
import io
import re

import pytest

from reelcart.plans import audits, catalog, films, recommendations, records, retail, sales, viewers

BATCH_MODULES = [catalog, retail, films, records, audits, viewers, recommendations, sales]
JOBS = [(m, n) for m in BATCH_MODULES for n in dir(m) if n.endswith("_job")]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_product_and_no_stray_python(spark, sf_small, module, name):
    plan = _plan(getattr(module, name)(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # coalesce(1) would pull the stage that produces it (a scan, a join) into one task.
    assert "Coalesce 1" not in plan
    for line in plan.splitlines():
        # A partitioned window prints three lists: expressions, partition keys, order.
        if re.search(r"\bWindow \[", line):
            assert line.count("], [") >= 2, f"window without a partition: {line.strip()}"
    if name != "name_reverse_udf_job":
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(catalog.expiring_contracts_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(end_date), GreaterThanOrEqual(end_date,2025-05-06)" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(catalog.movies_per_director_job(spark, sf_small))
    assert "ReadSchema: struct<director:string>" in plan


def test_top_k_does_not_sort_everything(spark, sf_small):
    plan = _plan(catalog.top_viewers_job(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_view_counts_pre_aggregate_before_the_user_shuffle(spark, sf_small):
    plan = _plan(catalog.views_per_user_job(spark, sf_small))
    assert plan.count("HashAggregate") >= 4
    assert "partial_count" in plan


def test_contracts_are_not_repeated_for_each_of_their_months(spark, sf_small):
    assert "Generate" not in _plan(viewers.views_without_valid_contract_job(spark, sf_small))
