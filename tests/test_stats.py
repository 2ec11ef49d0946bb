"""Exact quantiles, summaries and histograms against NumPy on built rows."""

import numpy as np
import pytest

from reelcart.operators import stats


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_values_at_ranks_over_value_ranges(spark, partitions):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 40, 300).astype(float)) + [5.0] * 200 + [None, None]
    clean = sorted(v for v in values if v is not None)
    ranks = [0, 1, 137, 250, 251, len(clean) - 1]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = stats.ranged_value_counts(_frame(spark, values), "x")
        assert counts.select("_part").distinct().count() == min(partitions, len(set(clean)))
        assert stats.values_at_ranks(counts, "x", ranks) == {r: clean[r] for r in ranks}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_quartiles_match_numpy_linear(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.gamma(2.0, 50.0, 999), 2))
    row = stats.summary_statistics(_frame(spark, values), "x").first()
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)


def test_summary_statistics(spark):
    values = [1.0, 2.0, 3.0, 10.0, None]
    row = stats.summary_statistics(_frame(spark, values), "x").first()
    arr = np.array([1.0, 2.0, 3.0, 10.0])
    assert row["count"] == 4
    assert row["mean"] == pytest.approx(arr.mean())
    assert row["std"] == pytest.approx(arr.std(ddof=1))
    assert (row["min"], row["max"]) == (1.0, 10.0)
    assert (row["p25"], row["p50"], row["p75"]) == pytest.approx((1.75, 2.5, 4.75))


def test_summary_single_and_empty(spark):
    one = stats.summary_statistics(_frame(spark, [4.0]), "x").first()
    assert one["count"] == 1 and one["std"] is None and one["p50"] == 4.0
    empty = stats.summary_statistics(_frame(spark, [None]), "x").first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p25"] is None


def test_approx_summary_ranks_within_bound(spark):
    rng = np.random.default_rng(11)
    values = list(np.round(rng.uniform(0, 1000, 5000), 2))
    row = stats.summary_statistics(_frame(spark, values), "x", exact=False).first()
    ordered = np.sort(values)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert row[name] in set(values)
        rank = np.searchsorted(ordered, row[name])
        assert abs(rank - q * len(values)) <= 0.01 * len(values)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    values = list(np.round(rng.normal(100, 30, 2000), 2)) + [None]
    rows = stats.equal_width_histogram(_frame(spark, values), "x", 50).orderBy("bin").collect()
    clean = [v for v in values if v is not None]
    counts, edges = np.histogram(clean, bins=50)
    assert [r["count"] for r in rows] == list(counts)
    assert [r["lo"] for r in rows] == pytest.approx(list(edges[:-1]))
    assert sum(r["count"] for r in rows) == len(clean)


def test_histogram_constant_and_empty(spark):
    rows = stats.equal_width_histogram(_frame(spark, [3.0, 3.0]), "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5
    assert stats.equal_width_histogram(_frame(spark, [None]), "x", 4).count() == 0


def test_money_sum_falls_back_instead_of_failing(spark):
    from pyspark.sql import functions as F

    from reelcart.operators.relational import exact_sum_as_double

    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", None)], "k string, x double")
    got = {r.k: r.t for r in df.groupBy("k").agg(exact_sum_as_double(F.col("x")).alias("t")).collect()}
    assert got["a"] == 0.3 and got["b"] == 1e30 + 1.0 and got["c"] is None
