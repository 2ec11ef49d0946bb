"""Registered jobs whose answer is not one SQL statement, checked on the
medium tables against exact counts, brute force or stated error bounds."""

import numpy as np

from compare import duckdb_rows
from reelcart.plans import catalog, records, retail


def test_distinct_viewers_within_error_bounds(spark, sf_medium):
    approx = {(r.movie_title, r.movie_director): r.viewers
              for r in catalog.distinct_viewers_approx_job(spark, sf_medium).collect()}
    _, exact_rows = duckdb_rows(sf_medium, """
        SELECT movie_title, movie_director, count(DISTINCT user_nickname) FROM movie_views
        GROUP BY movie_title, movie_director""")
    exact = {(t, d): n for t, d, n in exact_rows}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert all(approx[k] == n for k, n in exact.items() if n <= 100)
    assert max(errors) <= 0.15
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_people_enrichment_rows_and_ids(spark, sf_medium):
    got = records.people_enrichment_job(spark, sf_medium).collect()
    _, expected = duckdb_rows(sf_medium, """
        SELECT nickname, first_name, age, 2025 - age, 67 - age FROM users WHERE first_name IS NOT NULL""")
    assert sorted(tuple(r)[1:] for r in got) == sorted(expected)
    ordered = sorted(got, key=lambda r: r.nickname.encode("utf-8"))
    ids = [r.id for r in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_name_reverse_udf_reverses_code_points(spark, sf_medium):
    got = records.name_reverse_udf_job(spark, sf_medium).collect()
    _, users = duckdb_rows(sf_medium, "SELECT nickname, first_name FROM users")
    assert len(got) == len(users)
    for r in got:
        assert r.reversed_name == (r.first_name[::-1] if r.first_name is not None else None)
        if r.first_name is not None:
            assert r.reversed_name[::-1] == r.first_name


def test_approx_summary_ranks(spark, sf_medium):
    row = retail.sales_summary_approx_job(spark, sf_medium).first()
    exact = retail.sales_summary_job(spark, sf_medium).first()
    _, amounts = duckdb_rows(sf_medium, f"SELECT amount FROM ({retail.STATISTICS_LINES_SQL})")
    values = np.sort(np.array([a for (a,) in amounts]))
    n = len(values)
    assert row["count"] == exact["count"] == n
    assert (row["min"], row["max"]) == (exact["min"], exact["max"])
    for name in ("mean", "std"):
        assert abs(row[name] - exact[name]) <= 1e-9 * abs(exact[name])
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert row[name] in set(values.tolist())
        lo, hi = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right")
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
