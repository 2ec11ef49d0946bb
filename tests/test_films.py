"""Film reports on built rows, checked against brute force."""

from collections import Counter
from itertools import combinations

from reelcart.plans import films

# Made-up film credits and scores for the test.
CREDITS = [
    ("Doe, Jane", "Alpha", "1999"),
    ("Roe, Rick", "Alpha", "1999"),
    ("Roe, Rick", "Alpha", "1999"),
    (" Moe", "Alpha", "1999"),
    ("Moe", "Beta", "2001"),
    ("Doe, Jane", "Beta", "2001"),
    ("", "Beta", "2001"),
    (None, "Beta", "2001"),
    ("Solo", "Gamma", "19x9"),
    ("Zed", "Delta", "2001"),
]
SCORES = [
    ("8.0", "Alpha", "1999"),
    ("7.5", "Alpha", "1999"),
    ("9.1", "Beta", "2001"),
    ("9.1", "Delta", "2001"),
    ("7,5", "Gamma", "19x9"),
]


def _report(spark):
    credits = spark.createDataFrame(CREDITS, "actor string, title string, year string")
    scores = spark.createDataFrame(SCORES, "rating string, title string, year string")
    return films.credit_report(credits, scores)


def _report_rows():
    rows = []
    for actor, title, year in CREDITS:
        for rating, s_title, s_year in SCORES:
            if (title, year) == (s_title, s_year) and actor and year.isdigit():
                try:
                    r = float(rating)
                except ValueError:
                    continue
                rows.append((title, int(year), actor, r))
    return rows


def test_credit_report(spark):
    got = sorted(tuple(r) for r in _report(spark).collect())
    assert got == sorted(_report_rows())


def test_best_film_per_year_tie_breaks(spark):
    got = {r.year: (r.title, r.rating, r.actor) for r in films.best_film_per_year(_report(spark)).collect()}
    assert got == {1999: ("Alpha", 8.0, " Moe"), 2001: ("Beta", 9.1, "Doe, Jane")}


def test_best_film_cast_and_full_cast(spark):
    report = _report(spark)
    cast = {r.year: r.actors for r in films.best_film_cast(report).collect()}
    assert cast[2001] == ["Doe", " Jane"]
    full = {r.year: r.actors for r in films.best_film_full_cast(report).collect()}
    assert full[1999] == sorted({" Moe", "Doe, Jane", "Roe, Rick"})


def test_costar_pairs_count_every_entry_combination(spark):
    expected = Counter()
    by_film = {}
    for title, year, actor, _ in _report_rows():
        by_film.setdefault((title, year), []).extend(actor.split(","))
    for entries in by_film.values():
        for a, b in combinations(entries, 2):
            if a != b:
                expected[tuple(sorted((a, b)))] += 1
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.actor1, r.actor2, r["count"]) for r in films.top_costar_pairs(_report(spark)).collect()]
    assert got == [(a, b, c) for (a, b), c in top]


def test_costar_pairs_normalized(spark):
    sets = {}
    for title, year, actor, _ in _report_rows():
        sets.setdefault((title, year), set()).update(t.strip() for t in actor.split(",") if t.strip())
    expected = Counter(p for s in sets.values() for p in combinations(sorted(s), 2))
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.actor1, r.actor2, r["count"]) for r in films.top_costar_pairs(_report(spark), normalize=True).collect()]
    assert got == [(a, b, c) for (a, b), c in top]


def test_film_reports_release_the_cache(spark):
    credits = spark.createDataFrame(CREDITS, "actor string, title string, year string")
    scores = spark.createDataFrame(SCORES, "rating string, title string, year string")
    out = films.film_reports(credits, scores)
    assert set(out) == {"joined", "best_film_per_year", "best_film_cast", "top_costar_pairs"}
    assert len(out["best_film_per_year"]) == 2


def test_pruned_top_pairs_equal_full_pair_counts(spark):
    import random

    from pyspark.sql import functions as F

    from reelcart.operators.relational import pair_counts, top_pair_counts

    rnd = random.Random(4)
    rows = []
    for film in range(60):
        cast = rnd.sample(range(40), rnd.randint(1, 8))
        rows += [(film, f"a{a:02d}", rnd.randint(1, 3)) for a in cast]
    rows += [(f, "hot", 1) for f in range(60)]
    entries = spark.createDataFrame(rows, "film int, token string, weight long")
    full = pair_counts(entries, ["film"], "token", "weight")
    for k, seeds in [(3, 256), (3, 2), (10, 5), (1, 1)]:
        expected = full.orderBy(F.desc("count"), "item1", "item2").limit(k).collect()
        got = top_pair_counts(entries, ["film"], "token", "weight", k, seed_items=seeds).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_costar_pairs_without_splitting(spark):
    pairs = films.top_costar_pairs(_report(spark), k=10, sep=None).collect()
    tokens = {t for r in pairs for t in (r.actor1, r.actor2)}
    assert "Doe, Jane" in tokens and "Doe" not in tokens
