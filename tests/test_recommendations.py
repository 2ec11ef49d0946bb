"""Recommended movies are unseen, complete and the best by score; they hit at least half as often as popular ones."""

import random

from reelcart.plans.recommendations import best_unseen, hits, most_popular, movie_recommendations, numbered
from reelcart.sources.tables import read_table


def test_best_unseen_over_several_shelves(spark):
    draw = random.Random(4)
    tastes = {u: [draw.random(), draw.random()] for u in range(30)}
    traits = {m: [draw.random(), draw.random()] for m in range(40)}
    seen = {u: set(draw.sample(range(40), draw.choice([0, 3, 20]))) for u in range(28)} | {28: set(range(38)), 29: set(range(40))}
    got = best_unseen(
        spark.createDataFrame(list(tastes.items()), "user long, taste array<double>"),
        spark.createDataFrame(list(traits.items()), "movie long, traits array<double>"),
        spark.createDataFrame([(u, m) for u, own in seen.items() for m in own], "user long, movie long"), k=5, shelf=7).collect()
    chosen = {u: [r.movie for r in got if r.user == u] for u in tastes}
    score = lambda u, m: sum(a * b for a, b in zip(tastes[u], traits[m]))
    for user, movies in chosen.items():
        expected, low = [], 0
        while len(expected) < 5 and low < 40:
            shelf = [m for m in range(low, min(low + 7, 40)) if m not in seen[user]]
            expected += sorted(shelf, key=lambda m: -score(user, m))[: 5 - len(expected)]
            low += 7
        assert movies == expected and len(movies) == min(5, 40 - len(seen[user]))


def test_real_views(spark, sf_medium):
    views, movies, update = (read_table(spark, sf_medium, t) for t in ("movie_views", "movies", "movie_views_update"))
    watched = numbered(views, movies)
    found = movie_recommendations(watched)
    rows = found.collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.user_nickname, []).append((r["rank"], -r.score, r.movie_title, r.movie_director))
    key = ["user_nickname", "movie_title", "movie_director"]
    assert len(lists) == watched.viewers.count() and found.join(views, key, "left_semi").isEmpty()
    for own in lists.values():
        assert [r[0] for r in sorted(own)] == list(range(1, 11)) and len({r[2:] for r in own}) == 10
        assert [r[1] for r in sorted(own)] == sorted(r[1] for r in own)
    assert hits(found, update) >= hits(most_popular(watched), update) / 2 > 50
