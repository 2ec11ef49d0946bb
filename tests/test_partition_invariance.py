"""Results do not depend on how the input is split into partitions."""

import os

import pytest

from reelcart import schemas
from reelcart.plans import catalog as C
from reelcart.plans import films as FL
from reelcart.plans import retail as R


def _read(spark, folder, name):
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


CASES = {
    "views_per_user": (["movie_views"], C.views_per_user),
    "top_actor_per_movie": (["movie_views", "movie_actors"], C.top_actor_per_movie),
    "avg_rating_per_movie": (["movie_ratings"], C.avg_rating_per_movie),
    "most_commented_director": (["movie_ratings"], C.most_commented_director),
    "multilingual_viewers": (["movie_views", "movies"], C.multilingual_viewers),
    "monthly_revenue": (["order_lines"], lambda raw: R.monthly_revenue(R.load_clean(raw))),
    "sales_summary": (["order_lines"], lambda raw: R.sales_summary(R.statistics_lines(raw))),
    "sales_histogram": (["order_lines"], lambda raw: R.sales_histogram(R.statistics_lines(raw))),
    "best_film_per_year": (["film_credits", "film_scores"],
                           lambda c, s: FL.best_film_per_year(FL.credit_report(c, s))),
    "top_costar_pairs": (["film_credits", "film_scores"],
                         lambda c, s: FL.top_costar_pairs(FL.credit_report(c, s))),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_for_any_split(spark, sf_small, name):
    tables, fn = CASES[name]
    plain = [_read(spark, sf_small, t) for t in tables]
    split = [df.repartition(7) for df in plain]
    one = [df.coalesce(1) for df in plain]
    def rows(inputs):
        return sorted((tuple(r) for r in fn(*inputs).collect()), key=repr)

    expected = rows(plain)
    assert rows(split) == expected
    assert rows(one) == expected
