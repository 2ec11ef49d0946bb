"""Each job agrees with the plain-SQL statement of the same question.

Runs on the smallest scale and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

import os

import pytest

from compare import assert_same_rows
from reelcart.plans import audits, catalog, films, recommendations, records, retail, sales, viewers
from reelcart.streaming import ratings as rating_stream
from reelcart.streaming import retail as retail_stream
from reelcart.streaming import views as view_stream

MODULES = [catalog, retail, films, records, audits, viewers, recommendations, sales, view_stream, retail_stream, rating_stream]

PAIRS = [
    (module, name[: -len("_job")])
    for module in MODULES
    for name in dir(module)
    if name.endswith("_job") and hasattr(module, name[: -len("_job")].upper() + "_SQL")
]


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("module,query", PAIRS, ids=[q for _, q in PAIRS])
def test_job_matches_sql(spark, module, query, folder):
    df = getattr(module, f"{query}_job")(spark, folder)
    sql = getattr(module, f"{query.upper()}_SQL")
    assert_same_rows(df, folder, sql)


def test_every_job_has_sql_or_a_test_in_test_queries_without_sql():
    without_sql = {
        name[: -len("_job")]
        for module in MODULES
        for name in dir(module)
        if name.endswith("_job") and not hasattr(module, name[: -len("_job")].upper() + "_SQL")
    }
    assert without_sql == {"distinct_viewers_approx", "people_enrichment", "name_reverse_udf",
                           "sales_summary_approx", "retail_yearly_reports", "statistics_reports", "film_reports",
                           "movie_recommendations", "amount_quantile_sketches"}
