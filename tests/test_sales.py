"""Product sets equal those of trying every set, and stored quantile summaries stay within 1 % of the exact ranks."""

import bisect
import datetime as dt
import random
from collections import Counter
from itertools import combinations

from reelcart.plans.retail import statistics_lines
from reelcart.plans.sales import amount_quantile_sketches_job, amount_quantiles, product_itemsets, store_amount_sketches
from reelcart.sources.tables import read_table


def test_itemsets_by_trying_every_set(spark):
    draw = random.Random(8)
    baskets = {i: set(draw.sample("abcdefghi", draw.randint(0, 6))) for i in range(40)} | {40: set("uvwxyz"), 41: set("uvwxyz")}
    counts = Counter(s for b in baskets.values() for n in range(3, 7) for s in combinations(sorted(b), n))
    lines = spark.createDataFrame([(i, p, q) for i, b in baskets.items() for p in b for q in (1, 2)], "order_id long, product string, n int")
    got = {tuple(r.products): r.num_orders for r in product_itemsets(lines).collect()}
    assert got == {s: n for s, n in counts.items() if n >= 2} and got[tuple("uvwxyz")] == 2
    assert product_itemsets(lines.limit(0)).count() == 0


def check_ranks(rows, lines):
    amounts = {}
    for order_date, amount in lines:
        for period in (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all"):
            amounts.setdefault(period, []).append(amount)
    assert {r.period: r["count"] for r in rows} == {p: len(a) for p, a in amounts.items()}
    for r in rows:
        exact = sorted(amounts[r.period])
        assert (r.min, r.max) == (exact[0], exact[-1])
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = bisect.bisect_left(exact, value) + 1, bisect.bisect_right(exact, value)
            allowed = max(1, 0.01 * len(exact))
            assert low <= high and low - allowed <= q * len(exact) <= high + allowed


def test_quantiles_of_the_order_lines(spark, sf_medium):
    lines = statistics_lines(read_table(spark, sf_medium, "order_lines")).select("order_date", "amount").collect()
    check_ranks(amount_quantile_sketches_job(spark, sf_medium).collect(), lines)


def test_quantiles_of_many_months(spark, scratch):
    draw = random.Random(9)
    lines = [(dt.datetime(2000 + i % 30, 1 + i % 12, 5), draw.lognormvariate(3, 2)) for i in range(120_000)]
    store_amount_sketches(spark.createDataFrame(lines, "order_date timestamp_ntz, amount double").repartition(9), f"{scratch}/sketches")
    check_ranks(amount_quantiles(spark.read.parquet(f"{scratch}/sketches")).collect(), lines)
