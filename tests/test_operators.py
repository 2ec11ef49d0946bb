"""Generic operators on built rows."""

from pyspark.sql import functions as F

from reelcart.operators import cleaning, relational as rel, stats


def test_top_n_and_first_per_group_break_ties_by_order(spark):
    df = spark.createDataFrame(
        [("a", 3.0, "x"), ("a", 3.0, "w"), ("a", 1.0, "z"), ("b", 2.0, "y")], "g string, v double, t string")
    top2 = rel.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("t")], 2)
    assert sorted(map(tuple, top2.collect())) == [("a", 3.0, "w"), ("a", 3.0, "x"), ("b", 2.0, "y")]
    first = rel.first_per_group(df, ["g"], [("v", False), ("t", True)], ["v", "t"])
    assert sorted(map(tuple, first.collect())) == [("a", 3.0, "w"), ("b", 2.0, "y")]


def test_division_and_pairs(spark):
    tags = spark.createDataFrame([(1, "A"), (1, "b"), (2, "a"), (3, "B")], "k int, tag string")
    assert [r.k for r in rel.keys_with_all_values(tags, ["k"], "tag", ["a", "B"], ignore_case=True).collect()] == [1]
    assert rel.keys_with_all_values(tags, ["k"], "tag", ["a", "B"]).count() == 0
    entries = spark.createDataFrame([(1, "x", 2), (1, "y", 3), (2, "x", 1), (2, "y", 1)], "g int, i string, w long")
    assert [tuple(r) for r in rel.pair_counts(entries, ["g"], "i", "w").collect()] == [("x", "y", 7)]


def test_reindex_keeps_the_order_of_the_domain(spark):
    values = spark.createDataFrame([(3, 30.0), (1, 10.0)], "m int, v double")
    rows = stats.reindex_to_domain(values, "m", [3, 2, 1]).collect()
    assert [tuple(r) for r in rows] == [(3, 30.0), (2, None), (1, 10.0)]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, None), (None, None, None)], "a int, b int, c int")
    assert cleaning.drop_sparse_rows(df, ["a", "b", "c"], 2).count() == 2
    assert cleaning.drop_rows_with_nulls(df, ["a"]).count() == 1
    mean = spark.createDataFrame([(-1,), (-2,), (None,)], "x int")
    # Mean -1.5 rounds half away from zero to -2.
    assert [r.x for r in cleaning.fill_with_statistics(mean, {}, mean_rounded=["x"]).collect()][-1] == -2


def test_dense_ids_follow_the_key_without_gaps(spark):
    rows = [(f"k{i:05d}", i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v int").repartition(9)
    got = cleaning.with_dense_id(df, "key").collect()
    by_key = sorted(got, key=lambda r: r.key)
    assert [r.id for r in by_key] == list(range(3000))
    assert cleaning.with_dense_id(df.where("v < 0"), "key").count() == 0
