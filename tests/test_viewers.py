"""Chains of actors, sessions across hours and lapsed contracts, each against a plain computation on built rows."""

import datetime as dt
import random
from collections import deque

from pyspark.sql import functions as F

from reelcart.operators.graph import steps_from
from reelcart.plans.viewers import viewing_sessions, views_without_valid_contract


def breadth_first(members, start):
    groups, items = {}, {}
    for group, item in members:
        groups.setdefault(group, set()).add(item)
        items.setdefault(item, set()).add(group)
    steps, queue = dict.fromkeys(items), deque([start])
    steps[start] = 0
    while queue:
        item = queue.popleft()
        for other in set().union(*(groups[g] for g in items[item])):
            if steps[other] is None:
                steps[other] = steps[item] + 1
                queue.append(other)
    return steps


def test_steps_of_a_long_chain_a_crowd_and_unreachable_items(spark):
    draw = random.Random(1)
    members = [(f"chain{i}", f"c{i + k}") for i in range(50) for k in (0, 1)]
    members += [("crowd", f"x{i}") for i in range(300)] + [("crowd", "c20"), ("alone", "z"), ("far", "y1"), ("far", "y2")]
    members += [(f"random{i % 40}", f"r{draw.randrange(60)}") for i in range(120)] + [("random1", "c3"), ("crowd", "c20")]
    rows = spark.createDataFrame(members, "film string, name string")
    start = spark.createDataFrame([("c0",)], "name string")
    got = {r.name: r.steps for r in steps_from(rows, ["film"], "name", start).collect()}
    expected = breadth_first(members, "c0")
    assert got == expected and got["c50"] == 50 and got["y1"] is None


def test_steps_of_nobody(spark):
    rows = spark.createDataFrame([], "film string, name string")
    assert steps_from(rows, ["film"], "name", rows.select("name")).count() == 0


def test_sessions_across_hours_and_a_busy_user(spark):
    draw = random.Random(2)
    begin = dt.datetime(2024, 3, 1, 22, 30)
    at = lambda minutes: begin + dt.timedelta(minutes=minutes)
    events = [(i, at(draw.choice([i * 7, i * 29, i * 30, i * 31, draw.randrange(3000)])), draw.randrange(8)) for i in range(600)]
    events += [(1000 + i, at(i * 29.9), 99) for i in range(300)]  # one session of six days
    events += [(5000, at(0), 100), (5001, at(30), 100), (5000, at(10), 100), (1, None, 1), (2, at(1), None), *events[:20]]
    expected = []
    for user in {u for _, _, u in events if u is not None}:
        last = None
        for ts, event_id in sorted((t, e) for e, t, u in events if u == user and t):
            if last is None or ts - last >= dt.timedelta(minutes=30):
                expected.append([user, ts, ts, set()])
            expected[-1][2] = last = ts
            expected[-1][3].add(event_id)
    rows = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long")
    got = viewing_sessions(rows).collect()
    assert sorted(map(tuple, got)) == sorted((u, a, b, len(ids)) for u, a, b, ids in expected)


def test_lapsed_contracts_by_hand(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    draw = random.Random(3)
    contracts = [(draw.choice("abc"), day(s), draw.choice([None, day(s + draw.randrange(-5, 90))])) for s in draw.choices(range(700), k=9)]
    contracts += [("d", day(40), day(40)), ("d", day(41), day(30)), ("e", day(900), None)]
    views = [(draw.choice("abcdef"), "t", "d", day(draw.randrange(800))) for _ in range(900)]
    valid = lambda c, d: c[1] <= d and (c[2] is None or d <= c[2])
    expected = set()
    for user, title, director, on in views:
        own = [c for c in contracts if c[0] == user and (c[2] is None or c[2] >= c[1])]
        if not any(valid(c, on) for c in own):
            last = max((c[2] for c in own if c[2] and c[2] < on), default=None)
            expected.add((user, title, director, on, last, (on - last).days if last else None))
    found = views_without_valid_contract(
        spark.createDataFrame(views, "user_nickname string, movie_title string, movie_director string, view_date date"),
        spark.createDataFrame(contracts, "user_nickname string, start_date date, end_date date").withColumn("city", F.lit("x")))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


VIEW = "user_nickname string, movie_title string, movie_director string, view_date date"
CONTRACT = "user_nickname string, start_date date, end_date date"


def test_views_without_contract_with_missing_values_and_repeats(spark):
    on = lambda month, day: dt.date(2024, month, day)
    contracts = [("a", on(1, 10), on(1, 20)), ("a", on(1, 10), on(1, 20)), ("a", on(1, 12), on(1, 15)), ("b", None, None), ("b", None, on(1, 5)),
                 ("c", on(3, 5), None), ("c", on(3, 1), on(3, 2)), (None, on(1, 1), None), ("d", on(2, 9), on(2, 1))]
    views = [("a", "t", "d", on(1, 9)), ("a", "t", "d", on(1, 20)), ("a", "t", "d", on(1, 21)), ("a", "t", "d", on(1, 21)), ("a", None, None, on(4, 1)),
             ("a", "t", "d", None), ("b", "t", "d", on(1, 6)), ("c", "t", "d", on(3, 4)), ("c", "t", "d", on(3, 5)), ("c", "t", "d", dt.date.max),
             (None, "t", "d", on(1, 2)), ("d", "t", "d", on(2, 10))]
    found = views_without_valid_contract(spark.createDataFrame(views, VIEW), spark.createDataFrame(contracts, CONTRACT)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("a", "t", "d", on(1, 9), None, None), ("a", "t", "d", on(1, 21), on(1, 20), 1), ("a", None, None, on(4, 1), on(1, 20), 72),
        ("a", "t", "d", None, None, None), ("b", "t", "d", on(1, 6), None, None), ("c", "t", "d", on(3, 4), on(3, 2), 2),
        (None, "t", "d", on(1, 2), None, None), ("d", "t", "d", on(2, 10), None, None)], key=repr)
    none = spark.createDataFrame([], CONTRACT)
    assert views_without_valid_contract(spark.createDataFrame(views, VIEW), none).count() == len(set(views))
    assert views_without_valid_contract(spark.createDataFrame([], VIEW), spark.createDataFrame(contracts, CONTRACT)).count() == 0
