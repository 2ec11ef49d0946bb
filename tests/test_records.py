"""Staff cleaning, people ids and the reverse-text function on built rows."""

import datetime as dt

from reelcart.functions.udfs import register_reverse_text, reversed_column
from reelcart.plans import records

STAFF_SCHEMA = "name string, units int, euros int, city string, staff_id string"
# Made-up staff records with 0 to 5 missing fields.
STAFF = [
    ("Ana", 10, 100, "Madrid", "E1"),
    (None, None, 50, "Sevilla", "E2"),
    ("Luis", 3, None, None, None),
    (None, 4, None, None, None),
    (None, None, None, None, "E5"),
    (None, None, None, None, None),
    ("Ana", 10, 100, "Madrid", "E1"),
]


def test_clean_staff_sales(spark):
    df = spark.createDataFrame(STAFF, STAFF_SCHEMA)
    got = [tuple(r) for r in records.clean_staff_sales(df).collect()]
    # Kept: rows with at most 3 NULLs. Mean units of kept rows: (10+3+10)/3 = 7.67 -> 8.
    assert sorted(got, key=repr) == sorted([
        ("Ana", 10, 100, "Madrid", "E1"),
        ("Empleado", 8, 50, "Sevilla", "E2"),
        ("Luis", 3, 50, "C.V.", "XYZ"),
        ("Ana", 10, 100, "Madrid", "E1"),
    ], key=repr)


def test_clean_staff_sales_all_null_statistic_stays_null(spark):
    df = spark.createDataFrame([("A", None, None, "X", "1"), ("B", None, None, "Y", "2")], STAFF_SCHEMA)
    got = [tuple(r) for r in records.clean_staff_sales(df).collect()]
    assert sorted(got) == [("A", None, None, "X", "1"), ("B", None, None, "Y", "2")]


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("A", 1, 1, "X", "1"), ("B", 2, 1, "X", "2"), ("C", None, 1, "X", "3")], STAFF_SCHEMA)
    units = {r.name: r.units for r in records.clean_staff_sales(df).collect()}
    assert units["C"] == 2


USERS_SCHEMA = (
    "nickname string, password string, email string, registration_date date, dni string, "
    "first_name string, last_name string, age int, mobile_number string, birth_date date"
)


def _users(spark, rows):
    d = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(n, "p", None, d, None, f, None, a, None, None) for n, f, a in rows], USERS_SCHEMA
    )


def test_people_ids_are_unique_and_follow_nickname(spark):
    rows = [(f"user{i:04d}", f"N{i}", 20 + i % 50) for i in range(500)] + [("zz", None, 30), ("aa", "Ápex", None)]
    users = _users(spark, rows).repartition(7)
    got = records.people_with_id(users).collect()
    assert len(got) == 501
    ordered = sorted(got, key=lambda r: r.nickname)
    ids = [r.id for r in ordered]
    assert len(set(ids)) == len(ids) and ids == sorted(ids)
    aa = next(r for r in got if r.nickname == "aa")
    assert aa.birth_year is None and aa.years_to_retirement is None
    u1 = next(r for r in got if r.nickname == "user0001")
    assert (u1.birth_year, u1.years_to_retirement) == (2025 - 21, 67 - 21)


def test_reverse_text_code_points(spark):
    # Made-up names, including a character outside the Basic Multilingual Plane.
    names = ["Ana", "Luis", "José", "Zoë 🎬", "", None, "éa"]
    users = _users(spark, [(f"n{i}", v, 30) for i, v in enumerate(names)])
    got = {r.nickname: r.reversed_name for r in records.reverse_names(users).collect()}
    for i, v in enumerate(names):
        assert got[f"n{i}"] == (v[::-1] if v is not None else None)
    assert got["n3"] == "🎬 ëoZ"


def test_reverse_text_sql_matches_dataframe(spark):
    users = _users(spark, [("a", "Marta", 1), ("b", None, 2), ("c", "Ñandú", 3)])
    via_sql = sorted(tuple(r) for r in records.reverse_names_sql(users).collect())
    via_df = sorted(tuple(r) for r in records.reverse_names(users).collect())
    assert via_sql == via_df
    name = register_reverse_text(spark)
    assert spark.sql(f"SELECT {name}('abc') AS r").first().r == "cba"
    assert users.select(reversed_column("first_name")).count() == 3
