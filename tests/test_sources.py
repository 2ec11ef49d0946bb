"""File sources, the partitioned dataset and JDBC range predicates."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from reelcart import schemas
from reelcart.plans import retail as R
from reelcart.sources import files
from reelcart.sources.jdbc import key_range_predicates


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


# Made-up monthly retail CSV exports: a blank line, a repeated header and a
# quoted address with commas.
JAN_CSV = """Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address
1,Desk Lamp,2,12.50,01/15/19 09:30,"1 Oak St, Albany, NY 12207"
1,Cable,1,4.00,01/15/19 09:30,"1 Oak St, Albany, NY 12207"
,,,,,
Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address
"""
FEB_CSV = """Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address
2,Cable,3,4.00,01/02/20 18:05,"9 Elm St, Portland, OR 97201"
"""


def test_retail_csv_files_read_as_text_with_source_file(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for name, text in [("orders_2019_01.csv", JAN_CSV), ("orders_2019_02.csv", FEB_CSV), ("notes.txt", "x")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    raw = files.read_retail_csv(spark, folder)
    assert raw.columns == ["order_id", "product", "quantity_ordered", "price_each", "order_date",
                           "purchase_address", "source_file"]
    rows = raw.collect()
    assert len(rows) == 5
    assert {r.source_file for r in rows} == {"orders_2019_01.csv", "orders_2019_02.csv"}
    kept = R.typed_clean(raw).collect()
    assert sorted((r.order_id, r.product, r.city) for r in kept) == [
        ("1", "Cable", "Albany"), ("1", "Desk Lamp", "Albany"), ("2", "Cable", "Portland")]
    assert dict((r.month, r.total) for r in R.monthly_revenue(R.load_clean(raw).where("year = 2019")).collect()) == {1: 29.0}


def test_tsv_and_json_and_staff_csv(spark, scratch):
    tsv = os.path.join(scratch, "credits.tsv")
    with open(tsv, "w") as fh:
        fh.write("Doe, Jane\tAlpha\t1999\n Moe\tBeta\tabc\n")
    df = files.read_tsv(spark, tsv, ["actor", "title", "year"])
    assert [tuple(r) for r in df.collect()] == [("Doe, Jane", "Alpha", "1999"), (" Moe", "Beta", "abc")]

    js = os.path.join(scratch, "people.json")
    with open(js, "w") as fh:
        fh.write('[\n{"Nombre": "Ana", "Edad": 34},\n{"Nombre": "José", "Edad": null}\n]\n')
    people = files.read_json_records(spark, js, "Nombre string, Edad long", multiline=True)
    assert [tuple(r) for r in people.collect()] == [("Ana", 34), ("José", None)]

    staff = os.path.join(scratch, "staff.csv")
    with open(staff, "w") as fh:
        fh.write("Nombre,Ventas,Euros,Ciudad,Identificador\nAna,10,x,Madrid,E1\n,,,,\n")
    got = [tuple(r) for r in files.read_staff_csv(spark, staff).collect()]
    assert got == [("Ana", 10, None, "Madrid", "E1"), (None, None, None, None, None)]


def test_partitioned_dataset_round_trip_prunes_partitions(spark, sf_small, scratch):
    raw = spark.read.schema(schemas.ORDER_LINES).parquet(os.path.join(sf_small, "order_lines.parquet"))
    result = R.load_partitioned(raw, os.path.join(scratch, "sales"))
    path = result.path
    assert result.rows_before == raw.count() and result.rows_after == R.load_clean(raw).count()
    back = R.read_sales(spark, path)
    assert back.count() == result.rows_after
    year = R.read_sales_year(spark, path, 2019)
    assert "year" not in year.columns and "month" in year.columns
    assert "PartitionFilters: [isnotnull(year" in _plan(year)
    assert year.count() == R.load_clean(raw).where(F.col("year") == 2019).count()
    assert R.yearly_reports(spark, path, 1990) is None
    assert set(R.yearly_reports(spark, path, 2019)) >= {"monthly_revenue", "top_cities"}


def test_key_range_predicates_cover_every_key_once():
    preds = key_range_predicates("nickname", ["m", "f", "t"])
    assert preds[0] == "(nickname < 'f' OR nickname IS NULL)"
    assert preds[-1] == "nickname >= 't'"
    assert len(preds) == 4
    assert key_range_predicates("title", ["O'Hara"])[1] == "title >= 'O''Hara'"


def test_quarantine_beside_clean_data(spark, sf_small, scratch):
    raw = spark.read.schema(schemas.ORDER_LINES).parquet(os.path.join(sf_small, "order_lines.parquet"))
    result = R.typed_clean_with_quarantine(raw, os.path.join(scratch, "typed"))
    clean = spark.read.parquet(result.clean_path)
    rejected = R.read_rejected(spark, result.rejected_path)
    assert rejected.columns[-1] == "reason"
    per_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert {k: v for k, v in result.rejected_per_reason.items() if v} == per_reason
    not_dated = sum(v for k, v in per_reason.items() if k != "bad_date")
    assert not_dated + clean.count() == raw.count()
    assert "PartitionFilters" in _plan(rejected.where("reason = 'header'"))


def test_statistics_reports_share_one_set_of_lines(spark, sf_small):
    raw = spark.read.schema(schemas.ORDER_LINES).parquet(os.path.join(sf_small, "order_lines.parquet"))
    out = R.statistics_reports(raw)
    assert len(out["calendar_revenue"]) == 12 and len(out["sales_histogram"]) == 50
    assert out["sales_summary"][0]["count"] == sum(r["count"] for r in out["sales_histogram"])
    assert sum(out["rejected_per_reason"].values()) == R.statistics_rejects(raw).count()


def test_inferred_csv_and_stacking(spark, scratch):
    a = os.path.join(scratch, "a.csv")
    with open(a, "w") as fh:
        fh.write("Nombre,Ventas\nAna,10\nLuis,\n")
    inferred = files.read_csv_inferred(spark, a)
    assert dict(inferred.dtypes) == {"Nombre": "string", "Ventas": "int"}
    other = spark.createDataFrame([("Eva", "Madrid")], "Nombre string, Ciudad string")
    stacked = files.stack_tables([inferred, other, inferred])
    assert stacked.columns == ["Nombre", "Ventas", "Ciudad"]
    rows = sorted(map(tuple, stacked.collect()), key=repr)
    assert rows.count(("Ana", 10, None)) == 2 and ("Eva", None, "Madrid") in rows


def test_writers_handle_empty_input(spark, scratch):
    from reelcart.streaming import views as V

    raw = spark.createDataFrame([], schemas.ORDER_LINES)
    result = R.load_partitioned(raw, os.path.join(scratch, "empty_sales"))
    assert (result.rows_before, result.rows_after) == (0, 0)
    assert R.read_sales(spark, result.path).count() == 0
    assert R.yearly_reports(spark, result.path, 2019) is None
    quarantine = R.typed_clean_with_quarantine(raw, os.path.join(scratch, "empty_typed"))
    assert sum(quarantine.rejected_per_reason.values()) == 0
    assert V.merge_views(spark.createDataFrame([], schemas.MOVIE_VIEWS), os.path.join(scratch, "facts")) == 0
