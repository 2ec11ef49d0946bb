"""Reports that share one set of rows equal the single queries, and a reload replaces the dataset."""

import os
from datetime import date

from reelcart import schemas
from reelcart.plans import catalog, films, retail
from reelcart.sources.files import current_dataset
from reelcart.sources.tables import read_table


def of(rows, report):
    return [r for r in rows if r.report == report]


def test_yearly_reports(spark, sf_small):
    rows = retail.retail_yearly_reports_job(spark, sf_small).collect()
    assert {r.label for r in of(rows, "states")} == {r.state for r in retail.distinct_states_job(spark, sf_small).collect()}
    for report, job in (("months", retail.monthly_revenue_job), ("cities", retail.top_cities_job), ("hours", retail.multi_item_orders_by_hour_job)):
        assert {r.label: r.value for r in of(rows, report)} == {
            None if r[0] is None else str(r[0]): float(r[1]) for r in job(spark, sf_small).collect()}
    assert {r.label: r.products for r in of(rows, "baskets")} == {
        str(r.order_id): r.products for r in retail.baskets_in_state_job(spark, sf_small).collect()}


def test_reload_replaces_the_dataset(spark, sf_small, scratch):
    raw, root = read_table(spark, sf_small, "order_lines"), os.path.join(scratch, "sales")
    retail.load_partitioned(raw, root)
    later = raw.where("order_date LIKE '01/0_/20 %'")
    loaded = retail.load_partitioned(later, root)
    stored = retail.read_sales(spark, current_dataset(spark, root))
    assert stored.count() == loaded.rows_after == retail.load_clean(later).count() > 0
    assert retail.yearly_report_rows(spark, current_dataset(spark, root)).count() == 0


def test_statistics_reports(spark, sf_small):
    rows = retail.statistics_reports_job(spark, sf_small).collect()
    summary = retail.sales_summary_job(spark, sf_small).first().asDict()
    assert {r.label: r.value for r in of(rows, "summary")} == {k: float(v) for k, v in summary.items()}
    assert sum(r.value for r in of(rows, "histogram")) == summary["count"]
    assert [(r.label, r.value) for r in of(rows, "calendar")] == [
        (r.month_name, r.total) for r in retail.calendar_revenue_job(spark, sf_small).collect()]
    assert of(rows, "rejected")[0].value == retail.retail_statistics_rejects_job(spark, sf_small).count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_statistics_reports_read_the_lines_once(spark):
    line = lambda product="Cable", quantity="2", price="1.5", date="1/2/19 3:04", order="1", source="a.csv": (
        order, product, quantity, price, date, "1 Elm St, Dallas, TX 75001", source)
    # Made up for the test: two equal lines, one of no file, a header, lines with a missing text and lines with a malformed one.
    lines = [line(), line(), line("Lamp", " 1 ", "12", "12/31/19 23:59", source=None), line(order="Order ID"), (None,) * 6 + ("a.csv",),
             line(product=None), line(quantity="NA"), line(quantity="two"), line(price="$3"), line(date="2019-01-02"), line(quantity="x", price="y")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(lines, 3).map(counted), schemas.ORDER_LINES)
    found = retail.statistics_reports(raw)
    assert read.value == len(lines)
    assert found["rejected_per_reason"] == {"bad_quantity": 2, "bad_price": 1, "bad_date": 1}
    assert (found["sales_summary"][0]["count"], found["sales_summary"][0]["mean"]) == (3, 6.0)
    assert [tuple(r) for r in found["top_products"]] == [("Cable", 4.0), ("Lamp", 1.0)]
    assert [tuple(r) for r in found["months_by_revenue"]] == [("Diciembre", 12.0), ("Enero", 6.0)]


def test_film_reports(spark, sf_small):
    rows = films.film_reports_job(spark, sf_small).collect()
    credits, scores = (read_table(spark, sf_small, t) for t in ("film_credits", "film_scores"))
    assert of(rows, "joined")[0]["count"] == credits.join(scores, ["title", "year"]).count()
    assert {(r.year, r.title, r.rating, r.actor) for r in of(rows, "best_film")} == {
        tuple(r) for r in films.best_film_per_year_job(spark, sf_small).collect()}
    assert [(r.actor, r.costar, r["count"]) for r in of(rows, "costars")] == [
        tuple(r) for r in films.top_costar_pairs_job(spark, sf_small).collect()]


def test_churn_of_a_returning_user(spark):
    day = lambda text: None if text is None else date.fromisoformat(text)
    periods = [("a", "2025-01-31", "2025-02-01"), ("a", "2025-04-02", None), ("b", "2025-02-10", "2025-02-20"), ("c", "2025-03-01", "2025-02-01")]
    columns = {f.name for f in schemas.ALL_TABLES["contracts"].fields}
    assert {"user_nickname", "start_date", "end_date"} <= columns
    rows = spark.createDataFrame([(u, day(s), day(e)) for u, s, e in periods], "user_nickname string, start_date date, end_date date")
    found = [(str(r.month)[:7], r.subscribers, r.joined, r.lost) for r in catalog.subscriber_churn(rows).orderBy("month").collect()]
    assert found == [("2025-01", 1, 1, 0), ("2025-02", 2, 1, 0), ("2025-03", 0, 0, 2), ("2025-04", 1, 1, 0), ("2025-05", 1, 0, 0)]


def test_products_of_the_same_order(spark):
    sales = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "c"), (4, "a"), (4, "b")], "order_id int, product string")
    found = {(r.product, r.other_product): tuple(r)[2:] for r in retail.products_bought_together(sales).collect()}
    assert found == {("a", "b"): (2, 2 / 3, (2 / 3) / (2 / 4)), ("b", "a"): (2, 1.0, 1.0 / (3 / 4))}


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("2\n",), ("2",)], "n string")
    from reelcart.functions.parsing import decimal_text_to_double, int_or_null

    assert [tuple(r) for r in rows.select(int_or_null("n"), decimal_text_to_double("n")).collect()] == [(None, None), (2, 2.0)]
