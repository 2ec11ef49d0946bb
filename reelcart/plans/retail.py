"""Retail order lines: three cleaners, the partitioned dataset and its reports.

Raw lines arrive as text exactly as in the monthly CSV exports (blank lines,
repeated headers, dirty numbers and dates). Three cleaners serve three uses:

* ``typed_clean`` types every field strictly and drops lines that do not
  type, but keeps lines whose date does not parse (their date is NULL);
* ``load_clean`` keeps lines with a usable order id and all fields present,
  turning bad numbers and dates into NULL, for the partitioned dataset;
* ``statistics_lines`` drops anything missing or malformed and computes the
  line amount and the Spanish month name for the statistics reports.

Money totals are summed as decimals so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelcart.functions import parsing as P
from reelcart.operators.observed import observed_counts
from reelcart.operators.relational import exact_sum_as_double, order_bounded, top_k
from reelcart.operators.stats import equal_width_histogram, summary_statistics
from reelcart.plans.films import persisted
from reelcart.session import work_dir
from reelcart.sources.files import current_dataset, read_partitioned, replace_dataset
from reelcart.sources.tables import read_table

DATA_FIELDS = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]
LINE_TEXTS = ["source_file", *DATA_FIELDS]
HEADER_PRODUCT = "Product"
HEADER_ORDER_ID = "Order ID"
HEADER_ORDER_DATE = "Order Date"

SALES_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("product", StringType()),
    StructField("quantity_ordered", IntegerType()),
    StructField("price_each", DoubleType()),
    StructField("order_date", TimestampType()),
    StructField("purchase_address", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
])


def _all_present(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- cleaners -----------------------------------------------------------------------------

def typed_clean(raw: DataFrame) -> DataFrame:
    """Strictly typed lines: drop lines with an untyped field and header lines.

    A date that does not match ``MM/dd/yy HH:mm`` becomes NULL and the line
    stays; city and state come from the trailing ``, City, ST 12345``.
    """
    typed = raw.select(
        "order_id",
        "product",
        P.int_or_null("quantity_ordered").alias("quantity_ordered"),
        P.decimal_text_to_double("price_each").alias("price_each"),
        F.col("order_date").alias("_date_text"),
        "purchase_address",
    )
    kept = typed.where(
        _all_present(["order_id", "product", "quantity_ordered", "price_each", "_date_text", "purchase_address"])
        & (F.col("product") != HEADER_PRODUCT)
    )
    ts = P.parse_retail_time("_date_text")
    city, state = P.address_city_state_regex("purchase_address")
    return kept.select(
        "order_id", "product", "quantity_ordered", "price_each",
        ts.alias("order_date"), "purchase_address",
        city.alias("city"), state.alias("state"),
        F.month(ts).alias("month"), F.year(ts).alias("year"),
    )


def load_keep_condition() -> F.Column:
    """Lines the load keeps: an integer order id and the other five fields present."""
    return P.bigint_or_null("order_id").isNotNull() & _all_present(DATA_FIELDS[1:])


def load_clean(raw: DataFrame) -> DataFrame:
    """Lines for the partitioned dataset: bad numbers and dates become NULL, lines stay."""
    kept = raw.where(load_keep_condition())
    ts = P.parse_retail_time("order_date")
    city, state = P.address_city_state_split("purchase_address")
    return kept.select(
        P.bigint_or_null("order_id").alias("order_id"),
        "product",
        P.int_or_null("quantity_ordered", allow_outer_spaces=True).alias("quantity_ordered"),
        P.decimal_text_to_double("price_each", allow_outer_spaces=True).alias("price_each"),
        ts.alias("order_date"),
        "purchase_address",
        city.alias("city"),
        state.alias("state"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Lines before and after the load's cleaning, counted in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(load_keep_condition()).alias("rows_after"),
    )


def _statistics_parsed(raw: DataFrame, texts: Sequence[str] = LINE_TEXTS) -> DataFrame:
    """Complete lines with their numbers and dates parsed, NULL where malformed, and the raw ``texts``."""
    present = F.lit(True)
    for c in DATA_FIELDS:
        present = present & ~P.is_missing_text(c)
    candidates = raw.where(present & (F.col("order_id") != HEADER_ORDER_ID))
    return candidates.select(
        *texts,
        P.decimal_text_to_double("quantity_ordered", allow_outer_spaces=True).alias("_q"),
        P.decimal_text_to_double("price_each", allow_outer_spaces=True).alias("_p"),
        P.parse_loose_retail_time("order_date").alias("_ts"),
    )


def statistics_lines(raw: DataFrame, texts: Sequence[str] = LINE_TEXTS) -> DataFrame:
    """Complete, well-formed lines with their amount and Spanish month name.

    Fields that stay text are left out unless ``texts`` names them.
    """
    parsed = _statistics_parsed(raw, texts).where(
        F.col("_q").isNotNull() & F.col("_p").isNotNull() & F.col("_ts").isNotNull()
    )
    typed = {"quantity_ordered": "_q", "price_each": "_p", "order_date": "_ts"}
    return parsed.select(
        *[F.col(typed.get(c, c)).alias(c) for c in DATA_FIELDS if c in typed or c in texts],
        (F.col("_q") * F.col("_p")).alias("amount"),
        P.spanish_month_name(F.month("_ts")).alias("month_name"),
    )


def statistics_rejects(raw: DataFrame, texts: Sequence[str] = LINE_TEXTS) -> DataFrame:
    """Complete lines left out of the statistics for a bad number or date: their raw ``texts`` and the reason."""
    parsed = _statistics_parsed(raw, texts)
    reason = (
        F.when(F.col("_q").isNull(), F.lit("bad_quantity"))
        .when(F.col("_p").isNull(), F.lit("bad_price"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
    )
    return parsed.select(*texts, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line that typed cleaning drops or cannot date, with the first reason.

    Reasons, in order: blank, header, missing_field, bad_quantity, bad_price,
    and bad_date for kept lines whose date does not parse.
    """
    q = P.int_or_null("quantity_ordered")
    p = P.decimal_text_to_double("price_each")
    all_null = F.lit(True)
    for c in DATA_FIELDS:
        all_null = all_null & F.col(c).isNull()
    any_null = ~_all_present(DATA_FIELDS)
    header = (F.col("product") == HEADER_PRODUCT) | (F.col("order_id") == HEADER_ORDER_ID)
    dropped = any_null | q.isNull() | p.isNull() | (F.col("product") == HEADER_PRODUCT)
    reason = (
        F.when(~dropped, F.when(P.parse_retail_time("order_date").isNull(), F.lit("bad_date")))
        .when(all_null, F.lit("blank"))
        .when(header, F.lit("header"))
        .when(any_null, F.lit("missing_field"))
        .when(q.isNull(), F.lit("bad_quantity"))
        .when(p.isNull(), F.lit("bad_price"))
    )
    return raw.select("source_file", *DATA_FIELDS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


REJECT_REASONS = ["blank", "header", "missing_field", "bad_quantity", "bad_price", "bad_date"]

YEARLY_REPORTS_SCHEMA = "report string, label string, value double, products array<string>"
REJECTED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["source_file", *DATA_FIELDS, "reason"]]
)


@dataclass
class QuarantineResult:
    """Where typed cleaning put its output and how many lines went where."""

    clean_path: str
    rejected_path: str
    rejected_per_reason: dict[str, int]


def typed_clean_with_quarantine(raw: DataFrame, path: str) -> QuarantineResult:
    """Write the typed clean lines and, beside them, every line they drop or cannot date.

    Rejected lines go to ``<path>/rejected`` partitioned by reason, with their
    raw texts; the lines per reason are observed while writing. The input is
    read once and kept for the second dataset.
    """
    clean_path, rejected_path = f"{path.rstrip('/')}/clean", f"{path.rstrip('/')}/rejected"
    per_reason = Observation("quarantine")
    with persisted(raw.select("source_file", *DATA_FIELDS)) as lines:
        typed_clean(lines).write.mode("errorifexists").parquet(clean_path)
        rejected = rejected_lines(lines).observe(
            per_reason, *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
        )
        rejected.write.mode("errorifexists").partitionBy("reason").parquet(rejected_path)
    return QuarantineResult(clean_path, rejected_path, observed_counts(per_reason, REJECT_REASONS))


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines written by :func:`typed_clean_with_quarantine`."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(path)


def address_parts(raw: DataFrame, method: str = "regex") -> DataFrame:
    """City and state of each distinct purchase address, by ``regex`` or ``split``."""
    addresses = raw.where(F.col("purchase_address").isNotNull()).select("purchase_address").distinct()
    if method == "regex":
        city, state = P.address_city_state_regex("purchase_address")
    else:
        city, state = P.address_city_state_split("purchase_address")
    return addresses.select("purchase_address", city.alias("city"), state.alias("state"))


def sample_order_dates(raw: DataFrame, source_file: str = "orders_2019_01.csv", n: int = 10) -> DataFrame:
    """Up to ``n`` smallest distinct raw date texts of one file, to profile the format."""
    dates = (
        raw.where(
            (F.col("source_file") == source_file)
            & F.col("order_date").isNotNull()
            & (F.col("order_date") != HEADER_ORDER_DATE)
        )
        .select("order_date")
        .distinct()
    )
    return top_k(dates, [F.asc("order_date")], n)


# --- partitioned dataset ------------------------------------------------------------------

@dataclass
class LoadResult:
    """Outcome of a partitioned load: where it went and the line counts."""

    path: str
    rows_before: int
    rows_after: int


def load_partitioned(raw: DataFrame, root: str) -> LoadResult:
    """Clean all lines and make them the content of the dataset at ``root``, by year then month.

    What an earlier load stored there is replaced.

    Lines whose date does not parse land under the NULL year and month. The
    line counts before and after cleaning are observed during the write, so
    the raw lines are read once.
    """
    audit = Observation("retail-load")
    observed = raw.observe(
        audit,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(load_keep_condition()).alias("rows_after"),
    )
    path = replace_dataset(load_clean(observed), root, ["year", "month"])
    counts = observed_counts(audit, ["rows_before", "rows_after"])
    return LoadResult(path, counts["rows_before"], counts["rows_after"])


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned sales dataset with its declared schema."""
    return read_partitioned(spark, path, SALES_SCHEMA)


def read_sales_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year of the dataset; the filter prunes to that year's folders only."""
    return read_sales(spark, path).where(F.col("year") == year).drop("year")


def yearly_reports(spark: SparkSession, path: str, year: int = 2019) -> dict[str, DataFrame] | None:
    """The yearly reports over one year read back from the dataset; None when the year is absent."""
    sales = read_sales(spark, path).where(F.col("year") == year)
    if sales.isEmpty():
        return None
    return {
        "distinct_states": distinct_states(sales),
        "monthly_revenue": monthly_revenue(sales),
        "top_cities": top_cities(sales),
        "multi_item_orders_by_hour": multi_item_orders_by_hour(sales),
        "baskets_in_state": baskets_in_state(sales),
    }


def yearly_report_rows(spark: SparkSession, path: str, year: int = 2019) -> DataFrame:
    """All yearly reports as one table of ``report, label, value, products``; empty when the year is absent."""
    found = yearly_reports(spark, path, year)
    if found is None:
        return spark.createDataFrame([], YEARLY_REPORTS_SCHEMA)
    products = F.lit(None).cast("array<string>")
    shape = {
        "states": (found["distinct_states"], "state", F.lit(None), products),
        "months": (found["monthly_revenue"], "month", F.col("total"), products),
        "cities": (found["top_cities"], "city", F.col("units"), products),
        "hours": (found["multi_item_orders_by_hour"], "hour", F.col("num_orders"), products),
        "baskets": (found["baskets_in_state"], "order_id", F.size("products"), F.col("products")),
    }
    parts = [rows.select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"),
                         value.cast("double").alias("value"), products.alias("products"))
             for name, (rows, label, value, products) in shape.items()]
    return reduce(DataFrame.unionByName, parts)


# --- reports over cleaned sales -----------------------------------------------------------

def distinct_states(sales: DataFrame) -> DataFrame:
    """States with sales, the NULL state included."""
    return sales.select("state").distinct()


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month, quantity times unit price, in month order."""
    line_amount = F.col("quantity_ordered") * F.col("price_each")
    totals = sales.groupBy("month").agg(exact_sum_as_double(line_amount).alias("total"))
    return order_bounded(totals, "month")


def top_cities(sales: DataFrame, k: int = 10) -> DataFrame:
    """Cities with the most units; same-named cities of different states merge."""
    units = sales.groupBy("city").agg(F.sum("quantity_ordered").cast("bigint").alias("units"))
    return top_k(units, [F.desc_nulls_last("units"), F.asc_nulls_last("city")], k)


def multi_item_orders_by_hour(sales: DataFrame, min_lines: int = 2) -> DataFrame:
    """Per hour of day, orders with at least ``min_lines`` lines in that hour."""
    per_order = (
        sales.groupBy("order_id", F.hour("order_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") >= min_lines)
    )
    per_hour = per_order.groupBy("hour").agg(F.count(F.lit(1)).alias("num_orders"))
    return order_bounded(per_hour, "hour")


def baskets_in_state(sales: DataFrame, state: str = "NY", min_products: int = 2) -> DataFrame:
    """Orders of one state with at least ``min_products`` distinct products, with the sorted set."""
    return (
        sales.where((F.col("state") == state) & F.col("product").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product")).alias("products"))
        .where(F.size("products") >= min_products)
    )


def partition_summary(sales: DataFrame) -> DataFrame:
    """Month partitions per year; the NULL year and NULL month are values too."""
    return (
        sales.select("year", "month")
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("num_months"))
    )


# --- statistics reports -------------------------------------------------------------------

def sales_summary(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Summary statistics of the line amounts (exact or approximate quartiles)."""
    return summary_statistics(lines, "amount", exact=exact)


def months_by_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per Spanish month name, all years merged, highest first."""
    totals = lines.groupBy("month_name").agg(exact_sum_as_double(F.col("amount")).alias("total"))
    return order_bounded(totals, F.desc("total"), "month_name")


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units, ties by product."""
    units = lines.groupBy("product").agg(exact_sum_as_double(F.col("quantity_ordered")).alias("units"))
    return top_k(units, [F.desc("units"), F.asc("product")], k)


def sales_histogram(lines: DataFrame, bins: int = 50) -> DataFrame:
    """Line amounts in ``bins`` equal-width bins."""
    return equal_width_histogram(lines, "amount", bins)


def calendar_revenue(lines: DataFrame) -> DataFrame:
    """Twelve rows, January to December; NULL total for a month without sales.

    The twelve months are added as rows with no amount and everything is
    summed in one aggregation, so no join is needed: a month without sales
    only has its NULL row, and its sum stays NULL.
    """
    spark = lines.sparkSession
    sold = lines.select(F.month("order_date").alias("month"), F.col("amount").alias("_amount"))
    months = spark.range(1, 13).select(
        F.col("id").cast("int").alias("month"), F.lit(None).cast("double").alias("_amount")
    )
    totals = sold.unionByName(months).groupBy("month").agg(
        exact_sum_as_double(F.col("_amount")).alias("total")
    )
    calendar = totals.select("month", P.spanish_month_name(F.col("month")).alias("month_name"), "total")
    return order_bounded(calendar, "month")


def statistics_reports(raw: DataFrame) -> dict[str, list]:
    """Run the five statistics reports over one cached set of parsed lines.

    Returns their rows (all bounded: one summary row, at most twelve months,
    five products, the bins) and the lines rejected per reason.
    """
    texts = ["product"]
    # Clean and rejected lines are both taken from the parsed lines, which Spark reads from the cache.
    with persisted(_statistics_parsed(raw, texts)):
        lines = statistics_lines(raw, texts)
        rejects = statistics_rejects(raw, texts).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
        return {
            "sales_summary": sales_summary(lines).collect(),
            "months_by_revenue": months_by_revenue(lines).collect(),
            "top_products": top_products(lines).collect(),
            "sales_histogram": sales_histogram(lines).collect(),
            "calendar_revenue": calendar_revenue(lines).collect(),
            "rejected_per_reason": {r.reason: r.lines for r in rejects.collect()},
        }


def products_bought_together(sales: DataFrame) -> DataFrame:
    """How often two products are in one order, and how strongly one suggests the other.

    Baskets are the distinct products of each order. Orders with the same set
    are counted once with their number, so pairs are formed per kind of basket
    and not per order.
    """
    baskets = sales.groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("products"))
    kinds = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    per_product = kinds.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = kinds.select("n", "products", F.explode("products").alias("product")).select(
        "n", "product", F.explode("products").alias("other_product")).where("product <> other_product")
    together = pairs.groupBy("product", "other_product").agg(F.sum("n").alias("num_orders"))
    other = per_product.select(F.col("product").alias("other_product"), F.col("n").alias("others"))
    total = kinds.agg(F.sum("n").alias("total"))
    confidence = F.col("num_orders") / F.col("n")
    return together.join(per_product, "product").join(other, "other_product").select(
        "product", "other_product", "num_orders", confidence.alias("confidence"),
        (confidence / (F.col("others") / total.scalar())).alias("lift"))


# --- jobs over a table folder ------------------------------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def _sales_of_year(spark, base_dir, year: int = 2019) -> DataFrame:
    return load_clean(_raw(spark, base_dir)).where(F.col("year") == year)


def retail_typed_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly typed retail lines with city, state, month and year. Reads ``order_lines``."""
    return typed_clean(_raw(spark, base_dir))


def retail_partitioned_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cleaned lines as a new year/month partitioned dataset and reads it back.

    Reads ``order_lines``.
    """
    result = load_partitioned(_raw(spark, base_dir), work_dir(spark, "retail-sales"))
    return read_sales(spark, result.path)


def sales_year_roundtrip_job(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    """Writes the dataset, then reads one year's folders only (year dropped).

    Reads ``order_lines``.
    """
    result = load_partitioned(_raw(spark, base_dir), work_dir(spark, "retail-sales"))
    return read_sales_year(spark, result.path, year)


def partition_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month partitions per year that the dataset has, from the cleaned lines. Reads ``order_lines``."""
    return partition_summary(load_clean(_raw(spark, base_dir)))


def partition_summary_from_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month partitions per year of the stored dataset, without cleaning lines again. Reads ``order_lines``."""
    root = work_dir(spark, "retail-sales")
    load_partitioned(_raw(spark, base_dir), root)
    return partition_summary(read_sales(spark, current_dataset(spark, root)))


def retail_yearly_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads all lines, reads 2019 back from the dataset and reports on it. Reads ``order_lines``."""
    root = work_dir(spark, "retail-sales")
    load_partitioned(_raw(spark, base_dir), root)
    return yearly_report_rows(spark, current_dataset(spark, root))


def products_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products of the same order, with confidence and lift. Reads ``order_lines``."""
    return products_bought_together(load_clean(_raw(spark, base_dir)))


def statistics_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All statistics reports over one kept set of lines, as one small table. Reads ``order_lines``."""
    found = statistics_reports(_raw(spark, base_dir))
    rows = [("summary", k, None if v is None else float(v), None, None) for k, v in found["sales_summary"][0].asDict().items()]
    rows += [("months", r.month_name, r.total, None, None) for r in found["months_by_revenue"]]
    rows += [("products", r.product, float(r.units), None, None) for r in found["top_products"]]
    rows += [("histogram", str(r.bin), float(r["count"]), r.lo, r.hi) for r in found["sales_histogram"]]
    rows += [("calendar", r.month_name, r.total, None, None) for r in found["calendar_revenue"]]
    rows.append(("rejected", "lines", float(sum(found["rejected_per_reason"].values())), None, None))
    return spark.createDataFrame(rows, "report string, label string, value double, lo double, hi double")


def cleaning_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines before and after the load's cleaning, in one pass. Reads ``order_lines``."""
    return cleaning_audit(_raw(spark, base_dir))


def sample_order_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten smallest distinct raw date texts of the January 2019 file. Reads ``order_lines``."""
    return sample_order_dates(_raw(spark, base_dir))


def address_regex_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and state of each distinct address from its trailing pattern. Reads ``order_lines``."""
    return address_parts(_raw(spark, base_dir), "regex")


def address_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and state of each distinct address from its comma fields. Reads ``order_lines``."""
    return address_parts(_raw(spark, base_dir), "split")


def retail_rejected_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes typed clean lines and, beside them, every rejected line with its reason; returns the rejected lines.

    Reads ``order_lines``.
    """
    result = typed_clean_with_quarantine(_raw(spark, base_dir), work_dir(spark, "retail-quarantine"))
    return read_rejected(spark, result.rejected_path)


def distinct_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """States with 2019 sales. Reads ``order_lines``."""
    return distinct_states(_sales_of_year(spark, base_dir))


def monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """2019 revenue per month, exact decimal sums, in month order. Reads ``order_lines``."""
    return monthly_revenue(_sales_of_year(spark, base_dir))


def top_cities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten cities with the most 2019 units. Reads ``order_lines``."""
    return top_cities(_sales_of_year(spark, base_dir))


def multi_item_orders_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of day, 2019 orders with at least two lines in that hour. Reads ``order_lines``."""
    return multi_item_orders_by_hour(_sales_of_year(spark, base_dir))


def baskets_in_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """2019 New York orders with at least two distinct products. Reads ``order_lines``."""
    return baskets_in_state(_sales_of_year(spark, base_dir))


def retail_statistics_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines with amount and Spanish month name. Reads ``order_lines``."""
    return statistics_lines(_raw(spark, base_dir))


def retail_statistics_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete lines the statistics cleaner leaves out, with the reason. Reads ``order_lines``."""
    return statistics_rejects(_raw(spark, base_dir))


def sales_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of line amounts.

    Reads ``order_lines``.
    """
    return sales_summary(statistics_lines(_raw(spark, base_dir)), exact=True)


def sales_summary_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary with approximate quartiles from one pass. Reads ``order_lines``."""
    return sales_summary(statistics_lines(_raw(spark, base_dir)), exact=False)


def months_by_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per Spanish month name, all years merged, highest first. Reads ``order_lines``."""
    return months_by_revenue(statistics_lines(_raw(spark, base_dir)))


def top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products with the most units. Reads ``order_lines``."""
    return top_products(statistics_lines(_raw(spark, base_dir)))


def sales_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line amounts in fifty equal-width bins, empty bins kept. Reads ``order_lines``."""
    return sales_histogram(statistics_lines(_raw(spark, base_dir)))


def calendar_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue for January to December, NULL for months without sales. Reads ``order_lines``."""
    return calendar_revenue(statistics_lines(_raw(spark, base_dir)))


# --- the same questions in plain SQL, compared with the jobs by the tests ----------------------------

_INT_RE = "'[+-]?[0-9]+'"
_DEC_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_STRICT_TS = (
    "CASE WHEN regexp_full_match({d}, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime('20' || substr({d}, 7, 2) || '-' || substr({d}, 1, 2) || '-' || "
    "substr({d}, 4, 2) || ' ' || substr({d}, 10, 5), '%Y-%m-%d %H:%M') END"
)
_LOOSE_PAT = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$'"
_LOOSE_TS = (
    "CASE WHEN regexp_matches({d}, " + _LOOSE_PAT + ") THEN try_strptime("
    "CAST(CAST(regexp_extract({d}, " + _LOOSE_PAT + ", 3) AS INTEGER) + "
    "CASE WHEN CAST(regexp_extract({d}, " + _LOOSE_PAT + ", 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END AS VARCHAR)"
    " || '-' || regexp_extract({d}, " + _LOOSE_PAT + ", 1) || '-' || regexp_extract({d}, " + _LOOSE_PAT + ", 2)"
    " || ' ' || regexp_extract({d}, " + _LOOSE_PAT + ", 4) || ':' || regexp_extract({d}, " + _LOOSE_PAT + ", 5),"
    " '%Y-%m-%d %H:%M') END"
)
_ADDRESS_RE = r"',\s([^,]+),\s([A-Z]{2}) \d{5}$'"
_SPANISH = "[" + ", ".join(f"'{m}'" for m in P.SPANISH_MONTHS) + "]"

LOAD_CLEAN_SQL = f"""
SELECT CAST(order_id AS BIGINT) AS order_id, product,
  CASE WHEN regexp_full_match(trim(quantity_ordered), {_INT_RE})
       THEN TRY_CAST(trim(quantity_ordered) AS INTEGER) END AS quantity_ordered,
  CASE WHEN regexp_full_match(trim(price_each), {_DEC_RE})
       THEN TRY_CAST(trim(price_each) AS DOUBLE) END AS price_each,
  {_STRICT_TS.replace("{d}", "order_date")} AS order_date,
  purchase_address,
  trim(string_split(purchase_address, ',')[2]) AS city,
  string_split(trim(string_split(purchase_address, ',')[3]), ' ')[1] AS state,
  CAST(year({_STRICT_TS.replace("{d}", "order_date")}) AS INTEGER) AS year,
  CAST(month({_STRICT_TS.replace("{d}", "order_date")}) AS INTEGER) AS month
FROM order_lines
WHERE regexp_full_match(order_id, {_INT_RE}) AND TRY_CAST(order_id AS BIGINT) IS NOT NULL
  AND product IS NOT NULL AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
  AND order_date IS NOT NULL AND purchase_address IS NOT NULL
"""

RETAIL_PARTITIONED_LOAD_SQL = LOAD_CLEAN_SQL
_SALES_2019 = f"(SELECT * FROM ({LOAD_CLEAN_SQL}) WHERE year = 2019)"

SALES_YEAR_ROUNDTRIP_SQL = f"""
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, city, state, month
FROM {_SALES_2019}
"""

PARTITION_SUMMARY_SQL = f"""
SELECT year, count(*) AS num_months FROM (SELECT DISTINCT year, month FROM ({LOAD_CLEAN_SQL})) GROUP BY year
"""

DISTINCT_STATES_SQL = f"SELECT DISTINCT state FROM {_SALES_2019}"

MONTHLY_REVENUE_SQL = f"""
SELECT month, CAST(sum(CAST(quantity_ordered * price_each AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM {_SALES_2019} GROUP BY month ORDER BY month
"""

TOP_CITIES_SQL = f"""
SELECT city, CAST(sum(quantity_ordered) AS BIGINT) AS units FROM {_SALES_2019}
GROUP BY city ORDER BY units DESC NULLS LAST, city NULLS LAST LIMIT 10
"""

MULTI_ITEM_ORDERS_BY_HOUR_SQL = f"""
SELECT CAST(h AS INTEGER) AS hour, count(*) AS num_orders FROM (
  SELECT order_id, hour(order_date) AS h FROM {_SALES_2019}
  GROUP BY order_id, hour(order_date) HAVING count(*) >= 2)
GROUP BY h ORDER BY h
"""

BASKETS_IN_STATE_SQL = f"""
SELECT order_id, list_sort(list(DISTINCT product)) AS products FROM {_SALES_2019}
WHERE state = 'NY' AND product IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT product) >= 2
"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_before,
  count(*) FILTER (WHERE regexp_full_match(order_id, {_INT_RE}) AND TRY_CAST(order_id AS BIGINT) IS NOT NULL
    AND product IS NOT NULL AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
    AND order_date IS NOT NULL AND purchase_address IS NOT NULL) AS rows_after
FROM order_lines
"""

RETAIL_TYPED_CLEAN_SQL = f"""
WITH t AS (
  SELECT order_id, product,
    CASE WHEN regexp_full_match(quantity_ordered, {_INT_RE}) THEN TRY_CAST(quantity_ordered AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(price_each, {_DEC_RE}) THEN TRY_CAST(price_each AS DOUBLE) END AS p,
    order_date AS d, purchase_address
  FROM order_lines)
SELECT order_id, product, q AS quantity_ordered, p AS price_each,
  {_STRICT_TS.replace("{d}", "d")} AS order_date, purchase_address,
  regexp_extract(purchase_address, {_ADDRESS_RE}, 1) AS city,
  regexp_extract(purchase_address, {_ADDRESS_RE}, 2) AS state,
  CAST(month({_STRICT_TS.replace("{d}", "d")}) AS INTEGER) AS month,
  CAST(year({_STRICT_TS.replace("{d}", "d")}) AS INTEGER) AS year
FROM t
WHERE order_id IS NOT NULL AND product IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL
  AND d IS NOT NULL AND purchase_address IS NOT NULL AND product <> 'Product'
"""

SAMPLE_ORDER_DATES_SQL = """
SELECT DISTINCT order_date FROM order_lines
WHERE source_file = 'orders_2019_01.csv' AND order_date IS NOT NULL AND order_date <> 'Order Date'
ORDER BY order_date LIMIT 10
"""

ADDRESS_REGEX_SQL = f"""
SELECT purchase_address,
  regexp_extract(purchase_address, {_ADDRESS_RE}, 1) AS city,
  regexp_extract(purchase_address, {_ADDRESS_RE}, 2) AS state
FROM (SELECT DISTINCT purchase_address FROM order_lines WHERE purchase_address IS NOT NULL)
"""

ADDRESS_SPLIT_SQL = """
SELECT purchase_address,
  trim(string_split(purchase_address, ',')[2]) AS city,
  string_split(trim(string_split(purchase_address, ',')[3]), ' ')[1] AS state
FROM (SELECT DISTINCT purchase_address FROM order_lines WHERE purchase_address IS NOT NULL)
"""

RETAIL_REJECTED_LINES_SQL = f"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity_ordered, {_INT_RE}) THEN TRY_CAST(quantity_ordered AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(price_each, {_DEC_RE}) THEN TRY_CAST(price_each AS DOUBLE) END AS p,
    (order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
      OR order_date IS NULL OR purchase_address IS NULL) AS any_null
  FROM order_lines),
r AS (
  SELECT *, CASE
    WHEN NOT (any_null OR q IS NULL OR p IS NULL OR product = 'Product') THEN
      CASE WHEN {_STRICT_TS.replace("{d}", "order_date")} IS NULL THEN 'bad_date' END
    WHEN order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
      AND order_date IS NULL AND purchase_address IS NULL THEN 'blank'
    WHEN product = 'Product' OR order_id = 'Order ID' THEN 'header'
    WHEN any_null THEN 'missing_field'
    WHEN q IS NULL THEN 'bad_quantity'
    WHEN p IS NULL THEN 'bad_price'
  END AS reason FROM t)
SELECT source_file, order_id, product, quantity_ordered, price_each, order_date, purchase_address, reason
FROM r WHERE reason IS NOT NULL
"""

_MISSING = "({c} IS NULL OR {c} IN ('', 'NA', 'null'))"
STATISTICS_LINES_SQL = f"""
WITH f AS (
  SELECT * FROM order_lines
  WHERE NOT ({' OR '.join(_MISSING.format(c=c) for c in DATA_FIELDS)}) AND order_id <> 'Order ID'),
p AS (
  SELECT order_id, product,
    CASE WHEN regexp_full_match(trim(quantity_ordered), {_DEC_RE}) THEN TRY_CAST(trim(quantity_ordered) AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(trim(price_each), {_DEC_RE}) THEN TRY_CAST(trim(price_each) AS DOUBLE) END AS pr,
    {_LOOSE_TS.replace("{d}", "order_date")} AS ts,
    purchase_address
  FROM f)
SELECT order_id, product, q AS quantity_ordered, pr AS price_each, ts AS order_date, purchase_address,
  q * pr AS amount, {_SPANISH}[month(ts)] AS month_name
FROM p WHERE q IS NOT NULL AND pr IS NOT NULL AND ts IS NOT NULL
"""

RETAIL_STATISTICS_REPORT_SQL = STATISTICS_LINES_SQL
_LINES = f"({STATISTICS_LINES_SQL})"

SALES_SUMMARY_SQL = f"""
SELECT count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
  quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
  quantile_cont(amount, 0.75) AS p75, max(amount) AS max
FROM {_LINES}
"""

MONTHS_BY_REVENUE_SQL = f"""
SELECT month_name, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM {_LINES} GROUP BY month_name ORDER BY total DESC, month_name
"""

TOP_PRODUCTS_SQL = f"""
SELECT product, CAST(sum(CAST(quantity_ordered AS DECIMAL(38,10))) AS DOUBLE) AS units
FROM {_LINES} GROUP BY product ORDER BY units DESC, product LIMIT 5
"""

CALENDAR_REVENUE_SQL = f"""
WITH m AS (SELECT month_name, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total
           FROM {_LINES} GROUP BY month_name),
d AS (SELECT CAST(i AS INTEGER) AS month, {_SPANISH}[i] AS month_name FROM range(1, 13) t(i))
SELECT d.month, d.month_name, m.total FROM d LEFT JOIN m USING (month_name) ORDER BY d.month
"""

SALES_HISTOGRAM_SQL = f"""
WITH l AS {_LINES},
b AS (SELECT min(amount) AS lo0, max(amount) AS hi0 FROM l),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM e),
c AS (SELECT least(CAST(floor((amount - w.lo) / w.width) AS INTEGER) + 1, 50) AS bin, count(*) AS n
      FROM l, w WHERE amount IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT r.bin, w.lo + (r.bin - 1) * w.width AS lo, w.lo + r.bin * w.width AS hi,
       coalesce(c.n, 0) AS count
FROM r CROSS JOIN w LEFT JOIN c ON c.bin = r.bin
"""

RETAIL_STATISTICS_REJECTS_SQL = f"""
WITH f AS (
  SELECT * FROM order_lines
  WHERE NOT ({' OR '.join(_MISSING.format(c=c) for c in DATA_FIELDS)}) AND order_id <> 'Order ID'),
p AS (
  SELECT source_file, order_id, product, quantity_ordered, price_each, order_date, purchase_address,
    CASE WHEN regexp_full_match(trim(quantity_ordered), {_DEC_RE}) THEN TRY_CAST(trim(quantity_ordered) AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(trim(price_each), {_DEC_RE}) THEN TRY_CAST(trim(price_each) AS DOUBLE) END AS pr,
    {_LOOSE_TS.replace("{d}", "order_date")} AS ts
  FROM f)
SELECT source_file, order_id, product, quantity_ordered, price_each, order_date, purchase_address,
  CASE WHEN q IS NULL THEN 'bad_quantity' WHEN pr IS NULL THEN 'bad_price' ELSE 'bad_date' END AS reason
FROM p WHERE q IS NULL OR pr IS NULL OR ts IS NULL
"""

PARTITION_SUMMARY_FROM_DATASET_SQL = PARTITION_SUMMARY_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product FROM ({LOAD_CLEAN_SQL})),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product, y.product AS other_product, count(*) AS num_orders, count(*) / any_value(p.n) AS confidence,
  count(*) / any_value(p.n) / (any_value(q.n) / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product <> y.product
JOIN n p ON p.product = x.product JOIN n q ON q.product = y.product
GROUP BY x.product, y.product
"""
