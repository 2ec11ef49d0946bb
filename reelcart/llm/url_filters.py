"""Check web captures against block lists as they were when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user, port and final dot; NULL if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes ``entry, day, listed`` into ``entry, since, until`` (``until`` is excluded, NULL if open).

    If an entry is both added and removed on a day, it counts as listed. Rows
    with a NULL are left out; repeated changes have no effect.
    """
    known = changes.where("entry IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL")
    days = known.groupBy(F.lower("entry").alias("entry"), "day").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("entry").orderBy("day")
    return days.withColumn("until", F.lead("day").over(order)).where("listed").select("entry", F.col("day").alias("since"), "until")


def active_entries(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``entry`` and ``blocked`` to every capture.

    ``captures`` has ``url`` and ``fetched`` (a date) besides other columns,
    ``changes`` has ``entry`` (a domain, which covers its subdomains),
    ``day`` and ``listed``. ``entry`` is the longest domain that was listed
    when the page was fetched, and NULL if there was none, or if the URL has no host or the date is NULL.

    A host that holds a large part of the captures is looked up once a day.
    Intervals are cut at months and joined on domain and month, so a capture
    meets only the intervals of its own month.
    """
    keyed = captures.select(F.struct("*").alias("_row"), host_of(F.col("url")).alias("_host"), F.col("fetched").alias("_day"))
    visits = keyed.where("_host IS NOT NULL AND _day IS NOT NULL").select("_host", "_day").distinct()
    labels = F.split("_host", r"\.")
    domain = F.array_join(F.slice(labels, F.col("_from"), F.size(labels)), ".")
    visits = visits.withColumn("_from", F.explode(F.sequence(F.lit(1), F.size(labels)))).select("_host", "_day", domain.alias("_domain"))

    last = captures.agg(F.max("fetched")).first()[0]
    end = F.least(F.date_sub("until", 1), F.lit(last).cast("date"))
    months = F.sequence(F.trunc("since", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    intervals = validity_intervals(changes).where(F.col("since") <= end).withColumn("month", F.explode(months))
    met = (F.col("_domain") == F.col("entry")) & (F.trunc("_day", "month") == F.col("month")) & (
        F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    hits = visits.join(intervals, met).groupBy("_host", "_day").agg(F.max_by("entry", F.length("entry")).alias("_entry"))
    kept = [F.col(f"_row.`{c}`") for c in captures.columns if c not in ("entry", "blocked")]
    return keyed.join(hits, ["_host", "_day"], "left").select(
        *kept, F.col("_entry").alias("entry"), F.col("_entry").isNotNull().alias("blocked"))
