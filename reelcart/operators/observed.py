"""Counts collected while a job runs, through ``DataFrame.observe``."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observed_counts(observation: Observation, names: Sequence[str]) -> dict[str, int]:
    """The counts of ``observation`` after its action has run successfully.

    When Spark proves an input empty it removes the whole subtree, metrics
    node included, and no values arrive; every count is then 0.
    """
    try:
        values = observation.get
    except Py4JJavaError:
        values = {}
    return {name: int(values.get(name) or 0) for name in names}
