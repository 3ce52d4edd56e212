"""Tumbling event-time windows over supply and demand records.

Supply records are available truck reports keyed by the city of their
location; demand records are logistic tasks keyed by their city.  City text is
used exactly as written.  A window result counts records (reports, not
distinct trucks), carries the greatest event time of its records, and for
supply the country sent by the record that arrived last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.sources.topics import distinct_records

WINDOW = "10 seconds"
GRACE = "10 milliseconds"
WINDOW_MS = 10_000
GRACE_MS = 10


def supply_records(truck_reports: DataFrame, dedup: bool = True, with_truck: bool = False) -> DataFrame:
    """Available reports with a city: partition, offset, ts, city, country[, truckId].

    Only the columns a job uses are kept, so the scan reads and the dedup
    shuffle moves nothing else.
    """
    cols = [
        "partition",
        "offset",
        "ts",
        F.col("location.city").alias("city"),
        F.col("location.country").alias("country"),
    ] + (["truckId"] if with_truck else [])
    out = truck_reports.where(F.col("available") & F.col("location.city").isNotNull()).select(*cols)
    return distinct_records(out) if dedup else out


def demand_records(task_records: DataFrame, dedup: bool = True, with_task: bool = False) -> DataFrame:
    """Tasks with a city: partition, offset, ts, city[, taskId]."""
    cols = ["partition", "offset", "ts", "city"] + (["taskId"] if with_task else [])
    out = task_records.where(F.col("city").isNotNull()).select(*cols)
    return distinct_records(out) if dedup else out


def window_start(ts: Column, width_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + width)``."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / width_ms) * width_ms)


def last_arrival(value: str) -> Column:
    """Value of the record with the greatest offset, ties to the greater partition."""
    return F.max_by(value, F.struct("offset", "partition"))


def tumbling_counts(
    records: DataFrame,
    count_name: str,
    keys: list[str] | None = None,
    extra: list[Column] | None = None,
    window: str = WINDOW,
) -> DataFrame:
    """Count records per key and tumbling window, stamped with their latest ts.

    Output: keys, window_start, window_end, ``count_name``, extra aggregates,
    ts.  The window is Spark's ``window`` on ``ts`` so the same code drives a
    watermarked streaming aggregation; map-side partial aggregation keeps the
    shuffle to one row per key and window per task, whatever the skew.
    """
    keys = keys or ["city"]
    aggs = [F.count(F.lit(1)).alias(count_name)] + list(extra or []) + [F.max("ts").alias("ts")]
    grouped = records.groupBy(*keys, F.window("ts", window).alias("w")).agg(*aggs)
    return grouped.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[c for c in grouped.columns if c not in (*keys, "w")],
    )


def supply_windows(supply: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Available trucks per city and window: fleetSize, country, ts."""
    return tumbling_counts(supply, "fleetSize", keys, [last_arrival("country").alias("country")])


def demand_windows(demand: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Required trucks per city and window: requiredFleet, ts (one task, one truck)."""
    return tumbling_counts(demand, "requiredFleet", keys)
