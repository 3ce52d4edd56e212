"""Per-record late drops, replayed exactly from landed history.

A live windowed counter drops a record once its window has closed: when the
window end plus the grace period is at or before the stream time (the
greatest event time its partition has seen).  Windows are emitted once
closed, so windows still open at the end are withheld.  Only records that
pass the supply or demand filter move the clock.  Each topic partition is
replayed alone, in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators import clock, joins, windows
from haulage.operators.changelog import totals



def _closes_at(start: F.Column) -> F.Column:
    """Event time at which a window starting at ``start`` closes: end plus grace."""
    return F.timestamp_millis(F.unix_millis(start) + windows.WINDOW_MS + windows.GRACE_MS)


def marked(records: DataFrame) -> DataFrame:
    """Records, once each, with window_start, stream_time, final_time and a ``late`` flag.

    ``records`` may hold copies; the clock deduplicates them in the same
    shuffle that orders each partition's offsets.
    """
    clocked = clock.with_stream_time(records, final="final_time")
    start = windows.window_start(F.col("ts"))
    return clocked.withColumn("window_start", start).withColumn(
        "late", _closes_at(start) <= F.col("stream_time")
    )


def _closed_windows(records: DataFrame, count_name: str, extra) -> DataFrame:
    """Windows of each partition that its own clock has closed, without late records."""
    counted = marked(records).where(~F.col("late")).groupBy("partition", "city", "window_start").agg(
        F.count(F.lit(1)).alias(count_name), *extra, F.max("ts").alias("ts"), F.max("final_time").alias("final_time")
    )
    return counted.where(_closes_at(F.col("window_start")) <= F.col("final_time")).withColumn(
        "window_end", F.timestamp_millis(F.unix_millis("window_start") + windows.WINDOW_MS)
    )


def _merged_windows(records: DataFrame, count_name: str) -> DataFrame:
    """Windows over the kept records of all partitions, closed by the latest record of any.

    Each partition drops late records by its own clock; what it keeps counts
    even where that clock has not closed the window yet.
    """
    kept = marked(records).where(~F.col("late"))
    counted = kept.groupBy("city", "window_start").agg(F.count(F.lit(1)).alias(count_name), F.max("ts").alias("ts"))
    latest = clock.latest_time(records)
    return counted.join(F.broadcast(latest), _closes_at(F.col("window_start")) <= F.col("latest")).drop("latest")


def available_trucks_replay(truck_reports: DataFrame) -> DataFrame:
    """Closed supply windows per (partition, city, window) after per-record late drops."""
    supply = windows.supply_records(truck_reports, dedup=False)
    out = _closed_windows(supply, "fleetSize", [windows.last_arrival("country").alias("country")])
    return out.select("partition", "city", "window_start", "window_end", "fleetSize", "country", "ts")


def aggregated_tasks_replay(task_records: DataFrame) -> DataFrame:
    """Closed demand windows per (partition, city, window) after per-record late drops."""
    demand = windows.demand_records(task_records, dedup=False)
    out = _closed_windows(demand, "requiredFleet", [])
    return out.select("partition", "city", "window_start", "window_end", "requiredFleet", "ts")


def late_records(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Supply and demand records a live windowed counter drops as late."""
    cols = ["source", "partition", "offset", "ts", "city", "window_start", "stream_time"]
    status = marked(windows.supply_records(truck_reports, dedup=False)).where("late")
    task = marked(windows.demand_records(task_records, dedup=False)).where("late")
    status = status.withColumn("source", F.lit("status"))
    task = task.withColumn("source", F.lit("task"))
    return status.select(*cols).unionByName(task.select(*cols))


def late_rate_by_city(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Per source and city: records, late records and the late fraction."""
    status = marked(windows.supply_records(truck_reports, dedup=False)).withColumn("source", F.lit("status"))
    task = marked(windows.demand_records(task_records, dedup=False)).withColumn("source", F.lit("task"))
    both = status.select("source", "city", "late").unionByName(task.select("source", "city", "late"))
    out = both.groupBy("source", "city").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("late").cast("bigint")).alias("late")
    )
    return out.withColumn("late_fraction", F.col("late") / F.col("records"))


def dispatch_end_to_end_replay(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Servable tasks per city when all partitions feed one counter.

    Records that are late for their own partition are dropped; the others are
    counted together, and a window is reported once any partition has passed it.
    """
    s = _merged_windows(windows.supply_records(truck_reports, dedup=False), "fleetSize")
    d = _merged_windows(windows.demand_records(task_records, dedup=False), "requiredFleet")
    return totals(joins.interval_join(s, d))


def possible_tasks_replay_partitioned(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Servable tasks per topic partition and city, each partition replayed alone."""
    place = F.struct("partition", "city")
    s = available_trucks_replay(truck_reports).withColumn("place", place)
    d = aggregated_tasks_replay(task_records).withColumn("place", place)
    out = totals(joins.interval_join(s, d, key="place"), key="place")
    return out.select("place.partition", "place.city", "numberOfTasks")


def late_lag_by_city_window(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Per source, city and window: late records and how far past the window's close they came.

    A record's lag is its stream time minus the moment its window closed
    (window end plus grace), in milliseconds; the spread per city shows how
    much grace each city would need to keep its late records.
    """
    late = late_records(truck_reports, task_records)
    closes = F.unix_millis("window_start") + windows.WINDOW_MS + windows.GRACE_MS
    lag = (F.unix_millis("stream_time") - closes).alias("lag")
    return (
        late.select("source", "city", "window_start", lag)
        .groupBy("source", "city", "window_start")
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.max("lag").alias("max_lag_ms"),
            F.avg("lag").alias("avg_lag_ms"),
        )
    )
