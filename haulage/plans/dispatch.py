"""The dispatch flow in batch: supply and demand windows, pairs and totals.

All windows are reported, open or closed, and late records count: this is
the complete-history reading of the flow.  ``replay.py`` holds the reading
that drops late records the way a live per-record stream processor does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions.cities import with_dimension_country
from haulage.operators import changelog, joins, windows
from haulage.sources.topics import distinct_records

CHANGELOG_ORDER = ["ts", "supply_ts", "demand_ts"]


def filter_available(truck_reports: DataFrame) -> DataFrame:
    """Available truck reports keyed by the city of their location, as written."""
    out = truck_reports.where(F.col("available")).select(
        "partition",
        "offset",
        "ts",
        "truckId",
        "mileage",
        F.col("location.city").alias("city"),
        F.col("location.country").alias("country"),
    )
    return distinct_records(out)


def city_country(truck_reports: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Each report's dimension country next to the country the record sent."""
    reports = distinct_records(
        truck_reports.where(F.col("location.city").isNotNull()).select(
            "partition",
            "offset",
            F.col("location.city").alias("city"),
            F.col("location.country").alias("sent_country"),
        )
    )
    out = with_dimension_country(reports, "city", city_dim)
    return out.select("partition", "offset", "city", "country", "sent_country")


def available_trucks(truck_reports: DataFrame) -> DataFrame:
    """Available truck reports per city and 10 s window over the whole history."""
    s = windows.supply_windows(windows.supply_records(truck_reports))
    return s.select("city", "window_start", "window_end", "fleetSize", "country", "ts")


def aggregated_tasks(task_records: DataFrame) -> DataFrame:
    """Logistic tasks (one truck each) per city and 10 s window over the whole history."""
    d = windows.demand_windows(windows.demand_records(task_records))
    return d.select("city", "window_start", "window_end", "requiredFleet", "ts")


def pairs(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Supply and demand window results of one city within five seconds."""
    return joins.interval_join(available_trucks(truck_reports), aggregated_tasks(task_records))


def possible_tasks_from_pairs(p: DataFrame) -> DataFrame:
    return changelog.totals(p)


def possible_tasks(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """All-time servable tasks per city: the sum over its pairs of the lesser count."""
    return possible_tasks_from_pairs(pairs(truck_reports, task_records))


def possible_tasks_changelog(p: DataFrame) -> DataFrame:
    """The changelog of totals that a running sum over the pairs publishes, ordered by pair, supply, demand ts.

    ``p`` is read twice, so a caller with raw topics stores the pairs first.
    """
    return changelog.running_total(p, CHANGELOG_ORDER).select(
        "city", "supply_window_start", "demand_window_start", "ts", "possible", "total"
    )


def latest_per_key(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Last changelog value per city, as a consumer of the totals topic sees it."""
    # The last total is the sum of all pairs, stamped with the latest of them.
    return pairs(truck_reports, task_records).groupBy("city").agg(
        F.sum("possible").cast("bigint").alias("numberOfTasks"), F.max("ts").alias("ts"))


def possible_tasks_same_window(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Supply and demand matched on (city, window) instead of a time tolerance."""
    s = available_trucks(truck_reports).select("city", "window_start", "fleetSize")
    d = aggregated_tasks(task_records).select("city", "window_start", "requiredFleet")
    return s.join(d, ["city", "window_start"]).select(
        "city", "window_start", "fleetSize", "requiredFleet", joins.pair_value().alias("possible")
    )
