"""Reports built on the dispatch flow: gaps, unmatched results, roll-ups, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions.cities import dimension
from haulage.operators import joins, windows
from haulage.plans import dispatch
from haulage.sources.topics import distinct_records


def fleet_gap_by_window(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Supply and demand side by side per city and window, with the truck shortfall."""
    s = dispatch.available_trucks(truck_reports).select("city", "window_start", "fleetSize")
    d = dispatch.aggregated_tasks(task_records).select("city", "window_start", "requiredFleet")
    both = s.join(d, ["city", "window_start"], "full_outer")
    fleet = F.coalesce("fleetSize", F.lit(0)).cast("bigint")
    required = F.coalesce("requiredFleet", F.lit(0)).cast("bigint")
    return both.select(
        "city",
        "window_start",
        fleet.alias("fleetSize"),
        required.alias("requiredFleet"),
        (required - fleet).alias("gap"),
    )


def unmatched_demand(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Demand window results that no supply result of the city within 5 s could serve."""
    d = dispatch.aggregated_tasks(task_records)
    s = dispatch.available_trucks(truck_reports)
    return joins.unmatched(d, s).select("city", "window_start", "ts", "requiredFleet")


def unmatched_supply(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Supply window results that no demand result of the city within 5 s used."""
    s = dispatch.available_trucks(truck_reports)
    d = dispatch.aggregated_tasks(task_records)
    return joins.unmatched(s, d).select("city", "window_start", "ts", "fleetSize", "country")


def country_available_trucks(truck_reports: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Window supply rolled up to countries of the dimension (exact city match only)."""
    s = dispatch.available_trucks(truck_reports).select("city", "window_start", "fleetSize")
    dim = dimension(city_dim)
    rolled = s.join(dim, "city").groupBy("country", "window_start")
    return rolled.agg(F.sum("fleetSize").alias("fleetSize"), F.count(F.lit(1)).alias("cities"))


def country_possible_tasks(truck_reports: DataFrame, task_records: DataFrame, city_dim: DataFrame) -> DataFrame:
    """All-time servable tasks rolled up to dimension countries."""
    totals = dispatch.possible_tasks(truck_reports, task_records)
    rolled = totals.join(dimension(city_dim), "city").groupBy("country")
    return rolled.agg(F.sum("numberOfTasks").alias("numberOfTasks"), F.count(F.lit(1)).alias("cities"))


def top_cities_possible_tasks(truck_reports: DataFrame, task_records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most servable tasks, ties by city bytes ascending.

    ``orderBy().limit(k)`` runs as a top-k per task merged into one small
    result, so however many city spellings the data carries, only ``k`` rows
    per task reach the final ranking.
    """
    totals = dispatch.possible_tasks(truck_reports, task_records)
    top = totals.withColumn("_bytes", F.encode("city", "UTF-8")).orderBy(
        F.col("numberOfTasks").desc(), F.col("_bytes").asc()
    ).limit(k)
    w = Window.orderBy(F.col("numberOfTasks").desc(), F.col("_bytes").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("rank", "city", "numberOfTasks")


def availability_share(truck_reports: DataFrame) -> DataFrame:
    """Per city and window: reports, available, unknown and the available share."""
    recs = distinct_records(
        truck_reports.where(F.col("location.city").isNotNull()).select(
            "partition", "offset", "ts", F.col("location.city").alias("city"), "available"
        )
    )
    avail = F.sum(F.when(F.col("available"), 1).otherwise(0)).cast("bigint")
    unknown = F.sum(F.when(F.col("available").isNull(), 1).otherwise(0)).cast("bigint")
    out = windows.tumbling_counts(recs, "reports", extra=[avail.alias("available"), unknown.alias("unknown")])
    return out.select(
        "city",
        "window_start",
        "reports",
        "available",
        "unknown",
        (F.col("available") / F.col("reports")).alias("share"),
    )


def distinct_available_trucks(truck_reports: DataFrame) -> DataFrame:
    """Distinct available trucks next to available reports, per city and window.

    Exact distinct counts run as two partial aggregations: first per
    (city, window, truck), then per (city, window).  Neither shuffles one
    group's raw rows into a single task.
    """
    supply = windows.supply_records(truck_reports, with_truck=True).withColumn(
        "window_start", windows.window_start(F.col("ts"))
    )
    per_truck = supply.groupBy("city", "window_start", "truckId").agg(F.count(F.lit(1)).alias("n"))
    out = per_truck.groupBy("city", "window_start").agg(
        F.count("truckId").alias("trucks"), F.sum("n").alias("reports")
    )
    return out.select(
        "city",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 10 SECONDS")).alias("window_end"),
        "trucks",
        "reports",
    )


def approx_distinct_available_trucks(truck_reports: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct available trucks estimated with a HyperLogLog++ sketch per window.

    Sketches merge map-side, so one hot city costs a fixed-size register
    array per task rather than its set of truck ids.
    """
    supply = windows.supply_records(truck_reports, with_truck=True)
    out = windows.tumbling_counts(
        supply, "reports", extra=[F.approx_count_distinct("truckId", rsd).alias("trucks_estimate")]
    )
    return out.select("city", "window_start", "window_end", "trucks_estimate", "reports")


def required_fleet_distinct(task_records: DataFrame) -> DataFrame:
    """Distinct tasks per city and window, so retries do not inflate demand."""
    demand = windows.demand_records(task_records, with_task=True).where(F.col("taskId").isNotNull())
    demand = demand.withColumn("window_start", windows.window_start(F.col("ts")))
    per_task = demand.groupBy("city", "window_start", "taskId").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts")
    )
    out = per_task.groupBy("city", "window_start").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("n").alias("records"), F.max("ts").alias("ts")
    )
    return out.select(
        "city",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 10 SECONDS")).alias("window_end"),
        "tasks",
        "records",
        "ts",
    )


def city_hourly_summary(truck_reports: DataFrame, task_records: DataFrame) -> DataFrame:
    """Per city and UTC hour: supply and demand records and windows, pairs and servable tasks.

    Windows count in the hour they start, pairs in the hour of their later
    stamp.  Everything is rolled up from window results and pairs, so the
    only shuffle over raw records is the one the window counts already do.
    """
    s = dispatch.available_trucks(truck_reports)
    d = dispatch.aggregated_tasks(task_records)
    p = joins.interval_join(s, d)
    hour = F.date_trunc("hour", "t")
    zero = F.lit(0).cast("bigint")
    parts = [
        s.select("city", F.col("window_start").alias("t"), F.col("fleetSize").alias("supply_records"),
                 F.lit(1).cast("bigint").alias("supply_windows"), zero.alias("demand_records"),
                 zero.alias("demand_windows"), zero.alias("pairs"), zero.alias("servable_tasks")),
        d.select("city", F.col("window_start").alias("t"), zero.alias("supply_records"), zero.alias("supply_windows"),
                 F.col("requiredFleet").alias("demand_records"), F.lit(1).cast("bigint").alias("demand_windows"),
                 zero.alias("pairs"), zero.alias("servable_tasks")),
        p.select("city", F.col("ts").alias("t"), zero.alias("supply_records"), zero.alias("supply_windows"),
                 zero.alias("demand_records"), zero.alias("demand_windows"), F.lit(1).cast("bigint").alias("pairs"),
                 F.col("possible").cast("bigint").alias("servable_tasks")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("hour_start", hour)
    measures = ["supply_records", "supply_windows", "demand_records", "demand_windows", "pairs", "servable_tasks"]
    return rows.groupBy("city", "hour_start").agg(*[F.sum(m).alias(m) for m in measures])


def fleet_utilisation_by_country(truck_reports: DataFrame, task_records: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Per dimension country and UTC hour: available reports, those in supply windows that met demand, and the share.

    A supply window result counts as used when a demand result of the same
    city lies within five seconds of it (the pairing rule of the flow).
    Only cities equal to a dimension city count; the hour is that of the
    window start.
    """
    s = dispatch.available_trucks(truck_reports).select("city", "window_start", "fleetSize", "ts")
    d = dispatch.aggregated_tasks(task_records).select("city", "window_start", "ts")
    used = joins.matched(s, d).select("city", "window_start", F.lit(True).alias("used"))
    flagged = s.join(used, ["city", "window_start"], "left").join(dimension(city_dim), "city")
    per_hour = flagged.groupBy("country", F.date_trunc("hour", "window_start").alias("hour_start")).agg(
        F.sum("fleetSize").alias("supply_records"),
        F.sum(F.when(F.col("used"), F.col("fleetSize")).otherwise(0)).cast("bigint").alias("used_records"),
    )
    return per_hour.withColumn("used_share", F.col("used_records") / F.col("supply_records"))
