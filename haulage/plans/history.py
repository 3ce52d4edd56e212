"""Histories of single trucks: where each was when it was free, and from when to when it kept a state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.operators.running import HOUR_MS, running, time_block
from haulage.sources.topics import distinct_records

PLACE = ["position_ts", "latitude", "longitude"]


def available_truck_positions(truck_reports: DataFrame, positions: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Every available report of a known truck with the truck's last position at or before it.

    Reports and positions are put into one order by time, a position before a
    report of the same moment, and the last position is carried forward.  A
    truck's rows are split by time, so one that reports all the time does not
    fill a task.
    """
    reports = distinct_records(
        truck_reports.where(F.col("available") & F.col("truckId").isNotNull()).select(
            "partition", "offset", "ts", "truckId", F.col("location.city").alias("city")
        )
    )
    found = F.struct(F.col("ts").alias("position_ts"), "latitude", "longitude")
    both = reports.withColumn("is_report", F.lit(1)).unionByName(
        positions.select("partition", "offset", "ts", "truckId", found.alias("position"), F.lit(0).alias("is_report")),
        allowMissingColumns=True,
    )
    both = both.withColumn("block", time_block(F.col("ts"), block_ms))
    order = ["ts", "is_report", "partition", "offset"]
    located = running(both, ["truckId"], "block", order, {"known": ("last", F.col("position"))})
    return located.where("is_report = 1").select(
        "partition", "offset", "ts", "truckId", "city", *(F.col(f"known.{c}").alias(c) for c in PLACE)
    )


def _runs(statuses: DataFrame, block_ms: int) -> DataFrame:
    """Successive reports of a truck with equal state, within one block of time.

    Of several reports of one moment, the one that arrived last counts.
    """
    state = F.struct("city", "available")
    counted = statuses.groupBy("truckId", "ts").agg(F.max_by(state, F.struct("partition", "offset")).alias("state"))
    within = Window.partitionBy("truckId", "block").orderBy("ts")
    changed = ~F.lag("state").over(within).eqNullSafe(F.col("state"))
    marked = counted.withColumn("block", time_block(F.col("ts"), block_ms)).withColumn("changed", changed.cast("int"))
    return (
        marked.withColumn("run", F.sum("changed").over(within))
        .groupBy("truckId", "block", "run")
        .agg(F.first("state").alias("state"), F.min("ts").alias("start"), F.count(F.lit(1)).alias("reports"))
    )


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Intervals from runs: a run that only continues the state of the block before it is added to that interval."""
    first = F.struct("run")
    blocks = runs.groupBy("truckId", "block").agg(
        F.min_by("state", first).alias("first_state"),
        F.max_by("state", first).alias("last_state"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.min(F.when(F.col("run") > 1, F.col("start"))).alias("second_start"),
    )
    by_block = Window.partitionBy("truckId").orderBy("block")
    blocks = blocks.withColumn("continues", F.lag("last_state").over(by_block).eqNullSafe(F.col("first_state")))
    # Start of the interval that is open when a block ends, and of the first one that begins in it.
    opened = F.when(~F.col("continues") | F.col("second_start").isNotNull(), F.col("last_start"))
    begun = F.when(F.col("continues"), F.col("second_start")).otherwise(F.col("first_start"))
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    after = by_block.rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select(
        "truckId", "block", "continues",
        F.last(opened, ignorenulls=True).over(before).alias("open_start"),
        F.first(begun, ignorenulls=True).over(after).alias("next_start"),
    )
    following = F.lead("start").over(Window.partitionBy("truckId", "block").orderBy("run"))
    parts = runs.withColumn("following", following).join(blocks, ["truckId", "block"]).select(
        "truckId",
        "state",
        F.when((F.col("run") == 1) & F.col("continues"), F.col("open_start")).otherwise(F.col("start")).alias("valid_from"),
        F.coalesce("following", "next_start").alias("valid_to"),
        "reports",
    )
    return parts.groupBy("truckId", "valid_from").agg(
        F.first("state").alias("state"), F.first("valid_to").alias("valid_to"), F.sum("reports").alias("reports")
    )


def write_status_intervals(spark: SparkSession, statuses: DataFrame, out_dir: str, block_ms: int = HOUR_MS) -> DataFrame:
    """Write the history table of valid truck statuses to ``out_dir``; return it.

    Each row says from when to when (``valid_to`` is open for the last) a truck
    was in one city and available or not.  ``out_dir`` must be a new folder;
    ``out_dir/runs`` keeps the runs that the ``out_dir/history`` table is joined from.
    """
    _runs(statuses, block_ms).write.parquet(f"{out_dir}/runs")
    joined = _joined_runs(spark.read.parquet(f"{out_dir}/runs"))
    joined.select(
        "truckId", "state.city", "state.available", "valid_from", "valid_to", "reports"
    ).write.parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")
