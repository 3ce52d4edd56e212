"""Current-state tables: the latest status of each truck and each task's first record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators import latest
from haulage.sources.topics import distinct_records

TRUCK_STATE_COLUMNS = ["truckId", "ts", "available", "mileage", "city", "country", "partition", "offset"]
TRUCK_ORDER = ["ts", "partition", "offset"]
TASK_ORDER = ["ts", "partition", "offset"]


def truck_rows(truck_reports: DataFrame) -> DataFrame:
    """Status reports of known trucks flattened to the state table's columns."""
    return truck_reports.where(F.col("truckId").isNotNull()).select(
        "truckId",
        "ts",
        "available",
        "mileage",
        F.col("location.city").alias("city"),
        F.col("location.country").alias("country"),
        "partition",
        "offset",
    )


def truck_state(truck_reports: DataFrame) -> DataFrame:
    """Latest report per truck: greatest ts, ties to greater partition then offset."""
    values = [c for c in TRUCK_STATE_COLUMNS if c != "truckId"]
    return latest.latest(truck_rows(truck_reports), ["truckId"], TRUCK_ORDER, values).select(*TRUCK_STATE_COLUMNS)


def merge_truck_state(spark: SparkSession, table_dir: str, truck_reports: DataFrame, version: int | None = None) -> int:
    """Merge a batch of reports into the truck state table; return the written version."""
    return latest.merge_latest(
        spark, table_dir, truck_rows(truck_reports), ["truckId"], TRUCK_ORDER, TRUCK_STATE_COLUMNS, version
    )


def read_truck_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The truck state table after all its merges."""
    return latest.read_latest(spark, table_dir, ["truckId"], TRUCK_ORDER, TRUCK_STATE_COLUMNS)


def task_dedup(task_records: DataFrame) -> DataFrame:
    """One row per taskId: its earliest record (ts, partition, offset) and the copy count.

    Both are partial aggregates per taskId, so a task retried many times
    never gathers its copies into one task before the final merge.
    """
    recs = distinct_records(
        task_records.where(F.col("taskId").isNotNull()).select("partition", "offset", "ts", "taskId", "city")
    )
    first = F.min_by(F.struct("city", "ts", "partition", "offset"), F.struct(*TASK_ORDER)).alias("_f")
    out = recs.groupBy("taskId").agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select("taskId", "_f.city", "_f.ts", "_f.partition", "_f.offset", "copies")
