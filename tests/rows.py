"""Builders for small made-up topic rows used by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from haulage.schemas import TASK_RECORDS, TRUCK_REPORTS


def at(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def trucks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, ms, city, available[, country[, truckId[, mileage]]])."""
    out = []
    for r in rows:
        p, o, ms, city, avail = r[:5]
        country = r[5] if len(r) > 5 else "POLAND"
        truck = r[6] if len(r) > 6 else f"truck-{p}-{o}"
        mileage = r[7] if len(r) > 7 else 15000.0
        out.append((p, o, at(ms), None, truck, mileage, avail, (city, country), []))
    return spark.createDataFrame(out, TRUCK_REPORTS)


def tasks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, ms, city[, taskId])."""
    out = []
    for r in rows:
        p, o, ms, city = r[:4]
        task = r[4] if len(r) > 4 else f"task-{p}-{o}"
        out.append((p, o, at(ms), None, task, city, []))
    return spark.createDataFrame(out, TASK_RECORDS)


SUPPLY_RESULT = StructType(
    [
        StructField("city", StringType()),
        StructField("window_start", TimestampType()),
        StructField("fleetSize", LongType()),
        StructField("ts", TimestampType()),
    ]
)
DEMAND_RESULT = StructType(
    [
        StructField("city", StringType()),
        StructField("window_start", TimestampType()),
        StructField("requiredFleet", LongType()),
        StructField("ts", TimestampType()),
    ]
)


def supply_results(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (ms, city, fleetSize) window results stamped at ms."""
    return spark.createDataFrame([(c, at(ms // 10000 * 10000), n, at(ms)) for ms, c, n in rows], SUPPLY_RESULT)


def demand_results(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(c, at(ms // 10000 * 10000), n, at(ms)) for ms, c, n in rows], DEMAND_RESULT)
