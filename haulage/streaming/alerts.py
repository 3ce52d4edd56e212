"""Live shortage alerts: city windows, once closed on both inputs, where tasks outnumber trucks.

Supply and demand records are unioned with a side marker and counted in one
watermarked window aggregation.  Each input carries its own watermark, and
Spark's global watermark is the minimum of the two, so a window is emitted
only once it has closed on both sides; a side without records for that city
window counts 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.operators import windows
from haulage.schemas import TASK_RECORDS, TRUCK_REPORTS
from haulage.sources.topics import read_stream
from haulage.streaming import windows as sw


def shortage_alerts(truck_stream: DataFrame, task_stream: DataFrame) -> DataFrame:
    supply = sw.windowed_records(windows.supply_records(truck_stream, dedup=False)).select(
        "city", "w", F.lit(1).alias("s"), F.lit(0).alias("d")
    )
    demand = sw.windowed_records(windows.demand_records(task_stream, dedup=False)).select(
        "city", "w", F.lit(0).alias("s"), F.lit(1).alias("d")
    )
    counts = supply.unionByName(demand).groupBy("city", "w").agg(
        F.sum("s").cast("bigint").alias("fleetSize"), F.sum("d").cast("bigint").alias("requiredFleet")
    )
    return counts.where(F.col("requiredFleet") > F.col("fleetSize")).select(
        "city",
        F.col("w.start").alias("window_start"),
        "fleetSize",
        "requiredFleet",
        (F.col("requiredFleet") - F.col("fleetSize")).alias("gap"),
    )


def run_shortage_alerts(
    spark: SparkSession,
    truck_source: str | DataFrame,
    task_source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append alerts from landing folders or streams; keeps running with an ``interval``."""
    alerts = shortage_alerts(read_stream(spark, truck_source, TRUCK_REPORTS), read_stream(spark, task_source, TASK_RECORDS))
    query = sw.start_append(alerts, out_dir, checkpoint, interval, partitions or sw.default_state_partitions(spark))
    if not interval:
        query.awaitTermination()
    return query
