"""Streaming window counters: each city window is emitted once, when it closes.

Event time is ``ts`` with 10 ms of allowed lateness: a window closes once the
watermark (greatest ts seen minus 10 ms) reaches its end.  Copies of a record
(same partition and offset) are dropped by a watermarked deduplication keyed
on the record id and its window, so a record is accepted exactly while its
window is open and the dedup state is evicted when the window closes.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from haulage.operators import windows
from haulage.schemas import TASK_RECORDS, TRUCK_REPORTS
from haulage.sources.topics import read_stream

SUPPLY_RESULT = StructType(
    [
        StructField("city", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("fleetSize", LongType()),
        StructField("country", StringType()),
        StructField("ts", TimestampType()),
    ]
)
DEMAND_RESULT = StructType(
    [
        StructField("city", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("requiredFleet", LongType()),
        StructField("ts", TimestampType()),
    ]
)


def windowed_records(records: DataFrame) -> DataFrame:
    """Watermarked records, one per id, with their tumbling window ``w``.

    ``w`` is the stream's only event-time column; the record time travels
    on as plain microseconds (``ts_us``).
    """
    keyed = (
        records.withWatermark("ts", windows.GRACE)
        .withColumn("w", F.window("ts", windows.WINDOW))
        .withColumn("ts_us", F.unix_micros("ts"))
        .drop("ts")
    )
    return keyed.dropDuplicates(["partition", "offset", "w"])


def closed_counts(records: DataFrame, count_name: str, extra) -> DataFrame:
    """Records of a stream counted per city and window, once the window has closed."""
    aggs = [F.count(F.lit(1)).alias(count_name), *extra, F.timestamp_micros(F.max("ts_us")).alias("ts")]
    out = windowed_records(records).groupBy("city", "w").agg(*aggs)
    return out.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))


def tap(df: DataFrame, name: str) -> DataFrame:
    """Count the rows passing this point per micro-batch.

    The count appears under ``name`` in each batch's progress
    (``query.lastProgress["observedMetrics"]``), a metric in place of a log
    line per record.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def supply_stream(truck_stream: DataFrame) -> DataFrame:
    """Closed supply windows of a truck status stream (append mode)."""
    supply = tap(windows.supply_records(truck_stream, dedup=False), "supply_records")
    out = closed_counts(supply, "fleetSize", [windows.last_arrival("country").alias("country")])
    return out.select(*SUPPLY_RESULT.fieldNames())


def demand_stream(task_stream: DataFrame) -> DataFrame:
    """Closed demand windows of a task stream (append mode)."""
    demand = tap(windows.demand_records(task_stream, dedup=False), "demand_records")
    out = closed_counts(demand, "requiredFleet", [])
    return out.select(*DEMAND_RESULT.fieldNames())


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for the record-level streaming aggregations.

    Their state (records and counts of still-open windows) grows with the
    ingest rate, which grows with the cluster, so it is spread over one
    partition per core the cluster has when the query first starts.  The
    count is then fixed in the checkpoint.
    """
    return max(int(spark.sparkContext.defaultParallelism), 1)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start queries inside this block with ``n`` shuffle (and state) partitions.

    A streaming query copies the session's settings when it starts and keeps
    its state partition count in the checkpoint for good, so the setting is
    only needed while starting it.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def start_append(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = None,
    partitions: int | None = None,
    partition_by: list[str] | None = None,
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append a streaming result to a Parquet folder, or to a Kafka topic, with its own checkpoint.

    Without an ``interval`` the query processes what has landed and stops;
    with one it runs a micro-batch every so often until it is stopped.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if kafka_options:
        writer = writer.format("kafka").options(**kafka_options)
    else:
        writer = writer.format("parquet").option("path", out_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(df.sparkSession, partitions):
        return triggered(writer, interval).start()


def triggered(writer, interval: str | None):
    """The writer with a trigger: once over all that has landed, or every ``interval``."""
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def start_supply_windows(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending closed supply windows of a truck status stream or landing folder.

    It stops after what has landed, or keeps running with an ``interval``.
    """
    stream = supply_stream(read_stream(spark, source, TRUCK_REPORTS, max_files_per_trigger))
    return start_append(stream, out_dir, checkpoint, interval, partitions or default_state_partitions(spark))


def start_demand_windows(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending closed demand windows of a task stream or landing folder (see the supply counter)."""
    stream = demand_stream(read_stream(spark, source, TASK_RECORDS, max_files_per_trigger))
    return start_append(stream, out_dir, checkpoint, interval, partitions or default_state_partitions(spark))


def run_supply_windows(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Process everything landed in ``source`` so far, appending closed supply windows."""
    q = start_supply_windows(spark, source, out_dir, checkpoint, max_files_per_trigger, partitions)
    q.awaitTermination()
    return q


def run_demand_windows(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Process everything landed in ``source`` so far, appending closed demand windows."""
    q = start_demand_windows(spark, source, out_dir, checkpoint, max_files_per_trigger, partitions)
    q.awaitTermination()
    return q
