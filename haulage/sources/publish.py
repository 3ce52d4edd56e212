"""Outgoing topic records and the topic-like folder sink.

An outgoing record has a null key, a framed binary value and one header,
``Timestamp``, holding the record's event time as ISO-8601 UTF-8 text.  The
header is derived from ``ts`` so a retried record carries the same header.
Records go to a Parquet folder (one sub-folder per topic partition) or, with
the Kafka connector on the classpath, to a topic through ``kafka.*`` options.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.schemas import TRUCK_REPORTS
from haulage.sources import frames
from haulage.sources.topics import distinct_records, read_table

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def timestamp_header(ts: Column) -> Column:
    """``[{key: "Timestamp", value: UTF-8 of ts in UTC with three fraction digits}]``.

    Requires the session time zone to be UTC (see ``haulage.config``).
    """
    text = F.date_format(ts, ISO_MILLIS)
    return F.array(F.struct(F.lit("Timestamp").alias("key"), F.encode(text, "UTF-8").alias("value")))


def outgoing_status_records(truck_reports: DataFrame) -> DataFrame:
    """Publishable truck statuses: partition, offset, key, value, headers."""
    recs = frames.encodable_status(truck_reports).where("complete")
    return recs.select(
        "partition",
        "offset",
        F.lit(None).cast("binary").alias("key"),
        frames.status_frame().alias("value"),
        timestamp_header(F.col("ts")).alias("headers"),
    )


def write_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Send records to a new folder (Parquet, by partition) and/or a Kafka topic."""
    if path:
        records.write.partitionBy("partition").parquet(path)
    if kafka_options:
        records.select("key", "value", "headers", "partition").write.format("kafka").options(
            **kafka_options
        ).save()


def topic_roundtrip(spark: SparkSession, truck_reports: DataFrame, path: str) -> DataFrame:
    """Write truck records with envelope and headers to ``path``; read them back as declared."""
    distinct_records(truck_reports).write.partitionBy("partition").parquet(path)
    back = read_table(spark, path, TRUCK_REPORTS)
    return back.select(*[f.name for f in TRUCK_REPORTS.fields])
