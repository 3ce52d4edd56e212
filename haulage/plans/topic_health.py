"""Health of landed topic partitions: lag, gaps, copies and producer send delay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators import clock
from haulage.sources.topics import distinct_records

#: Rank accuracy of the lag percentiles: relative rank error 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

#: Text of a send-time header: ISO-8601 in UTC with up to nine fraction digits.
ISO_UTC = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z\z"


def _envelopes(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("topic"), "partition", "offset", "ts") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _with_prior_max(records: DataFrame) -> DataFrame:
    """Records once each, with the greatest ts of strictly earlier offsets of their topic partition."""
    keyed = records.withColumn("_group", F.struct("topic", "partition"))
    return clock.with_stream_time(keyed, out="prior_max", inclusive=False, group="_group").drop("_group")


def event_lag_percentiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: records, exact max lag and approximate p50/p95/p99 lag in ms."""
    lagged = _with_prior_max(_envelopes(tables)).withColumn(
        "lag",
        F.greatest(F.lit(0), F.coalesce(F.unix_millis("prior_max") - F.unix_millis("ts"), F.lit(0))).cast("bigint"),
    )
    pct = F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = lagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"), pct.alias("p")
    )
    return out.select(
        "topic",
        "partition",
        "records",
        "max_lag",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p95"),
        F.col("p")[2].alias("p99"),
    )


def partition_lateness_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: rows, records, re-landed copies, offsets, gaps, ts range, disorder."""
    rows = _envelopes(tables)
    landed = rows.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    flagged = _with_prior_max(rows).withColumn(
        "out_of_order", F.coalesce(F.col("ts") < F.col("prior_max"), F.lit(False))
    )
    per = flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum(F.col("out_of_order").cast("bigint")).alias("out_of_order"),
    )
    out = per.join(landed, ["topic", "partition"])
    return out.select(
        "topic",
        "partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("relanded"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "min_ts",
        "max_ts",
        "out_of_order",
    )


def send_time_micros(headers) -> F.Column:
    """Send time in epoch micros from the first ``Timestamp`` header, else null.

    Fraction digits beyond the sixth are dropped; text that is not UTF-8
    or not an ISO-8601 UTC instant gives null.
    """
    first = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit("Timestamp")), F.lit(1))
    text = F.try_validate_utf8(first["value"].cast("string"))
    whole = F.regexp_extract(text, ISO_UTC, 1)
    frac = F.regexp_extract(text, ISO_UTC, 2)
    seconds = F.unix_micros(F.try_to_timestamp(whole, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    micros = F.substring(F.rpad(frac, 6, "0"), 1, 6).cast("bigint")
    return F.when(text.rlike(ISO_UTC), seconds + micros)


def header_send_delay(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: send-time header minus event time, in microseconds."""
    parts = []
    for name, df in tables.items():
        recs = distinct_records(df.select("partition", "offset", "ts", "headers"))
        parts.append(
            recs.select(
                F.lit(name).alias("topic"),
                "partition",
                (send_time_micros(F.col("headers")) - F.unix_micros("ts")).alias("delay_us"),
            )
        )
    delays = reduce(DataFrame.unionByName, parts).where(F.col("delay_us").isNotNull())
    return delays.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("delay_us").alias("min_delay_us"),
        F.max("delay_us").alias("max_delay_us"),
        F.avg("delay_us").alias("avg_delay_us"),
    )
