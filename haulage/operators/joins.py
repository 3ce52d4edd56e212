"""Interval join of supply and demand window results.

Supply and demand results of the same city pair up when their timestamps lie
within a tolerance of each other, bounds inclusive, many-to-many.  In batch
the time axis is cut into buckets as wide as the tolerance: a supply row sits
in its own bucket, each demand row is offered to its bucket and the two
neighbours, and the equi-join on (city, bucket) keeps the exact bound as a
filter.  Every pair meets in exactly one bucket, and no city ever compares
all of its rows with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE_MS = 5_000
#: Streaming join watermark: twice the tolerance plus one second of grace,
#: the retention a symmetric window store of the tolerance needs.
JOIN_WATERMARK = "11 seconds"


def _ms(col: str):
    return F.unix_millis(F.col(col))


def pair_value(fleet: str = "fleetSize", required: str = "requiredFleet"):
    """Tasks one pair can serve: the lesser of supply and demand."""
    return F.least(F.col(fleet), F.col(required))


def interval_join(
    supply: DataFrame,
    demand: DataFrame,
    tolerance_ms: int = TOLERANCE_MS,
    key: str = "city",
) -> DataFrame:
    """Pairs of supply and demand rows of one key within ``tolerance_ms``.

    Inputs carry ``key``, window_start, ts and fleetSize / requiredFleet.
    Output: key, supply_window_start, demand_window_start, supply_ts,
    demand_ts, fleetSize, requiredFleet, possible, ts (the later stamp).
    """
    width = max(int(tolerance_ms), 1)
    s = supply.select(
        F.col(key).alias("_k"),
        F.col("window_start").alias("supply_window_start"),
        F.col("ts").alias("supply_ts"),
        "fleetSize",
        F.floor(_ms("ts") / width).alias("_bucket"),
    )
    d_bucket = F.floor(_ms("ts") / width)
    d = demand.select(
        F.col(key).alias("_dk"),
        F.col("window_start").alias("demand_window_start"),
        F.col("ts").alias("demand_ts"),
        "requiredFleet",
        F.explode(F.sequence(d_bucket - 1, d_bucket + 1)).alias("_dbucket"),
    )
    gap = F.abs(F.unix_micros("supply_ts") - F.unix_micros("demand_ts"))
    joined = s.join(
        d,
        (F.col("_k") == F.col("_dk")) & (F.col("_bucket") == F.col("_dbucket")) & (gap <= tolerance_ms * 1000),
        "inner",
    )
    return joined.select(
        F.col("_k").alias(key),
        "supply_window_start",
        "demand_window_start",
        "supply_ts",
        "demand_ts",
        "fleetSize",
        "requiredFleet",
        pair_value().alias("possible"),
        F.greatest("supply_ts", "demand_ts").alias("ts"),
    )


def stream_interval_join(
    supply: DataFrame,
    demand: DataFrame,
    tolerance_ms: int = TOLERANCE_MS,
    watermark: str = JOIN_WATERMARK,
    key: str = "city",
) -> DataFrame:
    """Streaming form of :func:`interval_join` as a stream-stream inner join.

    Both sides are watermarked on ts; the time-range condition lets Spark
    evict join state once no future row can match.
    """
    s = supply.withWatermark("ts", watermark).select(
        F.col(key).alias("_k"),
        F.col("window_start").alias("supply_window_start"),
        F.col("ts").alias("supply_ts"),
        "fleetSize",
    )
    d = demand.withWatermark("ts", watermark).select(
        F.col(key).alias("_dk"),
        F.col("window_start").alias("demand_window_start"),
        F.col("ts").alias("demand_ts"),
        "requiredFleet",
    )
    tol = F.expr(f"INTERVAL {int(tolerance_ms)} MILLISECONDS")
    cond = (
        (F.col("_k") == F.col("_dk"))
        & (F.col("demand_ts") >= F.col("supply_ts") - tol)
        & (F.col("demand_ts") <= F.col("supply_ts") + tol)
    )
    return s.join(d, cond, "inner").select(
        F.col("_k").alias(key),
        "supply_window_start",
        "demand_window_start",
        "supply_ts",
        "demand_ts",
        "fleetSize",
        "requiredFleet",
        pair_value().alias("possible"),
        F.greatest("supply_ts", "demand_ts").alias("ts"),
    )


def unmatched(rows: DataFrame, other: DataFrame, tolerance_ms: int = TOLERANCE_MS, key: str = "city") -> DataFrame:
    """Rows of ``rows`` with no row of ``other`` of the same key within the tolerance.

    A bucketed left-anti join: ``other`` is offered to its bucket and both
    neighbours, so each probe looks at a bounded number of candidates.
    """
    return _bucketed_probe(rows, other, tolerance_ms, key, "left_anti")


def matched(rows: DataFrame, other: DataFrame, tolerance_ms: int = TOLERANCE_MS, key: str = "city") -> DataFrame:
    """Rows of ``rows`` with at least one row of ``other`` of the same key within the tolerance."""
    return _bucketed_probe(rows, other, tolerance_ms, key, "left_semi")


def _bucketed_probe(rows: DataFrame, other: DataFrame, tolerance_ms: int, key: str, how: str) -> DataFrame:
    width = max(int(tolerance_ms), 1)
    r = rows.withColumn("_bucket", F.floor(F.unix_millis("ts") / width))
    ob = F.floor(F.unix_millis("ts") / width)
    o = other.select(
        F.col(key).alias("_ok"),
        F.col("ts").alias("_ots"),
        F.explode(F.sequence(ob - 1, ob + 1)).alias("_obucket"),
    )
    cond = (
        (F.col(key) == F.col("_ok"))
        & (F.col("_bucket") == F.col("_obucket"))
        & (F.abs(F.unix_micros("ts") - F.unix_micros("_ots")) <= tolerance_ms * 1000)
    )
    return r.join(o, cond, how).drop("_bucket")
