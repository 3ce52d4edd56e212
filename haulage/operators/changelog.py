"""Running totals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators.running import DAY_MS, running, time_block


def totals(pairs: DataFrame, key: str = "city", value: str = "possible", out: str = "numberOfTasks") -> DataFrame:
    """All-time sum of pair values per key, as a 64-bit integer (never wraps)."""
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def running_total(
    pairs: DataFrame,
    order: list[str],
    key: str = "city",
    value: str = "possible",
    out: str = "total",
) -> DataFrame:
    """Changelog: each row with the sum of ``value`` over its key up to it.

    ``order`` starts with the time of a row.  Each day's rows of a key are
    summed on their own and start from the total of the days before.
    """
    dated = pairs.withColumn("_day", time_block(F.col(order[0]), DAY_MS))
    return running(dated, [key], "_day", order, {out: ("sum", F.col(value).cast("bigint"))}).drop("_day")
