"""Stream time of a topic partition: the running maximum of event time in offset order.

A live stream processor keeps one clock per partition: the greatest event
time seen so far.  Replaying that clock over landed history is a running
maximum ordered by offset.  An unsplit window over one partition would run in
a single task; instead offsets are cut into fixed blocks:

1. the greatest ts of every (partition, block) forms a small table,
2. a running maximum over that table gives each block the clock it starts
   with (its carry-in),
3. inside a block, a window bounded by the block size finishes the clock.

Every sort is bounded by the block size, however large a partition grows.

The same table gives the group's final clock, so the records are read twice.

Records may still hold copies (same group and order value): the carry-in
and the final clock are maxima, which copies do not change, and the rows
are deduplicated after being hashed by (group, block).  That one shuffle
serves both the deduplication and the per-block window, and a block can
never grow into a hot key.  Its number of tasks grows with the records, so
that the memory of one task does not.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per block; bounds the rows one window task sorts.
BLOCK_OFFSETS = 1 << 15
#: Records that one task sorts, on average, once there are too many for the session's number of shuffle partitions.
TASK_RECORDS = 1 << 18


def block_maxima(records: DataFrame, group: str = "partition", order: str = "offset", time: str = "ts", block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The greatest ``time`` of every block of offsets."""
    # Joins add this filter; stated here, every use has the same plan and Spark computes it once.
    blocked = records.where(F.col(group).isNotNull()).withColumn("_block", F.floor(F.col(order) / block_offsets))
    return blocked.groupBy(group, "_block").agg(F.max(time).alias("_block_max"))


def latest_time(records: DataFrame) -> DataFrame:
    """One row with the greatest ts of all partitions, ``latest``.

    It is taken from the same table of blocks as the clock, so a plan that
    holds both computes that table once.
    """
    return block_maxima(records).agg(F.max("_block_max").alias("latest"))


def _by_block(blocked: DataFrame, group: str) -> DataFrame:
    """The records hashed by block, in more partitions than the session's where those would grow too large."""
    tasks = math.ceil(blocked.count() / TASK_RECORDS)
    usual = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocked.repartition(*([tasks] if tasks > usual else []), group, "_block")


def with_stream_time(
    records: DataFrame,
    out: str = "stream_time",
    inclusive: bool = True,
    group: str = "partition",
    order: str = "offset",
    time: str = "ts",
    block_offsets: int = BLOCK_OFFSETS,
    final: str | None = None,
) -> DataFrame:
    """Records once each, with the clock at each: max ``time`` over its group up to it.

    ``final`` names a further column for the clock after the group's last record.

    ``inclusive`` counts the record itself; otherwise only strictly earlier
    offsets count and the first record of a group gets null.  Rows with
    equal (group, order) must be whole-row copies; one of them is kept.
    """
    blocked = records.withColumn("_block", F.floor(F.col(order) / block_offsets))
    per_block = block_maxima(records, group, order, time, block_offsets)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = [F.max("_block_max").over(Window.partitionBy(group)).alias(final)] if final else []
    carry = per_block.select(group, "_block", F.max("_block_max").over(before).alias("_carry"), *ends)
    upto = -1 if not inclusive else Window.currentRow
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    unique = _by_block(blocked, group).distinct()
    clocked = unique.withColumn("_inside", F.max(time).over(inside))
    return (
        clocked.join(carry, [group, "_block"], "left")
        .withColumn(out, F.greatest("_inside", "_carry"))
        .drop("_block", "_inside", "_carry")
    )

