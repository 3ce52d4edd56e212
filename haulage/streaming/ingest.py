"""Live ingest and current-state jobs, one merge per micro-batch.

Every ``run_*`` function reads a landing folder or any stream of the topic's
schema.  It processes what has landed and returns; with an ``interval`` it
returns at once and the query keeps running until it is stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.operators import latest, windows
from haulage.plans import ingest, state
from haulage.schemas import POSITION_FEED, STATUS_FRAMES, TASK_RECORDS, TRUCK_REPORTS
from haulage.sources import frames, positions
from haulage.sources.topics import read_stream, write_committed
from haulage.streaming import merges
from haulage.streaming.windows import triggered


def _run(stream: DataFrame, each, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Hand each micro-batch to ``each``: all that has landed, or until stopped with an ``interval``."""
    q = triggered(stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), interval).start()
    if not interval:
        q.awaitTermination()
    return q


def _split_batch(validated: DataFrame, clean_cols: list[str], out_dir: str, batch_id: int) -> None:
    """Write a micro-batch's clean and quarantined records in one pass, by outcome."""
    rows = ingest.with_outcome(validated, clean_cols)
    merges.write_batch(rows, out_dir, batch_id, partition_by=[ingest.OUTCOME])


def read_split(spark: SparkSession, out_dir: str, schema_ddl: str, outcome: str, columns: list[str]) -> DataFrame:
    """One outcome (clean or quarantine) of all micro-batches written to ``out_dir``."""
    rows = merges.read_batches(spark, out_dir, schema_ddl + ", reason string, outcome string")
    if ingest.OUTCOME not in rows.columns:
        return rows.select(*columns)
    return rows.where(F.col(ingest.OUTCOME) == outcome).select(*columns)


def run_truck_status_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    city_dim: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each micro-batch; append new records as ``outcome`` clean or quarantine."""

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = merges.new_records(spark, batch, [out_dir], batch_id)
        _split_batch(ingest.validated_status(fresh, city_dim), ingest.CLEAN_STATUS_COLUMNS, out_dir, batch_id)

    return _run(read_stream(spark, source, TRUCK_REPORTS, max_files_per_trigger), each, checkpoint, interval)


def run_status_frames_decode(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode each micro-batch of framed statuses; append as ``outcome`` clean or quarantine."""

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = merges.new_records(spark, batch, [out_dir], batch_id)
        _split_batch(frames.parsed_frames(fresh), frames.STATUS_COLUMNS, out_dir, batch_id)

    return _run(read_stream(spark, source, STATUS_FRAMES, max_files_per_trigger), each, checkpoint, interval)


def run_truck_state(
    spark: SparkSession,
    source: str | DataFrame,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Fold each micro-batch of status reports into the truck state table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        state.merge_truck_state(spark, state_dir, batch, version=batch_id)

    return _run(read_stream(spark, source, TRUCK_REPORTS, max_files_per_trigger), each, checkpoint, interval)


POSITION_STATE = ["truckId", "ts", "latitude", "longitude", "partition", "offset"]


def run_position_latest(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Reject invalid positions; fold valid ones into the latest-position table."""
    rejects, state_dir = f"{out_dir}/rejects", f"{out_dir}/state"

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = positions.parsed_positions(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merges.write_batch(
                parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), rejects, batch_id
            )
            valid = parsed.where(F.col("reason").isNull())
            merges.merge_state(
                spark, state_dir, valid, ["truckId"], ["ts", "partition", "offset"], POSITION_STATE, batch_id
            )
        finally:
            parsed.unpersist()

    return _run(read_stream(spark, source, POSITION_FEED, max_files_per_trigger), each, checkpoint, interval)


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest-position table that ``run_position_latest`` keeps."""
    state = latest.read_latest(spark, f"{out_dir}/state", ["truckId"], ["ts", "partition", "offset"], POSITION_STATE)
    return state.select("truckId", "ts", "latitude", "longitude")


TASK_COLUMNS = ["taskId", "city", "ts", "partition", "offset"]


def run_task_dedup(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    horizon: timedelta | None = None,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each task on once: its earliest record in the micro-batch, unless already passed.

    All earlier output is probed.  With a ``horizon`` the probe goes back only so
    far before the batch's earliest task, and copies further apart may pass twice.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        cand = state.task_dedup(batch).select(*TASK_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prior = merges.earlier_batches(spark, out_dir, batch_id)
            if prior is not None:
                since = cand.agg(F.min("ts")).first()[0] if horizon else None
                if since is not None:
                    prior = prior.where(F.col("ts") >= F.lit(since - horizon))
                cand_new = cand.join(prior.select("taskId"), "taskId", "left_anti")
            else:
                cand_new = cand
            merges.write_batch(cand_new, out_dir, batch_id)
        finally:
            cand.unpersist()

    return _run(read_stream(spark, source, TASK_RECORDS, max_files_per_trigger), each, checkpoint, interval)


SUPPLY_STATE = ["city", "window_start", "window_end", "fleetSize", "country", "ts", "c_offset", "c_partition"]
SUPPLY_COLUMNS = ["city", "window_start", "window_end", "fleetSize", "country", "ts"]


def supply_delta(records: DataFrame) -> DataFrame:
    """Window counts of a set of supply records, with the id of the country's record."""
    pick = F.max_by(F.struct("country", "offset", "partition"), F.struct("offset", "partition")).alias("_c")
    out = windows.tumbling_counts(records, "fleetSize", extra=[pick])
    return out.select(
        "city", "window_start", "window_end", "fleetSize", F.col("_c.country").alias("country"), "ts",
        F.col("_c.offset").alias("c_offset"), F.col("_c.partition").alias("c_partition"),
    )


def merge_supply(prev: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add window counts of new records to existing window rows."""
    if prev is None:
        return delta
    p = prev.select(*[F.col(c).alias(f"p_{c}") for c in SUPPLY_STATE])
    j = p.join(delta, (F.col("p_city") == F.col("city")) & (F.col("p_window_start") == F.col("window_start")), "full_outer")
    newer = F.struct("c_offset", "c_partition") > F.struct("p_c_offset", "p_c_partition")
    take_new = F.col("p_city").isNull() | (F.col("city").isNotNull() & newer)

    def pick(c: str):
        return F.when(take_new, F.col(c)).otherwise(F.col(f"p_{c}")).alias(c)

    return j.select(
        F.coalesce("city", "p_city").alias("city"),
        F.coalesce("window_start", "p_window_start").alias("window_start"),
        F.coalesce("window_end", "p_window_end").alias("window_end"),
        (F.coalesce("fleetSize", F.lit(0)) + F.coalesce("p_fleetSize", F.lit(0))).alias("fleetSize"),
        pick("country"),
        F.greatest("ts", "p_ts").alias("ts"),
        pick("c_offset"),
        pick("c_partition"),
    )


def merge_supply_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of truck reports into the windowed supply results table.

    ``table_dir/log`` remembers supply record ids already merged, so copies
    change nothing; ``table_dir/results`` holds one version per batch.
    """
    log, results = f"{table_dir}/log", f"{table_dir}/results"
    fresh = merges.new_records(
        spark, windows.supply_records(batch, dedup=False).select("partition", "offset", "ts", "city", "country"), [log], batch_id
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merges.write_batch(fresh.select("partition", "offset"), log, batch_id)
        prior = [v for v in latest.versions(spark, results) if v < batch_id]
        prev = latest.read_version(spark, results, prior[-1]) if prior else None
        write_committed(merge_supply(prev, supply_delta(fresh)), f"{results}/v={batch_id}")
    finally:
        fresh.unpersist()


def run_supply_upsert(
    spark: SparkSession,
    source: str | DataFrame,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of truck reports into the windowed supply results table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_supply_batch(spark, table_dir, batch, batch_id)

    return _run(read_stream(spark, source, TRUCK_REPORTS, max_files_per_trigger), each, checkpoint, interval)
