"""Micro-batch merges into tables, exactly once across replays and restarts.

Each micro-batch writes only its own folder ``batch=<id>`` (or state version
``v=<id>``), computed from the batch and from what batches before it wrote.
A batch replayed after a failure therefore finds its folder already
committed and leaves it, or writes the same rows there.  Record ids already
written by earlier batches are skipped, so a copy landing in a later
micro-batch is not written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators import latest
from haulage.sources.topics import RECORD_ID, distinct_records, path_exists, write_committed

BATCH = "batch"


def _read(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The batch-tagged table, or None while no batch has written a data file."""
    if not path_exists(spark, table_dir):
        return None
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def earlier_batches(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None."""
    table = _read(spark, table_dir)
    return None if table is None else table.where(F.col(BATCH) < batch_id)


def new_records(spark: SparkSession, batch: DataFrame, seen_dirs: list[str], batch_id: int) -> DataFrame:
    """Records of ``batch`` (one per id) that no earlier batch wrote to ``seen_dirs``.

    Earlier output is probed only between the batch's lowest and highest
    offset.  Those two numbers become a filter pushed to the Parquet scan,
    whose offset statistics let it skip row groups of other offsets.
    """
    recs = distinct_records(batch)
    prior = [p for p in (earlier_batches(spark, d, batch_id) for d in seen_dirs) if p is not None]
    if not prior:
        return recs
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return recs
    seen = reduce(DataFrame.unionByName, [p.select(*RECORD_ID) for p in prior])
    return recs.join(seen.where(F.col("offset").between(low, high)), RECORD_ID, "left_anti")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    write_committed(df, f"{table_dir}/{BATCH}={batch_id}", partition_by)


def read_batches(spark: SparkSession, table_dir: str, schema_ddl: str) -> DataFrame:
    """All batches of a batch-tagged table, without the batch column."""
    table = _read(spark, table_dir)
    return spark.createDataFrame([], schema_ddl) if table is None else table.drop(BATCH)


def merge_state(spark: SparkSession, state_dir: str, batch: DataFrame, key, order, columns, batch_id: int) -> None:
    """Fold a micro-batch into a latest-per-key state table as version ``batch_id``."""
    latest.merge_latest(spark, state_dir, batch, key, order, columns, version=batch_id)
