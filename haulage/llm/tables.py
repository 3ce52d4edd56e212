"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulage.config import landing_file, run_folder

#: Most rows of a join's small side that are sent to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(landing_file(folder, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a missing text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the stored table, so a lost executor repeats only the step at hand.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_join(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a stored ``small`` table, broadcast only if its row count is proven to be small."""
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return large.join(small, on, how)


def drawn_documents(docs: DataFrame, ids: list[DataFrame], most: int, columns: list[str]) -> DataFrame:
    """Documents for learning: of each table in ``ids`` the ``most`` whose ``doc_id`` hashes lowest.

    They are chosen by id alone, so only the texts that are learned from are moved.
    The rows have ``columns`` of ``docs``, the other columns of ``ids``, and ``order``.
    """
    chosen = [rows.withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(most) for rows in ids]
    return docs.select("doc_id", *columns).join(F.broadcast(reduce(DataFrame.unionByName, chosen)), "doc_id")


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: pa.Schema) -> DataFrame:
    """``mapInArrow`` with the result's Arrow schema."""
    return df.mapInArrow(function, from_arrow_schema(schema))


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of lists or arrays in the schema's order."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
