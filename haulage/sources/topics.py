"""Landed topic tables: batch and streaming readers with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from haulage.config import landing_file
from haulage.schemas import TOPIC_SCHEMAS

RECORD_ID = ["partition", "offset"]


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a landed Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_topic(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Batch read of ``<landing_dir>/<table>.parquet`` with the table's schema."""
    return read_table(spark, landing_file(landing_dir, table), TOPIC_SCHEMAS[table])


def read_stream(
    spark: SparkSession,
    path: str | DataFrame,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing folder, or of one landed file.

    A stream of the declared schema (from ``read_kafka``, say) is taken as it
    is, so every job that reads its input here runs over any source.

    A file source watches a folder; when ``path`` names a single file the
    source watches its folder and admits only that file name.
    """
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: rows repeating a (partition, offset) are copies.

    Copies are whole-row equal, so after callers filter and project, a plain
    ``distinct`` of the kept columns is the record-level dedup.  It runs as a
    hash aggregate keyed on those columns (map-side, then one shuffle hashed
    on them, which includes the record id so no hot city or partition skews
    it), whereas keeping "one row per id" would need ``first()`` buffers
    that force a sort of every row on both sides of the shuffle.  Grouping
    turns -0.0 into 0.0, so the sign of a zero travels beside it.
    """
    doubles = [f.name for f in df.schema if f.dataType == DoubleType()]
    signed = df.withColumns({f"_negative_{c}": F.col(c).cast("string") == "-0.0" for c in doubles}).distinct()
    return signed.select(*(F.when(F.col(f"_negative_{c}"), F.lit(-0.0)).otherwise(F.col(c)).alias(c) if c in doubles else c for c in df.columns))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` unless it is there, so that a stream can watch it before anything lands."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as a landed topic: partition, offset, ts, key, value, headers.

    The record timestamp is the event time.  With the Avro framed values of
    the status topic the result has the shape of ``status_frames`` and feeds
    the frame decoder directly.
    """
    from pyspark.sql import functions as F

    cols = [
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("ts"),
        "key",
        "value",
    ]
    if "headers" in records.columns:
        cols.append("headers")
    return records.select(*cols)


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read a Kafka topic (``kafka.bootstrap.servers``, ``subscribe``, ...) as a landed topic.

    Needs Spark's Kafka connector on the classpath; options pass through.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).option("includeHeaders", "true").load()
    return kafka_envelope(raw)


def write_committed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one batch or version folder of a library-kept table, once.

    Its rows are a deterministic function of the batch and of earlier
    folders, so when a committed write (``_SUCCESS``) is already there — a
    batch replayed after a failure — nothing is written again.  Otherwise
    only an uncommitted attempt at this same folder can be present, and it is
    replaced.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
