"""Ingest of the truck status and logistic task topics into clean tables.

Each record is validated once; valid records get the canonical dimension
city (white space stripped, upper-cased, matched exactly) and its country,
invalid ones go to a quarantine table with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulage.functions.cities import canonical_key, dimension, strip_unicode_space
from haulage.operators.validation import first_failure
from haulage.sources.topics import distinct_records, path_exists

CLEAN_STATUS_COLUMNS = [
    "partition", "offset", "ts", "truckId", "mileage", "available", "city", "country", "sent_country",
]
CLEAN_TASK_COLUMNS = ["partition", "offset", "ts", "taskId", "city", "country"]
QUARANTINE_COLUMNS = ["partition", "offset", "reason"]
OUTCOME, CLEAN, QUARANTINE = "outcome", "clean", "quarantine"

#: Offsets of one topic partition per archive write task.  A hot city's day
#: is spread over many tasks and files instead of landing in one.
ARCHIVE_BLOCK_OFFSETS = 1 << 20


def _with_canonical_city(df: DataFrame, raw: str, city_dim: DataFrame) -> DataFrame:
    dim = dimension(city_dim).select(F.col("city").alias("dim_city"), F.col("country").alias("dim_country"))
    return df.join(dim, canonical_key(F.col(raw)) == F.col("dim_city"), "left")


def validated_status(truck_reports: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Every truck status record once, with ``reason`` null when it is valid."""
    recs = distinct_records(
        truck_reports.select(
            "partition",
            "offset",
            "ts",
            "truckId",
            "mileage",
            "available",
            F.col("location").isNull().alias("no_location"),
            F.col("location.city").alias("raw_city"),
            F.col("location.country").alias("sent_country"),
        )
    )
    recs = _with_canonical_city(recs, "raw_city", city_dim)
    m = F.col("mileage")
    reason = first_failure(
        [
            (
                "null_field",
                F.col("truckId").isNull()
                | m.isNull()
                | F.col("available").isNull()
                | F.col("no_location")
                | F.col("raw_city").isNull()
                | F.col("sent_country").isNull(),
            ),
            ("empty_truck_id", strip_unicode_space(F.col("truckId")) == ""),
            ("bad_mileage", F.isnan(m) | (m == float("inf")) | (m == float("-inf")) | (m < 0)),
            ("unknown_city", F.col("dim_city").isNull()),
        ]
    )
    return recs.withColumn("reason", reason).select(
        "partition",
        "offset",
        "ts",
        "truckId",
        "mileage",
        "available",
        F.col("dim_city").alias("city"),
        F.col("dim_country").alias("country"),
        "sent_country",
        "raw_city",
        "reason",
    )


def validated_tasks(task_records: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Every task record once, with ``reason`` null when it is valid."""
    recs = distinct_records(
        task_records.select("partition", "offset", "ts", "taskId", F.col("city").alias("raw_city"))
    )
    recs = _with_canonical_city(recs, "raw_city", city_dim)
    reason = first_failure(
        [
            ("null_field", F.col("taskId").isNull() | F.col("raw_city").isNull()),
            ("empty_task_id", strip_unicode_space(F.col("taskId")) == ""),
            ("unknown_city", F.col("dim_city").isNull()),
        ]
    )
    return recs.withColumn("reason", reason).select(
        "partition",
        "offset",
        "ts",
        "taskId",
        F.col("dim_city").alias("city"),
        F.col("dim_country").alias("country"),
        "raw_city",
        "reason",
    )


def clean_status(truck_reports: DataFrame, city_dim: DataFrame) -> DataFrame:
    v = validated_status(truck_reports, city_dim)
    return v.where(F.col("reason").isNull()).select(*CLEAN_STATUS_COLUMNS)


def clean_tasks(task_records: DataFrame, city_dim: DataFrame) -> DataFrame:
    v = validated_tasks(task_records, city_dim)
    return v.where(F.col("reason").isNull()).select(*CLEAN_TASK_COLUMNS)


def with_outcome(validated: DataFrame, clean_cols: list[str]) -> DataFrame:
    """Rows to write: the clean columns, the reason, and ``outcome`` (clean or quarantine)."""
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    return validated.select(*clean_cols, "reason", outcome.alias(OUTCOME))


def outcome_schema(validated: DataFrame, clean_cols: list[str]) -> StructType:
    return with_outcome(validated, clean_cols).schema


def write_split(validated: DataFrame, clean_cols: list[str], out_dir: str) -> StructType:
    """Write valid and rejected records in one pass, as ``outcome=clean`` and ``outcome=quarantine``.

    Each outcome folder is a table of its own; one job writes both, so the
    input is scanned and validated once and nothing is cached.  ``out_dir``
    must be a new folder.
    Returns the schema to read the folders back with.
    """
    rows = with_outcome(validated, clean_cols)
    rows.write.partitionBy(OUTCOME).parquet(out_dir)
    return rows.schema


def read_outcome(spark: SparkSession, out_dir: str, schema: StructType, outcome: str, columns: list[str]) -> DataFrame:
    """One outcome table (clean rows or quarantined rows) of a split write."""
    return spark.read.schema(schema).parquet(out_dir).where(F.col(OUTCOME) == outcome).select(*columns)


def truck_status_ingest(spark: SparkSession, truck_reports: DataFrame, city_dim: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean and quarantine tables under ``out_dir``; return the clean table."""
    schema = write_split(validated_status(truck_reports, city_dim), CLEAN_STATUS_COLUMNS, out_dir)
    return read_outcome(spark, out_dir, schema, CLEAN, CLEAN_STATUS_COLUMNS)


def task_ingest(spark: SparkSession, task_records: DataFrame, city_dim: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean and quarantine tables under ``out_dir``; return the clean table."""
    schema = write_split(validated_tasks(task_records, city_dim), CLEAN_TASK_COLUMNS, out_dir)
    return read_outcome(spark, out_dir, schema, CLEAN, CLEAN_TASK_COLUMNS)


def city_spelling_map(truck_reports: DataFrame, task_records: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Every raw city spelling with its canonical city (or null) and record counts."""
    status = distinct_records(
        truck_reports.where(F.col("location.city").isNotNull()).select(
            "partition", "offset", F.col("location.city").alias("spelling")
        )
    ).select("spelling", F.lit(1).alias("s"), F.lit(0).alias("t"))
    tasks = distinct_records(
        task_records.where(F.col("city").isNotNull()).select("partition", "offset", F.col("city").alias("spelling"))
    ).select("spelling", F.lit(0).alias("s"), F.lit(1).alias("t"))
    counts = status.unionByName(tasks).groupBy("spelling").agg(
        F.sum("s").cast("bigint").alias("status_records"), F.sum("t").cast("bigint").alias("task_records")
    )
    dim = dimension(city_dim).select(F.col("city").alias("canonical"))
    out = counts.join(dim, canonical_key(F.col("spelling")) == F.col("canonical"), "left")
    return out.select("spelling", "canonical", "status_records", "task_records")


def truck_history_archive(
    spark: SparkSession, truck_reports: DataFrame, city_dim: DataFrame, archive_dir: str
) -> DataFrame:
    """Archive clean statuses partitioned by event date and city; return the archive.

    Dynamic partition overwrite replaces only the (date, city) partitions that
    a run writes.  A city that had rows on a rewritten date and has none now
    gets one row without an offset, which takes the place of its old rows and
    which ``read_archive`` skips.  So rewriting a date replaces that date and
    nothing else, and writing the same input twice leaves the same archive.
    """
    clean = clean_status(truck_reports, city_dim).withColumn("event_date", F.to_date("ts"))
    clean = clean.select(*CLEAN_STATUS_COLUMNS[:-1], "event_date")
    rows = clean
    if path_exists(spark, archive_dir):
        written = clean.select("event_date", "city").distinct()
        old = _archived(spark, archive_dir).select("event_date", "city").distinct()
        gone = old.join(written.select("event_date").distinct(), "event_date", "left_semi").join(written, ["event_date", "city"], "left_anti")
        rows = clean.unionByName(gone, allowMissingColumns=True)
    (
        rows.repartition("event_date", "city", "partition", F.floor(F.col("offset") / ARCHIVE_BLOCK_OFFSETS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "city")
        .parquet(archive_dir)
    )
    return read_archive(spark, archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived statuses."""
    return _archived(spark, archive_dir).where(F.col("offset").isNotNull())


def _archived(spark: SparkSession, archive_dir: str) -> DataFrame:
    from pyspark.sql.types import DateType, StringType, StructField, StructType

    from haulage.schemas import TRUCK_REPORTS

    fields = {f.name: f for f in TRUCK_REPORTS.fields}
    schema = StructType(
        [fields[c] for c in ("partition", "offset", "ts", "truckId", "mileage", "available")]
        + [
            StructField("country", StringType()),
            StructField("event_date", DateType()),
            StructField("city", StringType()),
        ]
    )
    df = spark.read.schema(schema).parquet(archive_dir)
    return df.select(
        "partition", "offset", "ts", "truckId", "mileage", "available", "city", "country", "event_date"
    )
