"""Framed binary topic values: magic byte 0, a 4-byte big-endian schema id, an Avro body.

The frame header is checked with Spark expressions; the Avro bodies of a whole
Arrow batch are encoded and decoded at once, since Spark has no built-in for
them without the optional Avro package.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from haulage.functions import avro_binary
from haulage.functions.avro_binary import BAD_BODY, INT_MAX, TRAILING_BYTES, decode_batch, encode_batch
from haulage.operators.validation import first_failure
from haulage.schemas import POSSIBLE_TASKS_FIELDS, TASK_FIELDS, TASK_ID, TRUCK_STATUS_FIELDS, TRUCK_STATUS_ID
from haulage.sources.topics import distinct_records

# Ship the codec to Python workers with the UDFs themselves, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(avro_binary)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_COLUMNS = ["partition", "offset", "ts", "truckId", "mileage", "available", "city", "country"]

SPARK_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
}


def decoded(body: Column, fields: list[tuple[str, str]]) -> Column:
    """Binary bodies as structs of their fields and an ``error``."""
    kind = StructType([*(StructField(n, SPARK_TYPES[k]) for n, k in fields), StructField("error", StringType())])

    def decode(bodies: pa.Array) -> pa.Array:
        return decode_batch(bodies, fields)

    # Marked so that a filter on the outcome does not run the decoder a second time.
    return F.arrow_udf(decode, kind).asNondeterministic()(body)


def encoded(fields: list[tuple[str, str]], *columns: Column) -> Column:
    """The binary body of a record with these columns as its fields.

    A 32-bit field given a larger number fails the job.
    """

    def encode(*values: pa.Array) -> pa.Array:
        return encode_batch(list(values), fields)

    return F.arrow_udf(encode, BinaryType())(*(columns or [F.col(name) for name, _ in fields]))


def frame_header(schema_id: int) -> Column:
    """Magic byte 0 followed by ``schema_id`` as four big-endian bytes."""
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def frame(schema_id: int, body: Column) -> Column:
    return F.concat(frame_header(schema_id), body)


def schema_id_of(value: Column) -> Column:
    """Bytes 1-4 of a frame as an unsigned big-endian integer."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def parsed_values(
    records: DataFrame, fields: list[tuple[str, str]], schema_id: int, envelope: tuple[str, ...] = ("partition", "offset", "ts")
) -> DataFrame:
    """Records with their ``value`` decoded and a quarantine ``reason``; works on streams too."""
    v = F.col("value")
    header_ok = (F.length(v) >= 5) & (F.hex(F.substring(v, 1, 1)) == "00")
    good_header = header_ok & (schema_id_of(v) == schema_id)
    records = records.select(*envelope, "value").withColumn("_d", decoded(F.when(good_header, F.substr(v, F.lit(6))), fields))
    reason = first_failure(
        [
            ("null_value", v.isNull()),
            ("bad_magic", ~header_ok),
            ("bad_schema", schema_id_of(v) != schema_id),
            *((error, F.col("_d.error") == error) for error in (BAD_BODY, TRAILING_BYTES)),
        ]
    )
    return records.select(*envelope, *(F.col(f"_d.{n}").alias(n) for n, _ in fields), reason.alias("reason"))


def parsed_frames(status_frames: DataFrame, schema_id: int = TRUCK_STATUS_ID) -> DataFrame:
    """Every truck status frame once with its decoded fields and a quarantine ``reason``."""
    once = distinct_records(status_frames.select("partition", "offset", "ts", "value"))
    return parsed_values(once, TRUCK_STATUS_FIELDS, schema_id)


def decode_status_frames(status_frames: DataFrame) -> DataFrame:
    """Valid truck status frames as typed rows."""
    return parsed_frames(status_frames).where(F.col("reason").isNull()).select(*STATUS_COLUMNS)


def encodable_status(truck_reports: DataFrame) -> DataFrame:
    """Truck status records flattened; ``complete`` says every payload field is set."""
    recs = distinct_records(
        truck_reports.select(
            "partition",
            "offset",
            "ts",
            "truckId",
            "mileage",
            "available",
            F.col("location.city").alias("city"),
            F.col("location.country").alias("country"),
        )
    )
    complete = F.lit(True)
    for name, _ in TRUCK_STATUS_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return recs.withColumn("complete", complete)


def status_frame(schema_id: int = TRUCK_STATUS_ID) -> Column:
    """Framed binary value of a flattened truck status row."""
    return frame(schema_id, encoded(TRUCK_STATUS_FIELDS))


def encode_status(truck_reports: DataFrame, schema_id: int = TRUCK_STATUS_ID) -> tuple[DataFrame, DataFrame]:
    """(encoded records: partition, offset, value; rejects with a null field: partition, offset, reason)."""
    recs = encodable_status(truck_reports)
    encoded = recs.where("complete").select("partition", "offset", status_frame(schema_id).alias("value"))
    rejects = recs.where(~F.col("complete")).select("partition", "offset", F.lit("null_field").alias("reason"))
    return encoded, rejects


def fits_int(name: str) -> Column:
    """A count that goes into a 32-bit field; one that does not fit fails the job instead of wrapping."""
    n = F.col(name)
    problem = F.concat(F.lit(f"{name} overflows int32 for city "), F.coalesce("city", F.lit("null")))
    return F.when(n > INT_MAX, F.raise_error(problem)).otherwise(n).cast("int")


def encode_tasks(task_records: DataFrame, schema_id: int = TASK_ID) -> DataFrame:
    """Task records with both fields as framed values: partition, offset, ts, value."""
    recs = distinct_records(task_records.select("partition", "offset", "ts", "taskId", "city"))
    complete = recs.where(F.col("taskId").isNotNull() & F.col("city").isNotNull())
    return complete.select("partition", "offset", "ts", frame(schema_id, encoded(TASK_FIELDS)).alias("value"))


def encode_windows(windows: DataFrame, fields: list[tuple[str, str]], schema_id: int) -> DataFrame:
    """Window results as outgoing records: their city as key, ts and the framed value."""
    body = encoded(fields, *(fits_int(n) if kind == "int" else F.coalesce(n, F.lit("")) for n, kind in fields))
    return windows.select(F.col("city").alias("key"), "ts", frame(schema_id, body).alias("value"))


def encode_totals(totals: DataFrame, schema_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Framed per-city totals with a 32-bit count, beside the columns to ``keep``."""
    body = encoded(POSSIBLE_TASKS_FIELDS, fits_int("numberOfTasks"), F.col("city"))
    return totals.select("city", *keep, frame(schema_id, body).alias("value"))
