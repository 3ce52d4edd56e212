"""Declared schemas of the landed topic tables and of the records they carry.

Every reader passes one of these; nothing is inferred from the files.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])
HEADERS = ArrayType(HEADER)

LOCATION = StructType([StructField("city", StringType()), StructField("country", StringType())])

#: Record envelope: topic partition, offset (arrival order within the
#: partition) and record event time.  (partition, offset) identifies a record.
ENVELOPE = [
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
    StructField("ts", TimestampType(), False),
]

TRUCK_REPORTS = StructType(
    ENVELOPE
    + [
        StructField("record_key", StringType()),
        StructField("truckId", StringType()),
        StructField("mileage", DoubleType()),
        StructField("available", BooleanType()),
        StructField("location", LOCATION),
        StructField("headers", HEADERS),
    ]
)

TASK_RECORDS = StructType(
    ENVELOPE
    + [
        StructField("record_key", StringType()),
        StructField("taskId", StringType()),
        StructField("city", StringType()),
        StructField("headers", HEADERS),
    ]
)

POSITION_FEED = StructType(
    ENVELOPE + [StructField("record_key", StringType()), StructField("value", StringType())]
)

STATUS_FRAMES = StructType(
    ENVELOPE + [StructField("key", BinaryType()), StructField("value", BinaryType())]
)

CITY_DIM = StructType(
    [
        StructField("city_index", IntegerType(), False),
        StructField("city", StringType(), False),
        StructField("country", StringType(), False),
    ]
)

TOPIC_SCHEMAS = {
    "truck_reports": TRUCK_REPORTS,
    "task_records": TASK_RECORDS,
    "position_feed": POSITION_FEED,
    "status_frames": STATUS_FRAMES,
    "city_dim": CITY_DIM,
}

#: Fields of the framed binary records, in the order that the codec needs.
TRUCK_STATUS_FIELDS = [
    ("truckId", "string"),
    ("mileage", "double"),
    ("available", "boolean"),
    ("city", "string"),
    ("country", "string"),
]
SUPPLY_WINDOW_FIELDS = [("fleetSize", "int"), ("city", "string"), ("country", "string")]
POSSIBLE_TASKS_FIELDS = [("numberOfTasks", "int"), ("city", "string")]
TASK_FIELDS = [("taskId", "string"), ("city", "string")]
DEMAND_WINDOW_FIELDS = [("requiredFleet", "int"), ("city", "string")]

#: Schema ids in the frames of each topic, unless the caller names others.
TRUCK_STATUS_ID, SUPPLY_WINDOW_ID, POSSIBLE_TASKS_ID, TASK_ID, DEMAND_WINDOW_ID = 1, 2, 3, 4, 5

#: An outgoing topic: the record key, its event time and the framed value.
KEYED_FRAMES = StructType(
    [StructField("key", StringType()), StructField("ts", TimestampType()), StructField("value", BinaryType())]
)
