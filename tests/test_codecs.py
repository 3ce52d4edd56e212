"""Framed binary records, JSON positions, published headers and the topic sink."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

from haulage import jobs
from haulage.schemas import POSITION_FEED, TRUCK_STATUS_FIELDS
from haulage.plans import topic_health
from haulage.sources import frames, positions, publish
from tests.conftest import landing, landing_folders
from tests.record_codec import decode_record, encode_record, zigzag_varint
from tests.rows import at, trucks

FRAMES = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


def test_zigzag_and_frame_bytes(spark):
    assert zigzag_varint(0) == b"\x00"
    assert zigzag_varint(-1) == b"\x01"
    assert zigzag_varint(64) == b"\x80\x01"
    totals = spark.createDataFrame([("BERLIN", 3)], "city string, numberOfTasks bigint")
    value = frames.encode_totals(totals, 1).first().value
    assert bytes(value).hex() == "00" + "00000001" + "06" + "0c" + b"BERLIN".hex()


def test_total_overflow_fails_instead_of_wrapping(spark):
    totals = spark.createDataFrame([("A", 2147483648)], "city string, numberOfTasks bigint")
    with pytest.raises(Exception):
        frames.encode_totals(totals, 3).collect()


def test_record_round_trip_keeps_bits_and_text():
    # made-up values chosen to stress the codec: accents, padding, NaN, long text
    values = ["té \t", float("nan"), True, "V́ELMORA ", "x" * 300]
    back = decode_record(encode_record(values, TRUCK_STATUS_FIELDS), TRUCK_STATUS_FIELDS)
    assert back[0] == values[0] and back[2] is True and back[3] == values[3] and back[4] == values[4]
    assert math.isnan(back[1])
    nan_bytes = encode_record(["", float("nan"), False, "", ""], TRUCK_STATUS_FIELDS)[1:9]
    assert nan_bytes.hex() == "000000000000f87f"
    assert encode_record(["", -0.0, False, "", ""], TRUCK_STATUS_FIELDS)[1:9].hex() == "0000000000000080"


def test_published_zero_keeps_its_sign(spark):
    rows = [(0, k, 1000, "BERLIN", True, "Arvenia", "T1", zero) for k, zero in enumerate([-0.0, 0.0, -0.0])]
    out = publish.outgoing_status_records(trucks(spark, rows)).collect()
    zeros = [struct.pack("<d", decode_record(bytes(r.value)[5:], TRUCK_STATUS_FIELDS)[1]).hex() for r in out]
    assert sorted(zeros) == ["0000000000000000"] + ["0000000000000080"] * 2


def test_send_time_headers_that_are_not_instants(spark):
    # made-up header values: one good, one not UTF-8, one with a newline after it
    values = [b"1970-01-01T00:00:02.5Z", b"\xff1970-01-01T00:00:02Z", b"1970-01-01T00:00:02Z\n"]
    rows = spark.createDataFrame([([("Timestamp", bytearray(v))],) for v in values], "headers array<struct<key: string, value: binary>>")
    assert [r[0] for r in rows.coalesce(1).select(topic_health.send_time_micros(F.col("headers"))).collect()] == [2_500_000, None, None]


def _frame(body: bytes, schema_id: int = 1, magic: int = 0) -> bytes:
    return bytes([magic]) + schema_id.to_bytes(4, "big") + body


def test_decode_quarantines_with_reasons(spark):
    # made-up frames, deliberately corrupted one way each
    good = encode_record(["T1", 200.5, True, "", "Arvenia"], TRUCK_STATUS_FIELDS)
    rows = [
        (0, 0, at(0), None, _frame(good)),
        (0, 1, at(0), None, None),
        (0, 2, at(0), None, _frame(good, magic=1)),
        (0, 3, at(0), None, _frame(good, schema_id=99)),
        (0, 4, at(0), None, _frame(good[:-3])),
        (0, 5, at(0), None, _frame(good + b"\x00\x00")),
        (0, 6, at(0), None, b"\x00\x00"),
        (0, 0, at(0), None, _frame(good)),
    ]
    parsed = frames.parsed_frames(spark.createDataFrame(rows, FRAMES))
    got = {r.offset: (r.reason, r.truckId, r.city) for r in parsed.collect()}
    assert got == {
        0: (None, "T1", ""),
        1: ("null_value", None, None),
        2: ("bad_magic", None, None),
        3: ("bad_schema", None, None),
        4: ("bad_body", None, None),
        5: ("trailing_bytes", None, None),
        6: ("bad_magic", None, None),
    }


def test_avro_roundtrip_equals_source_records(spark):
    src = landing(landing_folders()[-1])
    back = jobs.avro_roundtrip(spark, src)
    recs = frames.encodable_status(spark.read.parquet(f"{src}/truck_reports.parquet")).where("complete")
    cols = ["partition", "offset", "ts", "truckId", "mileage", "available", "city", "country"]
    a = sorted(map(tuple, back.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, recs.select(*cols).collect()), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[5:] == y[5:]
        assert (math.isnan(x[4]) and math.isnan(y[4])) or x[4] == y[4]


def test_frames_counted_like_decoded_statuses(spark):
    src = landing("sf0.001")
    got = jobs.available_trucks_from_frames(spark, src)
    decoded = jobs.avro_decode(spark, src).where("available")
    assert got.agg(F.sum("fleetSize")).first()[0] == decoded.count()


def test_publish_header_and_value(spark):
    df = trucks(spark, [(0, 7, 1250, "BERLIN", True, "Arvenia", "T1", 150.0)])
    out = publish.outgoing_status_records(df).first()
    assert out.key is None
    assert bytes(out.headers[0].value) == b"1970-01-01T00:00:01.250Z" and out.headers[0].key == "Timestamp"
    assert bytes(out.value)[:5] == b"\x00\x00\x00\x00\x01"
    assert decode_record(bytes(out.value)[5:], TRUCK_STATUS_FIELDS) == ["T1", 150.0, True, "BERLIN", "Arvenia"]


def _feed(spark, values):
    return spark.createDataFrame([(0, i, at(i), None, v) for i, v in enumerate(values)], POSITION_FEED)


def test_positions_decode_and_reject(spark):
    # made-up feed values, one per dirt case of the position topic
    values = [
        '{ "truckId": "0", "location": "52.23,21" }',
        '{ "truckId": "1", "location": "52,23,21,01" }',
        '{"location":" -12.5 , 7 ","truckId":"2","speed":3}',
        '{ "truckId": "3", "location": "−12.5,7" }',
        '{ "truckId": "4", "location": "95,7" }',
        '{ "truckId": "5", "location": null }',
        '{ "truckId": 6, "location": "1,2" }',
        '{ "truckId": "7", "loc',
        None,
        '{ "truckId": "", "location": "1,2" }',
        '{ "truckId": "10", "location": "1e3,2" }',
        '{ "truckId": "11", "location": "1,2" } more',
        '{ "truckId": "12", "location": "1,2" }{}',
        '{ "truckId": "13", "location": "1,2" }}',
        '{ "truckId": "14", "location": "1,2" }, {}',
        '{ "truckId": "15", "location": "1,2", "x": 1, "x": 2 }',
    ]
    got = {r.offset: (r.reason, r.latitude, r.longitude) for r in positions.parsed_positions(_feed(spark, values)).collect()}
    assert got[0] == (None, 52.23, 21.0)
    assert [got[k][0] for k in range(11, 16)] == ["bad_json"] * 4 + [None]
    assert got[1][0] == "bad_location"
    assert got[2] == (None, -12.5, 7.0)
    assert got[3][0] == "bad_location"
    assert got[4][0] == "out_of_range"
    assert got[5][0] == "bad_location"
    assert got[6][0] == "bad_truck_id"
    assert got[7][0] == "bad_json"
    assert got[8][0] == "null_value"
    assert got[9][0] == "bad_truck_id"
    assert got[10][0] == "bad_location"


def test_position_text_round_trip(spark):
    pos = spark.createDataFrame(
        [(0, 0, at(0), 'a"b\\c', 0.125, -0.001), (0, 1, at(0), "t", 52.0, 21.5)],
        "partition int, offset bigint, ts timestamp, truckId string, latitude double, longitude double",
    )
    texts = [r.value for r in positions.encode_positions(pos).orderBy("offset").collect()]
    assert texts == ['{ "truckId": "a\\"b\\\\c", "location": "0.12,-0" }', '{ "truckId": "t", "location": "52,21.5" }']
    back = positions.decode_positions(_feed(spark, texts)).orderBy("offset").collect()
    assert [(r.truckId, r.latitude, r.longitude) for r in back] == [('a"b\\c', 0.12, -0.0), ("t", 52.0, 21.5)]


def test_topic_roundtrip_is_stable(spark, scratch):
    src = landing(landing_folders()[-1])
    df = spark.read.parquet(f"{src}/truck_reports.parquet")
    once = publish.topic_roundtrip(spark, df, f"{scratch}/a")
    twice = publish.topic_roundtrip(spark, once, f"{scratch}/b")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_kafka_rows_decode_like_landed_frames(spark):
    # a made-up record shaped like a row of Spark's Kafka source
    good = encode_record(["T9", 300.25, True, "VELMORA", "Estovia"], TRUCK_STATUS_FIELDS)
    kafka_rows = spark.createDataFrame(
        [(None, _frame(good), "trucks_status", 3, 41, at(5000), 0, [])],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>",
    )
    from haulage.sources.topics import kafka_envelope

    decoded = frames.decode_status_frames(kafka_envelope(kafka_rows)).collect()
    assert [(r.partition, r.offset, r.truckId, r.city, r.mileage) for r in decoded] == [(3, 41, "T9", "VELMORA", 300.25)]
