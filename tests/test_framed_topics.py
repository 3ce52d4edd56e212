"""The counters that read and write framed topics, on a few made-up records."""

from __future__ import annotations

import pytest

from haulage import schemas
from haulage.sources import frames
from haulage.streaming import framed
from haulage.streaming.chain import ChainFolders
from tests.record_codec import encode_record
from tests.rows import at

FRAMES = "partition int, offset bigint, ts timestamp, key binary, value binary"


def _frame(schema_id: int, fields, *values) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_record(values, fields)


def _statuses(spark, rows):
    return spark.createDataFrame(
        [(0, o, at(ms), None, _frame(1, schemas.TRUCK_STATUS_FIELDS, "T", 1.0, free, city, country)) for o, ms, city, free, country in rows], FRAMES)


def _tasks(spark, rows):
    return spark.createDataFrame([(0, o, at(ms), None, _frame(4, schemas.TASK_FIELDS, f"J{o}", city)) for o, ms, city in rows], FRAMES)


def _sent(spark, folder):
    rows = spark.read.schema(schemas.KEYED_FRAMES).parquet(folder).collect()
    return sorted((r.key, round(r.ts.timestamp() * 1000), bytes(r.value)) for r in rows)


def test_supply_windows_are_published_once_in_exact_bytes(spark, scratch):
    folders, land = ChainFolders(scratch), f"{scratch}/land"
    broken = spark.createDataFrame([(0, 90, at(100), None, b"\x01\x00\x00\x00\x01"), (0, 91, at(100), None, None)], FRAMES)
    rows = [(0, 1_000, "A", True, "X"), (1, 2_000, "A", True, "Y"), (2, 3_000, "A", False, "Z"), (3, 4_000, "", True, "X")]
    _statuses(spark, [*rows, rows[0], (4, 12_000, "A", True, "X")]).unionByName(broken).write.parquet(f"{land}/a")
    framed.publish_supply_windows(spark, f"{land}/*", folders)
    first = [("", 4_000, b"\x00\x00\x00\x00\x02" + b"\x02\x00\x02X"), ("A", 2_000, b"\x00\x00\x00\x00\x02" + b"\x04\x02A\x02Y")]
    assert _sent(spark, folders.table("supply_topic")) == first
    quarantine = spark.read.parquet(folders.table("statuses")).where("outcome = 'quarantine'")
    assert sorted((r.offset, r.reason) for r in quarantine.collect()) == [(90, "bad_magic"), (91, "null_value")]
    _statuses(spark, [(5, 25_000, "B", True, "X")]).write.parquet(f"{land}/b")
    framed.publish_supply_windows(spark, f"{land}/*", folders)
    assert _sent(spark, folders.table("supply_topic")) == [*first[:1], first[1], ("A", 12_000, b"\x00\x00\x00\x00\x02" + b"\x02\x02A\x02X")]


def test_totals_from_framed_windows_survive_a_restart(spark, scratch):
    folders = ChainFolders(scratch)
    supply, demand = f"{scratch}/land/supply", f"{scratch}/land/demand"

    def land(step, trucks, tasks):
        s = [("A", at(ms), _frame(2, schemas.SUPPLY_WINDOW_FIELDS, n, "A", "X")) for ms, n in trucks]
        d = [("A", at(ms), _frame(5, schemas.DEMAND_WINDOW_FIELDS, n, "A")) for ms, n in tasks]
        spark.createDataFrame([*s, ("A", at(0), b"\x00")], schemas.KEYED_FRAMES).write.parquet(f"{supply}/{step}")
        spark.createDataFrame(d, schemas.KEYED_FRAMES).write.parquet(f"{demand}/{step}")
        framed.publish_totals(spark, f"{supply}/*", f"{demand}/*", folders)
        return [(r.key, r.numberOfTasks, bytes(r.value)) for r in framed.latest_published_totals(spark, folders).collect()]

    assert land("a", [(9_000, 5)], [(8_000, 3), (20_000, 9)]) == [("A", 3, b"\x00\x00\x00\x00\x03\x06\x02A")]
    assert land("b", [(18_000, 4)], [(18_500, 70)]) == [("A", 11, b"\x00\x00\x00\x00\x03\x16\x02A")]
    bad = spark.read.parquet(folders.table("supply_results")).where("outcome = 'quarantine'")
    assert [r.reason for r in bad.collect()] == ["bad_magic"] * 2


def test_demand_windows_in_exact_bytes_while_running(spark, scratch):
    folders, land = ChainFolders(scratch), f"{scratch}/land"
    _tasks(spark, [(0, 1_000, "A"), (1, 9_999, "A"), (2, 10_000, "A")]).write.parquet(f"{land}/a")
    flow = framed.publish_demand_windows(spark, f"{land}/*", folders, interval="100 milliseconds")
    try:
        flow.settle()
        _tasks(spark, [(3, 10_010, "B")]).write.parquet(f"{land}/b")
        flow.settle()
        assert all(query.isActive for query in flow.queries)
    finally:
        flow.stop()
    assert _sent(spark, folders.table("demand_topic")) == [("A", 9_999, b"\x00\x00\x00\x00\x05\x04\x02A")]


def test_a_count_above_32_bits_fails(spark):
    windows = spark.createDataFrame([("A", at(0), 1 << 31)], "city string, ts timestamp, requiredFleet bigint")
    with pytest.raises(Exception, match="overflows int32"):
        frames.encode_windows(windows, schemas.DEMAND_WINDOW_FIELDS, schemas.DEMAND_WINDOW_ID).collect()
