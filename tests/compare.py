"""Compare a Spark result with a DuckDB query over the same landed tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

LIBRARY = Path(__file__).resolve().parent.parent / "haulage"
TABLES = ["truck_reports", "task_records", "position_feed", "status_frames", "city_dim"]


def oracle_sql(name: str) -> str:
    for folder in ("plans", "streaming"):
        path = LIBRARY / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _sortable(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_sortable)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.execute(sql).to_arrow_table()
    arrays = []
    for col, field in zip(table.columns, table.schema):
        if pa.types.is_timestamp(field.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        arrays.append(col)
    table = pa.Table.from_arrays(arrays, names=table.column_names)
    rows = [tuple(_norm(r[c]) for c in table.column_names) for r in table.to_pylist()]
    return table.column_names, sorted(rows, key=_sortable)


def assert_same(df: DataFrame, landing_dir: str, sql: str) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_rows(df)
    names, want = duck_rows(duck(landing_dir), sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n got  {g}\n want {w}"
    return len(got)
