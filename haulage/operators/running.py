"""Running aggregates per key, computed in blocks so that no task holds a whole key.

A window over one key sorts all of its rows in one task, which a hot city or
truck would make too large.  Here each key's rows are cut into blocks of their
order (an hour, a day):

1. the aggregate of every (key, block) forms a small table,
2. running over that table, it gives each block the value it starts with,
3. inside a block, a window finishes the value for each row.

Rows with a null in the key or block are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def time_block(ts: Column, width_ms: int) -> Column:
    """Number of the block of ``width_ms`` that ``ts`` lies in."""
    return F.floor(F.unix_millis(ts) / width_ms)


def _aggregates(kind: str, value: Column, order: list[str]):
    """(within a window, of a whole block, of block values, of two parts) for one kind of aggregate."""
    if kind == "last":
        present = F.when(value.isNotNull(), F.struct(*order))
        last = lambda c: F.last(c, ignorenulls=True)
        return last(value), F.max_by(value, present), last, lambda inside, before: F.coalesce(inside, before)
    if kind == "sum":
        return F.sum(value), F.sum(value), F.sum, lambda inside, before: F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
    if kind == "min":
        return F.min(value), F.min(value), F.min, F.least
    raise ValueError(f"unknown kind {kind}")


def running(rows: DataFrame, key: list[str], block: str, order: list[str], aggregates: dict[str, tuple[str, Column]]) -> DataFrame:
    """``rows`` with aggregates over the rows of their key up to and with their own.

    ``aggregates`` gives each new column its kind and value; kinds are ``sum``,
    ``min`` and ``last`` (the latest value that is not null).  ``block`` must
    grow with ``order``, and ``order`` must be unique within a key.
    """
    parts = {out: _aggregates(kind, value, order) for out, (kind, value) in aggregates.items()}
    upto = Window.partitionBy(*key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    wholes = rows.groupBy(*key, block).agg(*(whole.alias(f"_whole_{out}") for out, (_, whole, _, _) in parts.items()))
    starts = wholes.select(*key, block, *(over(F.col(f"_whole_{out}")).over(before).alias(f"_before_{out}") for out, (_, _, over, _) in parts.items()))
    inside = rows.select("*", *(within.over(upto).alias(f"_inside_{out}") for out, (within, _, _, _) in parts.items()))
    return inside.join(starts, [*key, block]).select(
        *rows.columns, *(joined(F.col(f"_inside_{out}"), F.col(f"_before_{out}")).alias(out) for out, (_, _, _, joined) in parts.items())
    )
