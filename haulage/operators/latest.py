"""Latest record per key, in batch and as merges into a state table.

A merge writes only the newest record of each key in its batch, as a folder
``changes=<n>``.  Readers fold these together by the same ordering rule.
After ``FOLD_AFTER`` such folders a merge writes the whole state instead, as
``full=<n>``, and readers start from there.  Replaying batch ``n`` finds its
folder committed and leaves it; and because the fold keeps the greatest order
per key, an older record never replaces a newer one and merging a record twice
is a no-op.

Tables whose every version is whole are kept in folders ``v=<n>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.sources.topics import list_subfolders, path_exists, write_committed

#: Folders of changes that a reader folds at most, and one more.
FOLD_AFTER = 20


def latest(df: DataFrame, key: list[str], order: list[str], values: list[str], smallest: bool = False) -> DataFrame:
    """One row per key: the values of the row with the greatest (or smallest) order."""
    pick = F.min_by if smallest else F.max_by
    chosen = pick(F.struct(*values), F.struct(*order)).alias("_v")
    return df.groupBy(*key).agg(chosen).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions: folders ``v=<n>`` whose write finished (``_SUCCESS`` present)."""
    names = [name for name in list_subfolders(spark, table_dir) if name.startswith("v=")]
    return sorted(int(n[2:]) for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS"))


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/v={version}")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    vs = versions(spark, table_dir)
    return read_version(spark, table_dir, vs[-1]) if vs else None


def _current_folders(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """Committed folders by version, from the last whole state on."""
    named = [name.partition("=") for name in list_subfolders(spark, table_dir)]
    found = {int(n): kind for kind, _, n in named if kind in ("changes", "full") and (before is None or int(n) < before)}
    current: dict[int, str] = {}
    for n in sorted(found, reverse=True):
        folder = f"{table_dir}/{found[n]}={n}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            current[n] = folder
            if found[n] == "full":
                break
    return current


def read_latest(spark: SparkSession, table_dir: str, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The state table after all its merges."""
    rows = spark.read.parquet(*_current_folders(spark, table_dir).values())
    return latest(rows, key, order, [c for c in columns if c not in key]).select(*columns)


def merge_latest(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    columns: list[str],
    version: int | None = None,
) -> int:
    """Merge ``batch`` into the state table as version ``version``; return it."""
    if version is None:
        version = max(_current_folders(spark, table_dir), default=-1) + 1
    earlier = _current_folders(spark, table_dir, before=version)
    rows, kind = batch.select(*columns), "changes"
    if len(earlier) >= FOLD_AFTER:
        rows, kind = rows.unionByName(spark.read.parquet(*earlier.values()).select(*columns)), "full"
    merged = latest(rows, key, order, [c for c in columns if c not in key]).select(*columns)
    write_committed(merged, f"{table_dir}/{kind}={version}")
    return version
