"""Vectors of one label that point almost the same way, found with cover trees.

On unit vectors, a cosine of 0.98 is a distance of 0.2.  A cover tree holds
points in nested levels whose radii halve; two nodes whose centres are further
apart than both covering radii and that distance hold no pair, so whole
subtrees are passed over.

1. Equal vectors become one, with a count.
2. Vectors go to the nearest of the centres drawn from all vectors of their
   label.  Each such cell, or an even part of a large one, is a block.
3. Pairs of blocks that the same bound does not rule out meet, and their trees
   are walked together, level by level.
4. A pair of blocks returns the number of links of each vector and, in place of
   all links, as few as keep linked vectors connected.

All pairs above the threshold are found.  Where vectors of a label point in all
directions, no bound rules out much above the level of single vectors, and the
blocks of a label are compared with each other.

Defined results for odd input: vectors that are missing, zero or hold missing or
non-finite entries, and rows without a label, link with nothing; so do vectors
of different lengths; vectors that share a ``vec_id`` share their links; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.config import landing_file
from haulage.llm.components import connected_components
from haulage.llm.tables import map_arrow, record_batch, saved

COSINE = 0.98
#: Vectors for each centre, most centres in all, and most vectors of a block.
CELL = 1024
MOST_CENTRES = 20_000
BLOCK = 2048
#: Radii of the levels between the root and single vectors.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Room for rounding in bounds; the last comparison is exact.
SLACK = 1e-6

UNIT = pa.schema([("vec_id", pa.int64()), ("kind", pa.string()), ("vector", pa.list_(pa.float64()))])
CELLS = pa.schema([("row", pa.int64()), ("kind", pa.string()), ("copies", pa.int64()), ("vector", pa.list_(pa.float64())), ("cell", pa.int32())])
BLOCKS = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("rows", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())])
LINKS = pa.schema([("row", pa.int64()), ("n_links", pa.int64()), ("linked", pa.int64())])


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, by ``kind``: their label and size; those that cannot be linked have none."""
    for batch in batches:
        size = batch["embedding"].value_lengths().fill_null(0).to_numpy()
        for n in np.unique(size):
            own = batch.take(pa.array(np.flatnonzero(size == n)))
            x = own["embedding"].fill_null([]).flatten().to_numpy(zero_copy_only=False).reshape(len(own), n) + 0.0
            # Scaled by the largest entry first, so that squares neither vanish nor overflow.
            most = np.abs(x).max(1, initial=0)
            usable = np.isfinite(most) & (most > 0) & own["label"].is_valid().to_numpy(zero_copy_only=False)
            x = x / np.where(usable, most, 1)[:, None]
            x = x / np.where(usable, np.linalg.norm(x, axis=1), 1)[:, None]
            kinds = [f"{label}/{n}" for label in own["label"].to_pylist()]
            yield record_batch(UNIT, own["vec_id"], kinds, [v if u else None for v, u in zip(x, usable)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


class CoverTree:
    """Levels of centres; every point lies within its node's radius at each level."""

    def __init__(self, points: np.ndarray):
        self.points = points
        far = _distances(points, points)
        node = np.zeros(len(points), np.int64)
        #: For each level: centres, covering radii, and the parent of each node.
        self.levels = [(np.zeros(1, np.int64), far[:1].max(1), np.zeros(1, np.int64))]
        for radius in RADII:
            centres: list[int] = []
            new = np.full(len(points), -1)
            # The centre of a node stays one; points beyond its radius found nodes of their own.
            for p in (*self.levels[-1][0], *range(len(points))):
                if new[p] < 0:
                    new[(far[p] <= radius) & (new < 0) & (node == node[p])] = len(centres)
                    new[p] = len(centres)
                    centres.append(p)
            covering = np.zeros(len(centres))
            np.maximum.at(covering, new, far[np.array(centres)[new], np.arange(len(points))])
            self.levels.append((np.array(centres), covering, node[centres]))
            node = new
        self.levels.append((np.arange(len(points)), np.zeros(len(points)), node))


def linked_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of two trees with at least this cosine."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    left, right = np.zeros(1, np.int64), np.zeros(1, np.int64)  # node pairs that may hold a link
    for depth, ((ca, ra, pa_), (cb, rb, pb)) in enumerate(zip(a.levels, b.levels)):
        if depth:
            # Only children of nodes that are left are looked at.
            rows, columns = np.flatnonzero(np.isin(pa_, left)), np.flatnonzero(np.isin(pb, right))
            open_ = np.zeros((len(a.levels[depth - 1][0]), len(b.levels[depth - 1][0])), bool)
            open_[left, right] = True
            open_ = open_[np.ix_(pa_[rows], pb[columns])]
        else:
            rows, columns, open_ = left, right, np.ones((1, 1), bool)
        cosines = a.points[ca[rows]] @ b.points[cb[columns]].T
        if depth == len(a.levels) - 1:
            near = cosines >= cosine
        else:
            near = np.sqrt(np.maximum(0, 2 - 2 * cosines)) <= ra[rows][:, None] + rb[columns] + reach
        i, j = np.nonzero(open_ & near)
        left, right = rows[i], columns[j]
        if not len(left):
            break
    else:
        return left, right
    return left[:0], right[:0]


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the first one that it is connected to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within and between blocks; each row has the data of two."""
    known: dict[tuple, tuple] = {}

    def block(row: dict, side: str) -> tuple:
        key = row["kind"], row[side]["block"]
        if key not in known:
            if len(known) > 1:
                known.pop(next(iter(known)))
            own = row[side]
            rows = np.frombuffer(own["rows"], np.int64)
            known[key] = rows, np.frombuffer(own["copies"], np.int64), CoverTree(np.frombuffer(own["vectors"]).reshape(len(rows), -1))
        return known[key]

    for batch in batches:
        for row in batch.to_pylist():
            rows_a, copies_a, a = block(row, "a")
            rows_b, copies_b, b = block(row, "b")
            same = row["a"]["block"] == row["b"]["block"]
            if a.points.shape[1] != b.points.shape[1]:
                continue
            left, right = linked_pairs(a, b, COSINE)
            if same:
                left, right = left[left != right], right[left != right]
                rows, n = rows_a, np.bincount(left, copies_b[right], len(rows_a))
            else:
                rows = np.concatenate([rows_a, rows_b])
                n = np.concatenate([np.bincount(left, copies_b[right], len(rows_a)), np.bincount(right, copies_a[left], len(rows_b))])
                right = right + len(rows_a)
            some = np.flatnonzero(n)
            if len(some):
                yield record_batch(LINKS, rows[some], n[some].astype(np.int64), rows[_smallest_linked(len(rows), left, right)[some]])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block, from rows ordered by block."""
    held: list[pa.RecordBatch] = []

    def packed() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        kinds, blocks = table["kind"].to_pylist(), table["block"].to_numpy()
        cuts = [0, *(k for k in range(1, len(kinds)) if (kinds[k], blocks[k]) != (kinds[k - 1], blocks[k - 1])), len(kinds)]
        held.clear()
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end == len(kinds) and not done:
                held.extend(table.slice(start).to_batches())
                return
            part = table.slice(start, end - start)
            points = part["vector"].combine_chunks().flatten().to_numpy().reshape(end - start, -1)
            radius = float(_distances(points[:1], points).max())
            yield record_batch(BLOCKS, [kinds[start]], [blocks[start]], [points[0]], [radius], *([part[c].to_numpy().tobytes()] for c in ("row", "copies")), [points.tobytes()])

    done = False
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            yield from packed()
    done = True
    if held:
        yield from packed()


def _in_blocks(classes: DataFrame) -> DataFrame:
    """Blocks of unit vectors (``row``, ``kind``, ``copies``, ``vector``)."""
    total = classes.count()
    every = max(CELL, -(-total // MOST_CENTRES))
    drawn = classes.where(F.pmod(F.xxhash64("row"), F.lit(every)) == 0).select("kind", "vector").limit(2 * MOST_CENTRES).toArrow().to_pylist()
    centres: dict[str, list] = {}
    for row in sorted(drawn, key=lambda r: r["vector"]):
        centres.setdefault(row["kind"], []).append(row["vector"])
    given = classes.sparkSession.sparkContext.broadcast({kind: np.array(v) for kind, v in centres.items()})

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.zeros(batch.num_rows, np.int32)
            kinds = np.array(batch["kind"].to_pylist(), object)
            for kind in set(kinds) & set(given.value):
                own = np.flatnonzero(kinds == kind)
                points = batch["vector"].take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                cell[own] = (points @ given.value[kind].T).argmax(1)
            yield record_batch(CELLS, *(batch[c] for c in CELLS.names[:-1]), cell)

    rows = saved(map_arrow(classes.select(*CELLS.names[:-1]), assigned, CELLS), "vector-cells")
    parts = rows.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.col("parts"))
    rows = rows.join(parts, ["kind", "cell"]).withColumn("block", F.col("cell") * F.lit(1 << 24).cast("long") + part)
    rows = rows.repartition("kind", "block").sortWithinPartitions("kind", "block").select("kind", "block", "row", "copies", "vector")
    return saved(map_arrow(rows, _blocks, BLOCKS), "vector-blocks")


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Pairs of blocks of a kind, each with itself too, unless their distance rules out a link."""
    summary = blocks.select("kind", "block", "centre", "radius")
    a, b = (summary.select("kind", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "centre", "radius"))) for side in "ab")
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    distance = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosine))
    reach = F.col("radius_a") + F.col("radius_b") + float(np.sqrt(2 - 2 * COSINE)) + SLACK
    pairs = a.join(b, "kind").where("block_a <= block_b").where((F.col("block_a") == F.col("block_b")) | (distance <= reach))
    return pairs.select("kind", "block_a", "block_b")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    One row for each: ``n_links`` others of its label are linked directly,
    ``component_id`` is the smallest ``vec_id`` within reach, and ``kept`` says
    that this is its own.
    """
    given = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    rows = saved(map_arrow(given, _unit, UNIT).withColumn("hash", F.xxhash64("kind", "vector")), "unit-vectors")
    classes = rows.where("vector is not null").groupBy("kind", "hash", "vector").agg(F.min("vec_id").alias("row"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes, "distinct-vectors")
    blocks = _in_blocks(classes)
    sides = [blocks.select("kind", F.col("block").alias(f"block_{s}"), F.struct("block", "rows", "copies", "vectors").alias(s)) for s in "ab"]
    met = saved(_block_pairs(blocks), "block-pairs").join(sides[0], ["kind", "block_a"]).join(sides[1], ["kind", "block_b"]).select("kind", "a", "b")
    links = saved(map_arrow(met, _linked, LINKS), "vector-links")
    counts = links.groupBy("row").agg(F.sum("n_links").alias("links"))
    components = connected_components(links.where("row <> linked").select(F.col("row").alias("a"), F.col("linked").alias("b")))
    found = classes.join(counts, "row", "left").join(components.withColumnRenamed("node", "row"), "row", "left").select(
        "kind", "hash", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component_id"))
    joined = rows.join(found, ["kind", "hash", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(landing_file(folder, "embeddings")))
