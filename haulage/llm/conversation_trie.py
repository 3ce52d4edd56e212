"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of turns with which at least one conversation starts.  Most
nodes belong to a single conversation, so grouping all of them would move nearly
every turn for nothing:

1. Each conversation turns into digests of its prefixes, without the text.
2. A count-min sketch counts the digests in two hashed arrays.  Only "one" and
   "more" matter, so it is kept as bits, and every task gets it whole.
3. An estimate of one proves that no other conversation has the prefix: sketches
   never count too low.  Such tails are nodes as they stand.
4. The other prefixes are grouped exactly.  Each node belongs to its smallest
   conversation.  A sum over a node's subtree is then a sum over its members, each
   adding what it owns from that depth on, so no subtree is ever gathered.

The sketch grows with the number of turns up to ``MOST_CELLS``; beyond, it proves
fewer tails and more prefixes are grouped, with the same result.

Defined results for odd input: a missing role or text is empty; turns without a
number come first, and turns with equal numbers are ordered by role and text;
repeated rows are turns of their own; rows without ``conv_id`` are left out; an
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.tables import map_arrow, record_batch, saved

DIGEST = 16
ROOT = bytes(DIGEST)
#: Cells of each of the sketch's two arrays, one bit each: at most 32 MB an array.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 28
#: Cells that are merged and sent as one piece.
SLICE = 1 << 16
#: Digests that a task counts at once.
COUNTED = 1 << 20
#: Bytes of joined ids that are hashed as one piece.
PIECE = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

PREFIXES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("prefix", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("after", pa.int8())])
CELLS = pa.schema([("array", pa.int8()), ("slice", pa.int32()), ("one", pa.binary()), ("more", pa.binary())])
BITS = pa.schema([("array", pa.int8()), ("slice", pa.int32()), ("bits", pa.binary())])
SCREENED = PREFIXES.remove(3).append(pa.field("alone", pa.bool_())).append(pa.field("parent_alone", pa.bool_()))
IDS = pa.schema([("prefix", pa.binary()), ("first", pa.int64()), ("ids", pa.binary())])
ENDS = pa.schema([("prefix", pa.binary()), ("ends_sha256", pa.string())])


def numbered(conversations: DataFrame) -> DataFrame:
    """Turns numbered from 1 (``at``), and for each conversation a row 0 without text."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select("conv_id", F.row_number().over(order).alias("at"), "role", "text")
    return rows.unionByName(turns.select("conv_id").distinct().select("conv_id", *(F.lit(v).alias(c) for c, v in (("at", 0), ("role", ""), ("text", "")))))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes, from turns in order; ``after`` says whether none, one or more turns follow."""
    held: list[tuple] = []
    conv, prefix, depth = None, ROOT, 0

    def rows(n: int) -> pa.RecordBatch:
        after = [(i + 1 < len(held) and held[i + 1][0] == held[i][0]) + (i + 2 < len(held) and held[i + 2][0] == held[i][0]) for i in range(n)]
        return record_batch(PREFIXES, *([r[k] for r in held[:n]] for k in range(5)), after)

    for batch in batches:
        for conv_id, at, turn, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "at", "turn", "words"))):
            if conv_id != conv:
                conv, prefix, depth = conv_id, ROOT, 0
            parent = prefix
            if at:
                prefix, depth = hashlib.blake2b(prefix + turn, digest_size=DIGEST).digest(), depth + 1
            held.append((conv_id, depth, prefix, parent, words))
        if len(held) > 2:
            yield rows(len(held) - 2)
            held = held[-2:]
    yield rows(len(held))


def _halves(column: pa.Array, cells: int) -> np.ndarray:
    """The cell of each digest in both arrays; digests are random already, so their halves serve as hashes."""
    at = column.offset
    data = np.frombuffer(column.buffers()[2] or b"", np.uint64)
    return (data.reshape(-1, 2)[at : at + len(column)] & np.uint64(cells - 1)).astype(np.int64)


def _counted(cells: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tally(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for array, column in enumerate(np.concatenate(parts).T):
            cell, n = np.unique(column, return_counts=True)
            bounds = np.searchsorted(cell, np.arange(cell[0] // SLICE, cell[-1] // SLICE + 2) * SLICE)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a < b:
                    low, many = (cell[a:b] % SLICE).astype(np.uint16), n[a:b] > 1
                    yield record_batch(CELLS, [array], [cell[a] // SLICE], [low[~many].tobytes()], [low[many].tobytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(_halves(batch["prefix"], cells))
                n += batch.num_rows
            if n >= COUNTED:
                yield from tally(parts)
                parts, n = [], 0
        if n:
            yield from tally(parts)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells that were counted more than once, by task or together."""
    counts: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for array, piece, one, more in zip(*(batch[c].to_pylist() for c in ("array", "slice", "one", "more"))):
            count = counts.setdefault((array, piece), np.zeros(SLICE, np.uint8))
            one = np.frombuffer(one, np.uint16)
            count[one] = np.minimum(count[one] + 1, 2)
            count[np.frombuffer(more, np.uint16)] = 2
    for (array, piece), count in counts.items():
        yield record_batch(BITS, [array], [piece], [np.packbits(count > 1).tobytes()])


def sketch(prefixes: DataFrame) -> np.ndarray:
    """Two arrays of bits: which cells hold more than one digest."""
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (2 * prefixes.count()).bit_length()))
    counted = map_arrow(prefixes.select("prefix"), _counted(cells), CELLS).repartition("array", "slice")
    bits = np.zeros((2, cells // SLICE, SLICE // 8), np.uint8)
    for row in map_arrow(counted, _merged, BITS).toLocalIterator():
        bits[row["array"], row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(2, -1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Prefixes with ``alone``: no other conversation has them."""
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch(prefixes))

    def alone(column: pa.Array) -> np.ndarray:
        cell = _halves(column, shared.value.shape[1] * 8)
        bits = np.stack([shared.value[k][cell[:, k] >> 3] >> (7 - (cell[:, k] & 7)) & 1 for k in (0, 1)])
        return bits.min(0) == 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch[c] for c in SCREENED.names[:-2]]
            yield record_batch(SCREENED, *kept, alone(batch["prefix"]), alone(batch["parent"]))

    return map_arrow(prefixes, run, SCREENED)


def _joined_ids(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of each node in ascending order, joined by commas in pieces of about ``most`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size = None, None, [], 0
        for batch in batches:
            for prefix, conv_id in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
                if prefix != node or size > most:
                    if ids:
                        yield record_batch(IDS, [node], [first], [",".join(ids).encode()])
                    node, first, ids, size = prefix, conv_id, [], 0
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
        if ids:
            yield record_batch(IDS, [node], [first], [",".join(ids).encode()])

    return run


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist()):
            if prefix == node:
                digest.update(b"," + ids)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = prefix, hashlib.sha256(ids)
        yield record_batch(ENDS, [d[0] for d in done], [d[1] for d in done])
    if node is not None:
        yield record_batch(ENDS, [node], [digest.hexdigest()])


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node.

    Ids are ordered over all tasks first, so only joined pieces of a node's ids meet in one.
    """
    order = ["prefix", "conv_id"]
    ends = members.where("after = 0").select(*order)
    pieces = map_arrow(ends.repartitionByRange(*order).sortWithinPartitions(*order), _joined_ids(PIECE), IDS)
    return map_arrow(pieces.repartition("prefix").sortWithinPartitions("prefix", "first"), _hashed_ids, ENDS)


def _members(possible: DataFrame) -> DataFrame:
    """Each conversation's possibly shared prefixes, with their owners and what the conversation adds to each."""
    nodes = possible.groupBy("prefix").agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n"), F.max("after").alias("deeper"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    whole, below = Window.partitionBy("conv_id"), path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    owns = F.col("owner") == F.col("conv_id")
    # A neighbour that is missing here is alone, so this conversation owns it.
    next_here, last_here = F.lead("depth").over(path) == F.col("depth") + 1, F.lag("depth").over(path) == F.col("depth") - 1
    next_owned = F.when(next_here, F.lead("owner").over(path) == F.col("conv_id")).otherwise(True)
    ends_in_leaf = F.max(F.when(F.col("after") == 0, owns & (F.col("deeper") == 0))).over(whole)
    return possible.join(nodes, "prefix").select(
        "conv_id", "depth", "prefix", "after", "owner",
        F.when(F.col("depth") > 0, F.when(last_here, F.lag("owner").over(path)).otherwise(F.col("conv_id"))).alias("parent_conv_id"),
        ((F.col("after") > 0) & next_owned).cast("long").alias("child"),
        ((F.col("after") > 0) & ~F.coalesce(next_here, F.lit(False))).alias("tail_follows"),
        F.coalesce(ends_in_leaf, F.lit(True)).cast("long").alias("leaf"),
        F.sum(F.when(owns, (F.col("n") - 1) * F.col("words")).otherwise(0)).over(below).alias("saved"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node; ``turns`` are numbered as ``numbered`` does.

    ``n_convs`` conversations start with the node's turns, the smallest of them is
    ``conv_id``; ``n_leaves`` and ``saved_tokens`` (words that need not be stored
    or read again) cover the node's subtree; ``ends_sha256`` is the hash of the
    ids of the conversations that have no further turn.
    """
    text = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    digests = turns.select(
        "conv_id", "at", F.substring(F.unhex(F.sha2(text, 256)), 1, DIGEST).alias("turn"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    prefixes = saved(map_arrow(digests.repartition("conv_id").sortWithinPartitions("conv_id", "at"), _prefixes, PREFIXES), "prefixes")
    screened = saved(_screened(prefixes), "screened-prefixes")
    members = saved(_members(screened.where("not alone")), "shared-prefixes")

    grouped = members.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    shared = grouped.join(_ends(members), "prefix", "left").drop("prefix").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    def single(rows: DataFrame, depth: F.Column, parent: F.Column, after: F.Column) -> DataFrame:
        own_id = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        return rows.select(
            "conv_id", depth.alias("depth"), parent.alias("parent_conv_id"), one.alias("n_convs"), (after > 0).cast("long").alias("n_children"),
            one.alias("n_leaves"), none.alias("saved_tokens"), F.when(after > 0, F.lit(NO_ENDS)).otherwise(own_id).alias("ends_sha256"))

    depth, after = F.col("depth"), F.col("after")
    tails = single(screened.where("alone and parent_alone"), depth, F.when(depth > 0, F.col("conv_id")), after)
    # The first node of a tail has a parent with another owner, which only the row above it knows.
    heads = single(members.where("tail_follows"), depth + 1, F.col("owner"), after - 1)
    return shared.unionByName(heads).unionByName(tails)
