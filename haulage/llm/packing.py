"""Packing documents into training sequences by minimum bin slack.

A document becomes token ids with an end mark.  Its full windows are sequences
of their own; only the rest, shorter than a window, has to be combined.  There
are fewer different lengths than tokens in a window, so the search runs on how
often each length occurs: a subset sum over bitsets finds the lengths that fill
a window closest, and the window found is repeated while its lengths last.  Its
work does not grow with the number of documents.  Lengths that leave too much
room are cut at powers of two, which fill windows without a gap.

Defined results for odd input: a missing or empty text is the end mark alone;
repeated rows are packed as often as they occur; no documents give no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.encoding import tokenizer_encoder
from haulage.llm.tables import documents, id_and_text, map_arrow, record_batch, saved

WINDOW = 2048
END_ID = 1
#: Most tokens that a combined window may lack.
MOST_SLACK = 8
#: Pieces of one length that are numbered together.
BUCKET_ROWS = 100_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("parts", pa.list_(pa.int64()))])
PLACED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def powers_of_two(length: int) -> list[int]:
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


def _pieces(definition: str, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(definition)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(batch["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    length, at, parts = len(piece) // 4, 0, []
                    for part in powers_of_two(length) if length < window else ():
                        parts.append(zlib.crc32(piece[4 * at : 4 * (at + part)]))
                        at += part
                    rows.append((doc_id, start, length, zlib.crc32(piece), n, parts))
            yield record_batch(PIECES, *([r[k] for r in rows] for k in range(6)))

    return cut


def best_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that a window with the longest one is filled closest."""
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        if left <= 0:
            continue
        steps.append((length, reached))
        take = 1
        while left:
            take = min(take, left)
            reached |= reached << (take * length) & mask
            left -= take
            take *= 2
        if reached >> room:
            break
    total, uses = reached.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            uses[length] = uses.get(length, 0) + 1
    return uses


def plan_windows(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, dict[int, int]]], dict[int, int]]:
    """(repeats, uses of each length) of every kind of window, and the pieces left to be cut."""
    left, kinds, cut = {k: n for k, n in counts.items() if n}, [], {}
    while left:
        uses = best_window(left, capacity)
        if capacity - sum(k * n for k, n in uses.items()) > MOST_SLACK:
            longest = max(left)
            cut[longest] = left.pop(longest)
            continue
        repeats = min(left[k] // n for k, n in uses.items())
        kinds.append((repeats, uses))
        for k, n in uses.items():
            left[k] -= repeats * n
            if not left[k]:
                del left[k]
    return kinds, cut


def numbered(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counting from 0 within each length, without bringing a common length together.

    Hash buckets count their own pieces; a small table says how many the buckets
    before hold.
    """
    buckets = max(1, pieces.count() // BUCKET_ROWS)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").count()
    before = sizes.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32"))
    return pieces.withColumn("within", within).join(before, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1).drop("bucket", "before", "within")


def _placing(kinds: list[tuple[int, dict[int, int]]]) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], int]:
    """A function that looks up the place of each ranked piece, and the number of sequences."""
    rows, used, sequence = [], {}, 0
    for repeats, uses in kinds:
        offset = 0
        for length, n in uses.items():
            first = used.get(length, 0)
            rows.append((length << 44 | first, n, sequence, offset))
            used[length] = first + repeats * n
            offset += length * n
        sequence += repeats
    rows += [(length << 44 | n, 0, 0, 0) for length, n in used.items()]  # from here on the pieces are cut
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = np.searchsorted(table[:, 0], length << 44 | rank, "right") - 1
            first, uses, sequence, offset = (table[row].T if len(table) else np.zeros((4, len(rank)), np.int64))
            here = (row >= 0) & (first >> 44 == length) & (uses > 0)
            nth = rank - (first & (1 << 44) - 1)
            uses = np.maximum(uses, 1)
            columns = [pa.array(np.where(here, v, 0), mask=~here) for v in (sequence + nth // uses, offset + nth % uses * length)]
            yield record_batch(PLACED, *(batch[c] for c in PIECES.names), *columns)

    return place, sequence


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    definition = Path(tokenizer_file).read_text()
    pieces = saved(map_arrow(id_and_text(docs), _pieces(definition, window), PIECES), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    full = counts.pop(window, 0)
    kinds, cut = plan_windows(counts, window)
    place, sequences = _placing([(full, {window: 1})] * bool(full) + kinds)
    placed = map_arrow(numbered(pieces), place, PLACED)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if not cut:
        return placed.select(columns)
    placed = saved(placed, "placed-pieces")
    # Larger powers of two come first, so none of them crosses the end of a window.
    first, at = {}, 0
    for size in (1 << b for b in reversed(range(window.bit_length()))):
        first[size] = at
        at += size * sum(n for length, n in cut.items() if length & size)
    parts = F.transform(
        F.filter(F.array(*(F.lit(size) for size in first)), lambda size: F.col("length").bitwiseAND(size.cast("long")) > 0),
        lambda size, i: F.struct(
            # What lies before a part are the larger powers of two in the length.
            (F.col("start") + F.col("length") - F.col("length").bitwiseAND(2 * size.cast("long") - 1)).alias("start"),
            size.cast("long").alias("length"), F.get("parts", i).alias("ids_crc32")))
    small = placed.where("sequence_id is null").select("doc_id", "doc_tokens", F.inline(parts))
    position = F.element_at(F.create_map(*(F.lit(v).cast("long") for item in first.items() for v in item)), F.col("length")) + F.col("rank") * F.col("length")
    small = numbered(small).withColumn("position", position).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.lit(sequences) + F.floor(F.col("position") / window)).cast("long").alias("sequence_id"), (F.col("position") % window).alias("offset"))
    return placed.where("sequence_id is not null").select(columns).unionByName(small)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
