"""Byte-level BPE, vectorised over all words that are new to a task.

Texts are cut into words, and each different stretch of text is encoded once per
worker.  Words are encoded together, by merges over their bytes: in each round,
every word joins the neighbours whose union ranks first, until no union has a rank.
A table gives the union's rank at the place of its left part plus the rank of its
right part.  Decoding takes each id's bytes and concatenates them.

Every token of the vocabulary must be reachable by merges in the order of their
ranks, as those of a trained one are.  A merge then never makes room for one of a
lower rank, and a word can join all places of its first union in one round.

Defined results for odd input: a missing or empty text has no ids; repeated rows
are encoded alike; a ``doc_id`` may be missing.  Very long words are cut into parts
that no token joins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.encoding import StretchEncoder
from haulage.llm.tables import documents, id_and_text, map_arrow, record_batch

#: How the vocabulary's tokenizer splits text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks lie below two to this power.
RANK_BITS = 20
#: Stands for the rank of a union that the vocabulary lacks.
NO_UNION = 1 << RANK_BITS
#: Longer words, in bytes, are cut where no token can lie across.
LONG_WORD = 48
#: An empty place of the table, above every entry.
EMPTY = 1 << 62

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def word_cutter(ranks: dict[bytes, int]) -> Callable[[bytes], list[bytes]]:
    """A function that cuts a long word wherever no token of the vocabulary lies across the cut.

    Merges join nothing there, so the parts are encoded as the whole word would be.
    """
    starts: set[bytes] = set()

    def cut(word: bytes) -> list[bytes]:
        if len(word) <= LONG_WORD:
            return [word]
        if not starts:
            starts.update(token[:end] for token in ranks for end in range(2, len(token) + 1))
        cuts, reach = [0], 1
        for at in range(len(word)):
            if at == reach:
                cuts.append(at)
            reach, end = max(reach, at + 1), at + 2
            while end <= len(word) and word[at:end] in starts:
                if end > reach and word[at:end] in ranks:
                    reach = end
                end += 1
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])]

    return cut


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def union_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """``places`` and ``table``: the union of ``a`` and ``b`` is listed at ``places[a] + b``.

    An entry is ``a`` and the union's rank, so an entry of another left part shows.
    """
    rows: dict[int, list[tuple[int, int]]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, []).append((right, rank))
    end = max(ranks.values()) + 1  # stands for the ends of a word, which join with nothing
    places = np.zeros(end + 1, np.int64)
    spread = 4 * sum(map(len, rows.values())) + 1
    table = np.full(spread + end + 1, EMPTY)
    tries = np.random.default_rng(1)
    # Long rows first, while there is most room; a row that finds none goes to the end.
    for left, row in sorted(rows.items(), key=lambda r: -len(r[1])):
        right, union = np.array(row, np.int64).T
        for _ in range(1000):
            some = tries.integers(0, spread, 64)
            free = some[(table[some[:, None] + right] == EMPTY).all(axis=1)]
            if len(free):
                places[left] = free[0]
                break
        else:
            places[left] = len(table)
            table = np.concatenate([table, np.full(end + 1, EMPTY)])
        table[places[left] + right] = (left << RANK_BITS) + union
    return places, table


def merged(words: list[bytes], single: np.ndarray, places: np.ndarray, table: np.ndarray) -> list[bytes]:
    """The ids of each word, as little-endian 32-bit integers; ``single`` has the ids of single bytes."""
    ids = single[np.frombuffer(b"".join(words), np.uint8)]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    kept = np.ones(len(ids), bool)
    # The pieces of words that still have unions: where each one starts, its id, and whether it ends a word.
    at, piece, last = np.arange(len(ids)), ids.copy(), np.zeros(len(ids), bool)
    last[ends - 1] = True
    while len(at):
        union = np.full(len(at), NO_UNION)
        union[:-1] = np.minimum(table[places[piece[:-1]] + piece[1:]] ^ (piece[:-1] << RANK_BITS), NO_UNION)
        union[last] = NO_UNION
        stops = np.flatnonzero(last) + 1
        sizes = np.diff(stops, prepend=0)
        first = np.minimum.reduceat(union, stops - sizes)
        left = np.flatnonzero((union == np.repeat(first, sizes)) & (union < NO_UNION))
        # Of unions that overlap, every other one is joined, from the left.
        new_run = np.diff(left, prepend=-2) != 1
        order = np.arange(len(left))
        left = left[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
        piece[left] = ids[at[left]] = union[left]
        last[left] = last[left + 1]
        kept[at[left + 1]] = False
        going = np.repeat(first < NO_UNION, sizes)
        going[left + 1] = False
        at, piece, last = at[going], piece[going], last[going]
    data = ids[kept].astype("<u4").tobytes()
    cuts = (np.cumsum(kept)[ends - 1] * 4).tolist()
    return [data[a:b] for a, b in zip([0, *cuts], cuts)]


@lru_cache(maxsize=1)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> tuple[StretchEncoder, pa.Array]:
    """The encoder and the bytes of each id; a Python worker keeps both from task to task."""
    import regex

    by_token = dict(ranks)
    pattern, cut = regex.compile(PATTERN), word_cutter(by_token)
    single = np.array([by_token[bytes([b])] for b in range(256)], np.int64)
    places, table = union_table(by_token)

    def encode(texts: list[str]) -> list[bytes]:
        split = [[p for w in pattern.findall(t) for p in cut(w.encode())] for t in texts]
        words = list({w for found in split for w in found})
        known = dict(zip(words, merged(words, single, places, table))) if words else {}
        return [b"".join(map(known.__getitem__, found)) for found in split]

    tokens = [b""] * (max(by_token.values()) + 1)
    for token, rank in ranks:
        tokens[rank] = token
    return StretchEncoder(encode), pa.array(tokens, pa.binary())


def decoded(ids: list[bytes], tokens: pa.Array) -> pa.Array:
    """The bytes that each row's little-endian 32-bit ids stand for."""
    found = tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
    _, offsets, data = found.buffers()
    starts = np.frombuffer(offsets, np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
    rows = starts[np.cumsum([0, *(len(i) // 4 for i in ids)])]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(rows), data])


def _encode(batches: Iterator[pa.RecordBatch], ranks: tuple[tuple[bytes, int], ...]) -> Iterator[pa.RecordBatch]:
    encoder, tokens = _encoder(ranks)
    for batch in batches:
        ids = list(encoder(batch["text"].to_pylist()))
        yield record_batch(ENCODED, batch["doc_id"], ids, decoded(ids, tokens))


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``ids`` (little-endian 32-bit integers) and ``decoded`` bytes of every document, as hexadecimal checksums."""
    rows = map_arrow(id_and_text(docs), partial(_encode, ranks=tuple(ranks.items())), ENCODED)
    return rows.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids and checksums of all documents, encoded and decoded."""
    return encoded(documents(spark, folder), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
