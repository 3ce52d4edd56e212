"""Exact duplicates by Patricia tries of whole texts.

Texts are equal when they agree after ASCII white space is removed.  Every task
first folds the copies it sees itself, so a text copied a million times is sent
on once per batch.  What is left is dealt out by length and content hash, and
each task inserts the full byte strings into a compressed radix trie whose
terminal nodes keep the best document of their text.

Defined results for odd input: a missing text is an empty one, and all empty
texts are equal; among rows that agree in length, ``doc_id`` and text, one
stays; a missing ``doc_id`` loses a tie.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tables import documents, id_and_text, map_arrow, record_batch, saved, sized_join

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text that one trie holds before it moves its largest subtree to disk.
TRIE_BYTES = 128_000_000

OWNER = pa.struct([("shorter", pa.int64()), ("anonymous", pa.bool_()), ("doc_id", pa.int64())])
DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_points", pa.int64()), ("text_sha256", pa.string())])
TEXTS = pa.schema([
    ("length", pa.int64()), ("content_hash", pa.int64()), ("text", pa.binary()), ("text_sha256", pa.string()), ("owner", OWNER), ("copies", pa.int64())])
OWNERS = pa.schema([("text_sha256", pa.string()), ("owner", OWNER), ("copies", pa.int64())])


class Trie:
    """Compressed radix trie from byte strings to merged values.

    A node is ``[label, children by first byte, value]``.  Once the labels pass
    ``most`` bytes, the largest subtree below the root moves to a temporary file
    of the task: later strings of that branch are appended there, and ``values``
    builds a trie of its own from the file, below the prefix its strings share.
    """

    def __init__(self, merge: Callable, most: int = TRIE_BYTES, prefix: bytes = b""):
        self.merge, self.most, self.prefix = merge, most, prefix
        self.root, self.size = [b"", {}, None], 0
        self.branches: dict[int, int] = {}
        self.files: dict[int, object] = {}

    def insert(self, key: bytes, value) -> None:
        at = len(self.prefix)
        first = key[at] if len(key) > at else None
        if first in self.files:
            pickle.dump((key, value), self.files[first])
            return
        added = self._insert(key, value)
        if added:
            self.size += added
            self.branches[first] = self.branches.get(first, 0) + added
            if self.size > self.most:
                self._spill(max(self.branches, key=self.branches.get))

    def _insert(self, key: bytes, value) -> int:
        """Bytes added to the labels."""
        node, at = self.root, len(self.prefix)
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                return len(key) - at
            label = child[0]
            if not key.startswith(label, at):
                low, high = 1, min(len(label), len(key) - at)
                while low < high:  # length of the common prefix, by halving
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if key.startswith(label[:middle], at) else (low, middle - 1)
                child[0] = label[low:]
                child = node[1][key[at]] = [label[:low], {label[low]: child}, None]
            node, at = child, at + len(child[0])
        node[2] = value if node[2] is None else self.merge(node[2], value)
        return 0

    def _spill(self, first: int) -> None:
        file = self.files[first] = tempfile.TemporaryFile()
        for item in self._walk(self.root[1].pop(first)):
            pickle.dump(item, file)
        self.size -= self.branches.pop(first)

    def _walk(self, top: list) -> Iterator[tuple[bytes, object]]:
        todo = [(top, self.prefix)]
        while todo:
            (label, children, value), before = todo.pop()
            if value is not None:
                yield before + label, value
            todo += [(child, before + label) for child in children.values()]

    def values(self) -> Iterator[object]:
        """The merged value of each different string; empties the trie."""
        for _, value in self._walk(self.root):
            yield value
        self.root = [b"", {}, None]
        for file in self.files.values():
            shared = None
            for key, _ in _pickled(file):
                shared = key if shared is None else os.path.commonprefix([shared, key])
            below = Trie(self.merge, self.most, shared)
            for key, value in _pickled(file):
                below.insert(key, value)
            file.close()
            yield from below.values()


def _pickled(file) -> Iterator[tuple[bytes, object]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (owner, copies, sha256) of one text: the better owner, all copies."""
    return min(a[0], b[0]), a[1] + b[1], a[2]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, bytes, bytes]]:
    """(doc_id, code points, text without white space, its SHA-256)."""
    points = pc.utf8_length(batch["text"]).to_pylist()
    for doc_id, n, text in zip(batch["doc_id"].to_pylist(), points, batch["text"].cast(pa.binary()).to_pylist()):
        text = text.translate(None, BLANKS)
        yield doc_id, n, text, hashlib.sha256(text).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, n, sha.hex()) for i, n, _, sha in _rows(batch)]
        yield record_batch(DIGESTS, *([r[k] for r in rows] for k in range(3)))


def _owner(best: tuple) -> dict:
    return {"shorter": best[0], "anonymous": best[1], "doc_id": None if best[1] else best[2]}


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch."""
    for batch in batches:
        found: dict[bytes, tuple] = {}
        texts: dict[bytes, bytes] = {}
        for doc_id, n, text, sha in _rows(batch):
            own = ((-n, doc_id is None, doc_id or 0), 1, sha)
            if sha in found:
                found[sha] = _better(found[sha], own)
            else:
                found[sha], texts[sha] = own, text
        yield record_batch(
            TEXTS, [len(t) for t in texts.values()], [int.from_bytes(sha[:7], "big") for sha in texts], list(texts.values()),
            [sha.hex() for sha in texts], [_owner(v[0]) for v in found.values()], [v[1] for v in found.values()])


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert every text of the task's partition; one row for each terminal node."""
    trie = Trie(_better)
    for batch in batches:
        for text, sha, owner, copies in zip(*(batch[c].to_pylist() for c in ("text", "text_sha256", "owner", "copies"))):
            trie.insert(text, ((owner["shorter"], owner["anonymous"], owner["doc_id"] or 0), copies, sha))
    values = trie.values()
    while some := list(itertools.islice(values, 10_000)):
        yield record_batch(OWNERS, [v[2] for v in some], [_owner(v[0]) for v in some], [v[1] for v in some])


def text_owners(docs: DataFrame) -> DataFrame:
    """For each different text: its SHA-256, the document that stays and the number of copies."""
    return map_arrow(map_arrow(id_and_text(docs), _folded, TEXTS).repartition("length", "content_hash"), _owners, OWNERS)


def with_owner(docs: DataFrame) -> DataFrame:
    """A row for each document: what it was judged by, the document that stays, and whether that is itself."""
    rows = map_arrow(id_and_text(docs), _digests, DIGESTS).groupBy("text_sha256", "doc_id", "n_points").count()
    joined = rows.join(text_owners(docs), "text_sha256")
    best = F.col("doc_id").eqNullSafe(F.col("owner.doc_id")) & (F.col("n_points") == -F.col("owner.shorter"))
    # Rows that agree in all three are listed again, and one of them stays.
    return joined.select(
        "doc_id", "n_points", "text_sha256", F.col("owner.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), best.alias("best"),
        F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth"),
    ).withColumn("kept", F.col("best") & (F.col("nth") == 1)).drop("best", "nth")


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns.

    Only the best row of each text passes the join; rows repeated whole are folded last.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.select("row", F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("text_sha256"), F.length(text).cast("long").alias("n_points"))
    owners = saved(text_owners(docs), "text-owners")
    joined = sized_join(rows, owners, ["text_sha256"])
    stays = F.col("row.doc_id").cast("long").eqNullSafe(F.col("owner.doc_id")) & (F.col("n_points") == -F.col("owner.shorter"))
    copied = joined.where(stays).withColumn("copied", F.col("copies") > 1)
    alone = copied.where(~F.col("copied")).select("row.*")
    return alone.unionByName(copied.where("copied").dropDuplicates(["text_sha256"]).select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return with_owner(documents(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
