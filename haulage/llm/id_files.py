"""Token ids of documents in files: compressed one by one with a shared zstandard dictionary.

The files are Parquet, a row for each pack of neighbouring documents: the
compressed ids end to end, the documents' ids, where each starts in the pack,
the width of an id and the hash of the dictionary.  One short document can thus
be read without its neighbours.  The dictionary is a table beside the packs.

Defined results for odd input: a missing or empty text is the end mark alone;
a missing ``doc_id`` comes first; documents with equal ids are ordered by a hash
of their text; no documents give empty files.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.config import run_folder
from haulage.llm.encoding import tokenizer_encoder
from haulage.llm.tables import documents, drawn_documents, id_and_text, map_arrow, record_batch, sized_join

END_ID = 2
#: The dictionary is trained on the ids of this many documents, those with the lowest text hashes,
#: and at most so many bytes of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
#: Compressed bytes after which a pack is closed.
PACK_BYTES = 4_000_000

IDS = pa.schema([("ids", pa.binary())])
PACKS = pa.schema([
    ("part", pa.int64()), ("pack", pa.int64()), ("n_ids", pa.int64()), ("dictionary_hash", pa.string()), ("id_bytes", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("data", pa.binary())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _encoded(definition: str, id_bytes: int, end_id: int) -> Callable[[list[str]], Iterator[bytes]]:
    encoder = tokenizer_encoder(definition)
    end = end_id.to_bytes(4, "little")

    def encode(texts: list[str]) -> Iterator[bytes]:
        for ids in encoder(texts):
            yield np.frombuffer(ids + end, "<u4").astype(f"<u{id_bytes}").tobytes()

    return encode


def train_dictionary(docs: DataFrame, definition: str, id_bytes: int, end_id: int) -> bytes:
    """A dictionary from a bounded sample; for very few documents, their plain content."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoded(definition, id_bytes, end_id)
        for batch in batches:
            parts = []
            for ids in encode(batch["text"].to_pylist()):
                start = zlib.crc32(ids) % max(1, len(ids) - SAMPLE_BYTES + 1) // id_bytes * id_bytes
                parts.append(ids[start : start + SAMPLE_BYTES])
            yield record_batch(IDS, parts)

    different = docs.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    chosen = drawn_documents(docs, [different], SAMPLE_DOCUMENTS, ["text"]).select("text")
    samples = [bytes(r["ids"]) for r in map_arrow(chosen, sample, IDS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents in ascending order of ``doc_id``."""
    from tokenizers import Tokenizer

    definition = Path(tokenizer_file).read_text()
    id_bytes = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 65_536 else 4
    docs = id_and_text(docs)
    dictionary = train_dictionary(docs, definition, id_bytes, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoded(definition, id_bytes, end_id)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, number, doc_ids, offsets, data, n_ids = TaskContext.get().partitionId(), 0, [], [], [], 0
        size = 0

        def closed() -> pa.RecordBatch:
            return record_batch(PACKS, [part], [number], [n_ids], [name], [id_bytes], [doc_ids], [offsets], [b"".join(data)])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                offsets.append(size)
                data.append(compressor.compress(ids))
                n_ids += len(ids) // id_bytes
                size += len(data[-1])
                if size >= PACK_BYTES:
                    yield closed()
                    number, doc_ids, offsets, data, n_ids, size = number + 1, [], [], [], 0, 0
        if doc_ids:
            yield closed()

    order = ["doc_id", "text_hash"]
    ranged = docs.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    map_arrow(ranged.drop("text_hash"), pack, PACKS).write.parquet(f"{path}/packs")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: the ids before it, their number and checksum."""
    dictionaries = {r["dictionary_hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    packs = spark.read.parquet(f"{path}/packs")
    # Starts are summed up over parts, of which there are as many as files, and then within each part.
    parts = packs.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    own = F.sum("n_ids").over(Window.partitionBy("part").orderBy("pack")) - F.col("n_ids")
    starts = packs.select("part", "pack", own.alias("own")).join(parts, "part").select("part", "pack", (F.col("part_start") + F.col("own")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in dictionaries.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch[c][row] for c in batch.schema.names}
                data, offsets = one["data"].as_buffer(), one["offsets"].as_py()
                zstd, start, kind = known[one["dictionary_hash"].as_py()], one["start"].as_py(), f"<u{one['id_bytes']}"
                rows = []
                for doc_id, a, b in zip(one["doc_ids"].as_py(), offsets, [*offsets[1:], len(data)]):
                    ids = np.frombuffer(zstd.decompress(data[a:b]), kind).astype("<u4")
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                yield record_batch(READ, *([r[k] for r in rows] for k in range(4)))

    return map_arrow(sized_join(packs, starts, ["part", "pack"]), unpack, READ)


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to files and list what the files hold."""
    path = run_folder(spark, "id-files")
    write_ids(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_ids(spark, path)
