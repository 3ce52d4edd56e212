"""Ids read back from files equal those of the tokenizer."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from haulage.llm import id_files
from tests.llm.texts import odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("texts", [odd_texts(), [], [None]])
def test_round_trip(spark, scratch, texts):
    docs = spark.createDataFrame([(5 * i - 100, t, i) for i, t in enumerate(texts)], "doc_id long, text string, part long").repartition(3)
    id_files.write_ids(docs, FILE, f"{scratch}/ids")
    rows = sorted(id_files.read_ids(spark, f"{scratch}/ids").collect())
    tokenizer, start, want = Tokenizer.from_file(FILE), 0, []
    tokenizer.encode_special_tokens = True
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        want.append((5 * i - 100, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in rows] == want
