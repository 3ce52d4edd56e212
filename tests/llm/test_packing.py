"""Packed pieces cover every token once, in order and almost without padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from haulage.llm import packing
from tests.llm.texts import odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


@pytest.mark.parametrize("texts", [odd_texts(), [], [None], ["same text of five words"] * 7])
def test_pieces(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    rows = packing.pack(docs, FILE).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in enumerate(ids_of(texts)):
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


@pytest.mark.parametrize("lengths", [[1500] * 999, [3, 5, 7], range(1, 2048), [1025] * 50 + [1000] * 20])
def test_windows_use_each_piece_once(lengths):
    counts = defaultdict(int)
    for n in lengths:
        counts[n] += 1
    kinds, cut = packing.plan_windows(dict(counts), 2048)
    for repeats, uses in kinds:
        assert 2040 <= sum(k * n for k, n in uses.items()) <= 2048
        for k, n in uses.items():
            counts[k] -= repeats * n
    assert {k: n for k, n in counts.items() if n} == cut


def test_closest_window_against_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(9)]
        counts = {k: lengths.count(k) for k in set(lengths)}
        rest = sorted(lengths)[:-1]
        best = max(s for m in range(256) if (s := max(lengths) + sum(v for b, v in enumerate(rest) if m >> b & 1)) <= 40)
        uses = packing.best_window(counts, 40)
        assert sum(k * n for k, n in uses.items()) == best and all(n <= counts[k] for k, n in uses.items())
