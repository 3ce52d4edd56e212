"""Ids and decoded bytes equal those of tiktoken."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from haulage.llm import byte_pairs
from tests.llm.texts import odd_texts


def test_round_trip(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = [*odd_texts(n=40), "a" * 300, *("".join(rng.choices("etaoinshr", k=rng.randrange(2, 30))) for _ in range(300))]
    texts += ["".join(rng.choices(letters, k=100_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoinshr", "在的是了我不人他有这", "éèàüöß")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x")], "doc_id long, text string, words string").repartition(2)
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.encoded(docs, ranks).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert got[i] == want, repr(text)
    assert byte_pairs.encoded(docs.limit(0), ranks).count() == 0
