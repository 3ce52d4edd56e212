"""The prefix trie against one that is built node by node."""

import hashlib
import random
import re

import numpy as np
import pytest

from haulage.llm import conversation_trie
from haulage.llm.conversation_trie import numbered, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(bool(m) and m[:-1] == node for m in members), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _nodes(spark, rows):
    got = prefix_trie(numbered(spark.createDataFrame(rows, TURNS).repartition(5)))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r) for r in got.collect()]


@pytest.mark.parametrize("full", [0, 0.7, 1])
def test_equals_a_trie_built_node_by_node(spark, monkeypatch, full):
    """Where other digests have filled cells of the sketch, it proves fewer tails; a full one proves none."""
    count = conversation_trie.sketch
    monkeypatch.setattr(conversation_trie, "sketch", lambda p: (b := count(p)) | np.packbits(np.random.default_rng(1).random((2, b.shape[1] * 8)) < full, axis=1))
    monkeypatch.setattr(conversation_trie, "PIECE", 8)
    rng = random.Random(4)
    # Invented turns, few enough that conversations share openings or are equal.
    said = [("user", "hello there"), ("user", ""), ("assistant", "a b\tc"), ("", "漢字 😀"), ("user", "x " * 500)]
    talks = {c - 20: [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 1, 2, 3, 7]))] for c in range(90)}
    talks |= {1000 + c: [(f"{c}", "own"), *[said[2]] * (c % 4)] for c in range(12)}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    got = _nodes(spark, rows)
    assert len(got) == len(set(got)) and set(got) == _plain(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 5, "b", None), (1, 5, "a", "x y"), (1, 5, "a", "x y"), (2, 0, "", "first"), (None, 0, "a", "b")]
    want = _plain({1: [("", "first"), ("a", "x y"), ("a", "x y"), ("b", "")], 2: [("", "first")]})
    assert set(_nodes(spark, rows)) == want
    assert set(_nodes(spark, rows[-2:])) == _plain({2: [("", "first")]})
    assert _nodes(spark, []) == []
