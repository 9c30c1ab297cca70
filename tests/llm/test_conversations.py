"""The trie of conversation prefixes against a plain one."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marquee.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plainly(turns, ids):
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [k for k in members if k[: len(node)] == node]
        kids = [k for k in below if len(k) == len(node) + 1]
        leaves = [k for k in below if not any(len(o) == len(k) + 1 and o[: len(k)] == k for o in below)]
        saved = sum((len(members[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(kids), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


# Made-up chat turns, among them empty and missing ones.
TURNS = [("user", "hi there"), ("user", "hi\tthere you"), ("assistant", "a b\n c"), (None, None), ("", ""), ("system", "be kind"), ("us", "erhi there")]


@pytest.mark.parametrize("top", [1, 4, 1000])
def test_trie_matches_a_plain_one(spark, top):
    draw = random.Random(5)
    turns = []
    for conv_id in [*range(60), 200, 1000]:
        for turn in range(draw.randrange(5)):
            turns.append((conv_id, turn or None, *draw.choice(TURNS[: 7 if turn else 2])))
    turns += [(70 + k, t, "user", f"again {t}") for k in range(9) for t in range(40)]
    ids = [*range(60), 300]
    table = spark.createDataFrame([(*t, "x") for t in [*turns, (None, 1, "user", "lost")]], SCHEMA).repartition(5)
    found = prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"), top)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plainly(turns, ids)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_checked():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(digests)
    assert sorted(table.find(digests).tolist()) == list(range(5000))
    assert (table.find(digests + np.uint64(1)) == -1).all()
