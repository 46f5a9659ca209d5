"""The prefix trie against one built from the rebuilt texts, on made-up chat turns."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landledger.llm import conversation_trie

SCHEMA = "depth string, conv_id long, turn int, role string, text string, words int"


def expected(rows, block, heads):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for conv in own:
        h = zlib.crc32(str(conv).encode()) % heads
        rebuilt[conv] = tuple(own.get(conv - conv % block, [])[:h] + own[conv][h:])
    members = {}
    for conv, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    ends = lambda node, convs: ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], hashlib.sha256(ends(node, convs).encode()).hexdigest()) for node, convs in members.items()}


def trie(spark, rows, block=5, heads=4, **options):
    table = spark.createDataFrame([("x", *r, 0) for r in rows], SCHEMA)
    conv = F.col("conv_id")
    return [tuple(r) for r in conversation_trie.prefix_trie(
        table, conv - conv % block, F.crc32(conv.cast("string").cast("binary")) % heads, **options).collect()]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for conv in rng.sample(range(200), 90):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            out.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["hi", "hi there", "", None, "a  b\nc"])))
    out += rng.sample(out, 20)
    out += [(7, None, "user", "no turn number"), (None, 1, "user", "no conversation"), (11, 2, "user", "tie b"), (11, 2, "user", "tie a")]
    out += [(1000, i, "user", f"long {i % 3}") for i in range(300)] + [(1001, i, "user", f"long {i % 3}") for i in range(280)]
    rng.shuffle(out)
    return out


def test_equals_rebuilt_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", 8)
    monkeypatch.setattr(conversation_trie, "RUN_BLOCK", 16)
    short = [r for r in rows if r[0] is None or r[0] < 1000]
    found = trie(spark, short)
    assert len(found) == len(set(found)) and set(found) == expected(short, 5, 4)
    # Two conversations that go on over many partitions.
    found = trie(spark, [r for r in rows if r[0] and r[0] >= 1000])
    assert set(found) == expected([r for r in rows if r[0] and r[0] >= 1000], 5, 4)


def test_hashes_are_drawn_again_after_a_clash(spark, rows, monkeypatch):
    clashes = iter([True, True, False])
    monkeypatch.setattr(conversation_trie, "_clash", lambda turns: next(clashes))
    few = [r for r in rows if r[0] is not None and r[0] < 40]
    assert set(trie(spark, few)) == expected(few, 5, 4) and next(clashes, None) is None


def test_a_clash_is_noticed(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "b"), (2, 1, "user", "a")], "t1 long, t2 long, role string, text string")
    assert conversation_trie._clash(turns) and not conversation_trie._clash(turns.where("text = 'a'"))


def test_empty_table(spark):
    assert trie(spark, []) == []
