"""The n-gram Jaccard join against all pairs, on made-up texts: copies, crowds of altered copies and odd rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from landledger.llm import grouped_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=3):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return set(zip(*[w[i:] for i in range(size)])) if len(w) >= size else {tuple(w)} if w else set()


def expected(rows, percent):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(2000)]
    passage = rng.choices(words, k=60)
    out = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(20, 150)) + passage * rng.randint(0, 1)
        out.append(text)
        for _ in range(rng.choice([0, 2, 12])):  # a crowd around a text that may itself be absent
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(copy + rng.choices(words, k=rng.randint(0, 2)))
    chain = rng.choices(words, k=200)  # each is similar to the next one only
    out += [chain[4 * i:4 * i + 150] for i in range(10)]
    texts = [" ".join(t) for t in out] + [None, "", " \n", "one", "One", "two words", "x" * 40_000, " ".join(words) * 3]
    texts += [texts[0].upper()] * 4
    rng.shuffle(texts)
    return list(enumerate(texts, 7))


@pytest.mark.parametrize("percent", [90, 75])
def test_components_equal_all_pairs(spark, rows, percent, monkeypatch):
    monkeypatch.setattr(grouped_join, "SPREAD_ROWS", 5)
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows] + [(rows[3][1], None, "y", 2), (rows[4][1], rows[4][0], "x", 1)],
                                 "text string, doc_id long, component string, n int")
    found = [tuple(r) for r in grouped_join.similar_documents(docs, percent=percent).collect()]
    assert len(found) == len(rows) + 2
    assert {r for r in found if r[0] is not None} == expected(rows, percent)
    assert [r for r in found if r[0] is None] == [(None, len(shingles(rows[3][1])), None)]


def test_groups_of_equal_prefixes_hold_different_sets(spark):
    """Sets that differ in frequent shingles alone share size and prefix; their members are still verified one by one."""
    common = [f"c{i}" for i in range(400)]
    texts = [" ".join(common)] * 3
    for i in range(6):
        texts.append(" ".join([f"rare{j}" for j in range(60)] + common[i * 60:i * 60 + 30]))
    rows = list(enumerate(texts))
    found = grouped_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=60)
    assert {tuple(r) for r in found.collect()} == expected(rows, 60)


def test_only_close_pairs_of_long_texts_are_read_again(spark):
    rng = random.Random(8)
    draw = lambda n: " ".join(str(rng.randrange(10**9)) for _ in range(n))
    long, short = draw(4090), draw(300)
    texts = [long, long + " " + draw(100), draw(4090), draw(4200), draw(8100), short, short + " end"]  # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counts = grouped_join.shingle_counts(docs, 3)
    classes = grouped_join.described(docs, counts, 3, 90)
    pairs = spark.createDataFrame(list(combinations(range(5), 2)) + [(5, 6)], "low long, high long")
    assert {tuple(r) for r in grouped_join.close_pairs(pairs, classes, 90).collect()} == {(0, 1), (5, 6)}


def test_only_postings_with_a_group_of_similar_size_stay(spark):
    rng = random.Random(3)
    sizes = {0: [90, 100], 1: [50, 100], 2: [7], 3: [40, 40, 40], 4: [10, 100, 1000, 1100]}
    sizes |= {s: [rng.randint(1, 5000) for _ in range(rng.randint(1, 12))] for s in range(5, 200)}
    rows = [(100 * s + i, n, s, n) for s, found in sizes.items() for i, n in enumerate(found)]
    got = grouped_join.shared_postings(spark.createDataFrame(rows, "group_id long, n long, shingle long, left long"), 90).collect()
    stay = {r.group_id for r in got}
    near = {g for g, n, s, _ in rows if any(h != g and 100 * min(n, m) >= 90 * max(n, m) for h, m, t, _ in rows if t == s)}
    assert near <= stay and len(stay) < len(rows) * 0.8
    assert {g for g in stay if g < 500} == {0, 1, 300, 301, 302, 402, 403}
    assert {(r.shingle, r.groups) for r in got} <= {(s, len(found)) for s, found in sizes.items()}


def test_two_groups_that_have_met_are_not_joined_again(spark):
    shared = {"met": [1, 2], "crowd": [1, 3, 5], "several": [2, 4], "also met": [3, 5]}
    postings = spark.createDataFrame([(g, s, len(found)) for s, found in shared.items() for g in found],
                                     "group_id long, shingle string, groups long")
    members = spark.createDataFrame([(g, g) for g in range(1, 6)] + [(4, 40)], "group_id long, doc_id long")
    left = sorted((r.shingle, r.group_id) for r in grouped_join.unsettled(postings, members).collect())
    assert left == [("crowd", 1), ("crowd", 3), ("crowd", 5), ("several", 2), ("several", 4)]


def test_prefixes_hold_the_rarest_shingles_even_if_counts_are_close(spark):
    text = " ".join(f"w{i}" for i in range(202))
    found = grouped_join.shingles(text, grouped_join.WordHashes(), 3)
    counts = np.full(1 << grouped_join.COUNT_BITS, 1000)
    counts[grouped_join._buckets(found[50:71])] = 990
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    prefix = grouped_join.described(docs, counts, 3, 90).first().prefix
    assert sorted(prefix) == sorted(found[50:71].view(np.int64).tolist())


def test_empty_table(spark):
    assert grouped_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
