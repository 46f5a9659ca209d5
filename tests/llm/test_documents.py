"""Document operators against brute-force versions, on small made-up texts and odd rows."""

import math
import os
import random
import re
import sys
import time
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from landledger.llm import (components, languages, line_templates, near_duplicates, quality_classifier, quality_rules,
                            source_mixing)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _draw string, node string"


def table(spark, rows):
    """Documents with two more columns whose names could clash with the operators' own."""
    full = [(i, t, lang, src, None if t is None else len(t), "a", "b") for i, t, lang, src in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]


@pytest.fixture(scope="module")
def rows(words):
    rng = random.Random(4)
    out = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(5, 120))
        out.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 1, 3])):  # copies with a few other words
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append("\n".join([" ".join(copy[:7]).upper(), " ".join(copy[7:])]))
    out += [None, "", " \n\t ", "one", "One", "four words are few", "x" * 50_000, " ".join(rng.choices(words, k=30_000))]
    out += [out[0]] * 5
    table = [(i + 1, t, ["en", "de", None][i % 3], ["s2", "s1", None, "s10"][i % 4]) for i, t in enumerate(out)]
    return table + [(None, out[1], None, "s1"), table[3]]


def shingles(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return set(zip(*[w[i:] for i in range(5)])) if len(w) >= 5 else {tuple(w)} if w else set()


def test_near_duplicates_equal_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)
    assert len({find(i) for i in sets}) < len(sets) - 20
    kept = near_duplicates.without_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert {r.doc_id for r in kept.collect()} == {find(i) for i in sets} | {None}


def test_nearby_components_lose_no_link(spark, words):
    rng = random.Random(5)
    origin = rng.choices(words, k=120)
    texts = {}
    for i in range(1, 91):  # a crowd of copies, most of them too different from one another
        copy = list(origin)
        for j in rng.sample(range(120), rng.randint(1, 5)):
            copy[j] = rng.choice(words)
        texts[i] = " ".join(copy[:rng.randint(100, 120)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = {(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    root = {i: 1 if i <= 30 else 31 if i <= 40 else i for i in sets}  # as if few links had been found so far
    members = spark.createDataFrame([(i, root[i]) for i in range(1, 41)], "node long, component long")
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 90)], "low long, high long")
    found = near_duplicates.shingle_sets(docs, pairs)
    tried = near_duplicates.overlooked_pairs(pairs, members, found)
    got = {(r.low, r.high) for r in near_duplicates.confirmed_links(tried, found).collect()}
    want = {(a, b) for a, b in linked if root[a] != root[b]}
    assert got == want and 100 < len(want) < 3000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)] + [(70, 90), (80, 90)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "low long, high long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 60)}, 70: 70, 80: 70, 90: 70}


def test_rounds_leave_no_shuffle_files(spark):
    def held():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size())}

    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "low long, high long")
    before = held()
    found = components.connected_components(links)
    for _ in range(50):  # Spark deletes them in the background
        left = [name for name in held() - before if name.startswith("shuffle_")]
        if len(left) < 40:
            break
        time.sleep(0.2)
    assert len(left) < 40  # those of one round at most
    assert found.count() == 301


def test_recurring_templates_stay_where_they_first_occur(spark):
    docs = [(3, "Order 12 of 2024-05-01 shipped\nown line number three here", "en", "s"),
            (1, "first text stands alone\nOrder 7 of 2023-01-31 shipped", "en", "s"),
            (2, "Order 12 of 2024-05-01 shipped", "en", "s"), (4, None, "en", "s"), (5, "", "en", "s"),
            (6, "so it\nis\n\nso it", "en", "s"), (7, "so it\nOrder 1 of x shipped", "en", "s"),
            (None, "Order 7 of 2023-01-31 shipped", "en", "s")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.deduplicate_lines(table(spark, docs), counts=True).collect()}
    assert got == {1: (docs[1][1], 0), 2: ("", 1), 3: ("own line number three here", 1), 4: (None, 0), 5: ("", 0),
                   6: (docs[5][1], 0), 7: ("Order 1 of x shipped", 1), None: (docs[7][1], 0)}
    thrice = line_templates.deduplicate_lines(table(spark, docs), least_docs=4)
    assert {r.doc_id: r.text for r in thrice.collect()} == {i: t for i, t, *_ in docs}


def test_short_lines_recur_token_by_token(spark):
    texts = {1: "Share\n\nPage 3\n版权所有，未经许可不得转载。", 2: "版权所有，未经许可不得转载。\nown\n\nPage 4", 3: " Share \nPage 3\nshare"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.deduplicate_lines(docs).collect()}
    assert got == {1: texts[1], 2: "own\n\nPage 4", 3: "share"}


def test_rows_of_numbers_are_no_template(spark):
    texts = {1: "12 34 56\nnorth 1 2 3 4\nsales by town and year 1 2 3 4 5 6", 2: "7 8 9\nnorth 5 6 7 8\n12 34 56",
             3: "1 2 3\nsales by town and year 1 2 3 4 5 7"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.deduplicate_lines(docs).collect()}
    assert got == {**texts, 2: "7 8 9\nnorth 5 6 7 8"}


def test_fields_without_digits_vary_within_a_template(spark):
    line = "Dear {} we thank you for your visit to our house in {} and hope to see you again on {} soon"
    own = "Dear Ann we ask all of you who read our long letter from Rome to write back on any day you like"
    texts = {1: line.format("Ann", "Rome", "May 3"), 2: line.format("Bob", "Rome", "May 4"), 3: line.format("Ann", "Oslo", "June 12"),
             4: own, 5: "own text\n" + line.format("Cleo", "Bonn", "May 30"), 6: line.format("Ann", "Rome", "May 3") + " or later"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.deduplicate_lines(docs).collect()}
    assert got == {**texts, 2: "", 3: "", 5: "own text"}


def targets(sizes, weights, most=3):
    """Share by weight, stop sources at their limit, share the excess again."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        out = {s: most * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if out[s] > most * sizes[s] + 1e-9}
        if not over:
            return out
        full |= over


def test_mix_meets_targets(spark, rows):
    size = lambda t: len(WORD.findall(t or ""))
    sizes = Counter()
    for _, t, _, s in rows:
        sizes[s] += size(t)
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    docs = table(spark, rows)
    got = source_mixing.mix_sources(docs, shard_docs=7).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    assert len(got) == len(rows)
    taken = Counter()
    text = {i: t for i, t, *_ in rows}
    for r in got:
        source = "s1" if r.doc_id is None else r.source
        assert r.size == size(text[r.doc_id]) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[source] and math.isclose(r.target, want[source])
        taken[source] += r.taken
    for s, t in want.items():
        assert abs(taken[s] - t) <= 16 * 12
    again = source_mixing.mix_sources(docs.repartition(3), shard_docs=7).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in source_mixing.mix_sources(docs, shard_docs=7).collect())


def test_mix_takes_documents_without_id(spark):
    docs = [(None if i % 2 else i, f"text {i} " + "word " * 20, "en", "s") for i in range(40)]
    got = Counter(r.text for r in source_mixing.mixed_documents(table(spark, docs)).collect())
    assert got == {text: 1 for _, text, *_ in docs}


def test_seats_go_to_highest_quotients(spark):
    claims = {"a": 53, "b": 24, "c": 23, "d": 1, "e": 0}
    for seats in (1, 7, 10, 101):
        won = Counter()
        for _ in range(seats):
            won[max(claims, key=lambda k: (claims[k] / (2 * won[k] + 1), -ord(k)))] += 1
        df = spark.createDataFrame(list(claims.items()), "k string, claim long").withColumn("seats", F.lit(seats))
        got = {r.k: r.quota for r in source_mixing.apportion(df, [], "k", "claim", "seats").collect()}
        assert got == {k: won[k] for k in claims}


def test_quality_rules_statistics(spark, rows):
    odd = rows + [(900, "a b c a b c\n#x\n#x\n \n \n| $5 " + "w " * 60, "en", "s"), (901, "été #1 naïve", "en", "s")]
    got = quality_rules.check_quality(table(spark, odd)).collect()
    text = {i: t for i, t, *_ in odd}
    for r in got:
        t = text[r.doc_id] or ""
        w = WORD.findall(t)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if grams[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in t.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in got) > 20


def test_word_length_counts_characters(spark):
    # Made-up words of nine Tamil letters, three bytes each.
    text = " ".join("".join(chr(0x0B95 + [0, 4, 5, 10, 15][(i * j + j) % 5]) for j in range(1, 8)) + chr(0x0BAE + i % 12) +
                    chr(0x0BAE + i // 12) for i in range(80))
    long = " ".join(f"{'abcdefghijklmnopqrst'}{i:02}" for i in range(80))
    got = quality_rules.check_quality(spark.createDataFrame([(1, text), (2, long)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.word_chars / r.n_words, r.kept) for r in got} == {1: (9, True), 2: (22, False)}


def test_scripts_without_spaces_have_no_long_words(spark):
    # Made-up lines of Chinese characters, each one word by white space.
    text = "\n".join("".join(chr(0x4E00 + (i * 37 + j * j) % 3000) for j in range(30)) + "。" for i in range(60))
    latin = "\n".join(f"{'abcdefghijklmnopqrstuvwxyz'[i % 20:]}{'bcdfghjklmnpqrstvwxz' * 2}{i}" for i in range(60))
    got = quality_rules.check_quality(spark.createDataFrame([(1, text), (2, latin)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: False}


def test_cascade_order_never_changes_verdicts(spark, monkeypatch):
    plain = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame(enumerate([plain, plain.upper(), plain.replace(" ", " #$ "), "! ".join(plain.split()), None, ""]),
                                 "doc_id long, text string")
    assert sorted(quality_rules.cascade_order(docs)) == sorted(quality_rules.RULES)
    assert sorted(quality_rules.cascade_order(docs.limit(0))) == sorted(quality_rules.RULES)
    verdicts = []
    for order in (list(quality_rules.RULES), list(quality_rules.RULES)[::-1]):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda *_: order)
        verdicts.append({r.doc_id: r.kept for r in quality_rules.check_quality(docs).collect()})
    assert verdicts[0] == verdicts[1] == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}


@pytest.fixture(scope="module")
def sf(spark):
    base = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    return lambda name: spark.read.parquet(str(base / f"{name}.parquet"))


def test_quality_on_held_out_labels(sf):
    got = quality_classifier.score_quality(sf("documents"), sf("labels")).join(sf("labels"), "doc_id").where(
        "held_out and quality is not null").collect()
    assert len(got) > 300 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == r.quality for r in got) / len(got) > 0.97


def test_languages_on_held_out_documents(sf):
    got = languages.identify_languages(sf("documents")).join(sf("documents").select("doc_id", "lang"), "doc_id").where(
        "held_out and lang is not null").collect()
    assert len(got) > 1000
    assert sum(r.lang_pred == r.lang for r in got) / len(got) > 0.97


def test_classifiers_on_odd_rows(spark, rows):
    docs = table(spark, rows)
    labels = spark.createDataFrame([(1, 1, "x"), (2, 0, "x"), (3, None, "x"), (None, 1, "x")], "doc_id long, quality int, toxic string")
    assert quality_classifier.score_quality(docs, labels).count() == len(rows)
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    found = languages.identify_languages(docs).collect()
    text = {i: t for i, t, *_ in rows}
    assert len(found) == len(rows)
    assert all((r.lang_pred == "und") == (not re.search("[a-zA-Z]", text[r.doc_id] or "")) for r in found)


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for got in (near_duplicates.near_duplicates(none), line_templates.deduplicate_lines(none), source_mixing.mix_sources(none),
                source_mixing.mixed_documents(none), quality_classifier.score_quality(none, labels),
                quality_rules.check_quality(none), languages.identify_languages(none)):
        assert got.collect() == []
