"""Recurring lines against plain loops over all lines, on made-up texts."""

import random
import re

from landledger.llm import line_templates

DIGIT = re.compile("[0-9@]")


def parsed(line):
    plain = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if DIGIT.search(t) else t for t in plain]
    constant = sum(t != "<*>" for t in masked)
    return tuple(masked if constant >= 3 and constant * 2 > len(masked) else plain)


def expected(docs):
    """For each document the lines that stay."""
    placed = {(doc, i): parsed(line) for doc, text in docs for i, line in enumerate(text.split("\n")) if line.strip()}
    earliest = {}
    for at in sorted(placed):
        earliest.setdefault(placed[at], at)
    paths = {}
    for t in earliest:
        if len(t) >= 5:
            cuts = [i * len(t) // (len(t) // 5 + 1) for i in range(len(t) // 5 + 2)]
            for place, (a, b) in enumerate(zip(cuts, cuts[1:])):
                paths.setdefault((len(t), place, t[a:b]), []).append(t)
    pairs = {(t, min(met, key=earliest.get)) for met in paths.values() for t in met}
    pairs = {(t, first) for t, first in pairs if t != first}
    solid = lambda token: not DIGIT.search(token) and token != "<*>"
    matched = set()
    while True:
        wild = {}
        for t, first in matched:
            wild.setdefault(first, set()).update(i for i, (x, y) in enumerate(zip(t, first)) if x != y)
        now = set(matched)
        for t, first in pairs:
            changed = {i for i, (x, y) in enumerate(zip(t, first)) if x != y}
            constant = {i for i, (x, y) in enumerate(zip(t, first)) if x == y and solid(x)}
            known = wild.get(first, set())
            left = len(constant - known)
            if len(changed - known) * 5 <= len(changed) + len(constant) and left >= 3 and left * 2 > len(t):
                now.add((t, first))
        if now == matched:
            break
        matched = now
    root = {t: t for t in earliest}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for t, first in matched:
        root[find(t)] = find(first)
    first_doc = {}
    for (doc, _), t in placed.items():
        first_doc[find(t)] = min(doc, first_doc.get(find(t), doc))
    return {doc: "\n".join(line for i, line in enumerate(text.split("\n")) if (doc, i) not in placed or first_doc[find(placed[doc, i])] == doc)
            for doc, text in docs}


def deduplicated(spark, docs, **options):
    return {r.doc_id: r.text for r in line_templates.deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string"), **options).collect()}


def test_equals_plain_loops(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"] + ["12", "a@b", "7th"]
    base = [rng.choices(words, k=rng.randint(1, 24)) for _ in range(25)]
    docs = []
    for doc in range(40):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        docs.append((doc, "\n".join(lines + [""] * rng.randint(0, 2))))
    want = expected(docs)
    assert deduplicated(spark, docs) == want != dict(docs)
    # Too many templates to broadcast: the frequent ones are joined apart.
    monkeypatch.setattr(line_templates, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(line_templates, "FREQUENT_ROWS", 4)
    assert deduplicated(spark, docs) == want


def test_matches_are_followed_to_their_root(spark):
    """The third line is close to the second only, which is close to the first."""
    a = [f"t{chr(97 + i)}" for i in range(20)]
    b = a[:3] + ["x", "y"] + a[5:]
    c = b[:8] + ["p", "q", "r", "s"] + b[12:]
    docs = [(i, " ".join(t)) for i, t in enumerate((a, b, c), 1)]
    assert deduplicated(spark, docs) == {1: docs[0][1], 2: "", 3: ""}
    assert deduplicated(spark, docs[1:]) == {2: docs[1][1], 3: ""}


def test_copies_of_whole_documents_can_be_spared(spark):
    text = "\n".join(f"sentence {w} of the page stands here" for w in ("one", "two", "three", "four")) + "\nall of it is our own work"
    notice = "the notice that every single page carries"
    docs = [(1, f"something else entirely\n{notice}"), (2, f"{text}\n{notice}"), (3, f"{notice}\n{text}"), (4, f"{notice}\nmine alone")]
    spared = deduplicated(spark, docs, spare_copies=True)
    assert spared[3] == spared[2] != "" and notice not in spared[2] + spared[4]
    assert deduplicated(spark, docs)[3] == ""
