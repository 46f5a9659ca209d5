"""Quality rules as a short-circuit cascade.

Each rule has a cost and a share of documents it rejects. Both are estimated
on a sample, and the rules run in the order of rejections per cost, so that
cheap and strict rules spare the others most of the work. A document is
rejected by any one rule, so the order changes the work and never the result.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.words import WordHashes, slices, windows
from landledger.workspace import ship_code

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
SAMPLE_DOCS = 2_000
# Characters, three bytes each, of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Chinese.
SPACELESS = re.compile(rb"\xe0[\xb8-\xbb].|\xe1[\x80-\x82\x9e\x9f].|\xe3[\x81-\xbf].|[\xe4-\xe9]..", re.DOTALL)


@dataclass
class Text:
    """One document as the rules see it; the words are cut once."""

    raw: bytes
    words: list[bytes]
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0


# Each rule says whether a document is bad. All look at shares, never at a prefix.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols": lambda t: 10 * t.n_symbols > 3 * len(t.words),
    "repeated lines": lambda t: t.n_dup_lines > 0.5 * (t.raw.count(b"\n") + 1),
    "shouting": lambda t: 2 * sum(map(bytes.isupper, t.words)) > len(t.words),
    "exclamations": lambda t: 3 * (t.raw.count(b"!") + t.raw.count(b"?")) > len(t.words),
    "word length": lambda t: t.word_chars < 2 * len(t.words) or not t.words or (
        t.word_chars > 20 * len(t.words) and 6 * len(SPACELESS.findall(t.raw)) < len(t.raw)),
    "few letters": lambda t: 2 * len(re.findall(rb"[A-Za-z\x80-\xff]", t.raw)) < len(t.raw),
    "stuttering": lambda t: 5 * sum(map(bytes.__eq__, t.words, t.words[1:])) > len(t.words),
    "ellipses": lambda t: 3 * sum(line.rstrip().endswith(b"...") for line in t.raw.split(b"\n")) > t.raw.count(b"\n") + 1,
}


def repeat_words(hashes: np.ndarray) -> int:
    """Words inside a three-word window that the text has twice or more, the first included."""
    grams = windows(hashes, 3)
    if len(grams) < 2:
        return 0
    _, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def duplicate_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def read(text: str | None, hashes: WordHashes) -> Text:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    chars = len(text or "") - sum(map((text or "").count, " \t\n\x0b\x0c\r"))
    return Text(raw, words, chars, len(raw.translate(None, _NOT_SYMBOLS)), duplicate_lines(raw), repeat_words(hashes.of(words)))


def base_failed(text: Text) -> bool:
    return len(text.words) < 50 or 100 * text.n_repeat_words > 50 * len(text.words)


def _measure_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seconds spent and documents rejected by each rule, over whole texts that pass the base."""
    hashes = WordHashes()
    seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
    for part in slices(batches):
        sample = [t for t in (read(x, hashes) for x in part.column("text").to_pylist()) if not base_failed(t)]
        for name, rule in RULES.items():
            start = time.perf_counter()
            rejected[name] += sum(map(rule, sample))
            seconds[name] += time.perf_counter() - start
    yield pa.record_batch([pa.array(list(RULES)), pa.array(list(seconds.values()), pa.float64()),
                           pa.array(list(rejected.values()), pa.int64())], ["rule", "seconds", "rejected"])


def cascade_order(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by rejections per second on about ``sample_docs`` random rows, best first.

    The rules are measured where the texts are; one row for each rule comes
    back. Costs are compared in steps of a factor of two, so small timing noise
    does not matter; ties go by name. Any order gives the same verdicts.
    """
    ship_code()
    share = min(1.0, sample_docs / max(1, docs.count()))
    measured = docs.select("text").sample(share, seed=3).mapInArrow(
        _measure_rules, "rule string, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    worth = {r["rule"]: (r["rejected"] + 0.5) / 2.0 ** round(np.log2(max(r["seconds"], 1e-6))) for r in measured}
    return sorted(RULES, key=lambda name: (-worth.get(name, 0), name))


def check_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` for each row.

    Whole texts are read. A document with fewer than 50 words, or with more
    than half of its words in repeated three-word windows, fails at once; the
    others are kept unless a rule of the cascade rejects them. Null and empty
    texts have no words and fail. About ``sample_docs`` rows, drawn from the
    whole table, set the order of the rules and nothing else. Other columns are
    ignored.
    """
    ship_code()
    docs = docs.select("doc_id", "text")
    order = cascade_order(docs, sample_docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rules = [RULES[name] for name in order]
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                t = read(text, hashes)
                failed = base_failed(t)
                rows.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed,
                             not failed and not any(rule(t) for rule in rules)))
            columns = list(zip(*rows))
            yield pa.record_batch([part.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:5]],
                                   *[pa.array(c, pa.bool_()) for c in columns[5:]]], names)

    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(judge, schema)
