"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is a bag of hashed 1- to 3-grams of its lower-cased characters,
weighted by TF-IDF. The document frequencies come from all training
documents. The weights are learned by follow-the-regularised-leader with
elastic-net penalties on a bounded sample, and a temperature fitted on a part
of that sample calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.words import slices
from landledger.workspace import broadcast_if_small, checkpointed, ship_code

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngrams(text: str, block: int = 1 << 18) -> Iterator[np.ndarray]:
    """Bucket numbers of the 1-, 2- and 3-grams of a whole text, block by block."""
    text = text.lower()
    for start in range(0, len(text), block):
        # Two characters of overlap complete the n-grams that begin in the block.
        codes = np.frombuffer(text[start:start + block + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        own = min(block, len(text) - start)
        value = np.zeros(len(codes), np.uint32)
        for n in range(3):
            size = min(own, len(codes) - n)
            if size <= 0:
                break
            value = (value[:size] + codes[n:n + size] + np.uint32(n + 1)) * _MIX[n]
            yield (value >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights by bucket and language, inverse document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in ngrams(text):
            total += self.weights[buckets].sum(axis=0)
            count += len(buckets)
        return self.bias + total / max(1, count)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, scale: float = 20.0) -> LanguageModel:
    """Fit on ``(language, buckets, shares)`` rows; each fifth row only sets the temperature."""
    languages = sorted({lang for lang, _, _ in rows})
    place = {lang: i for i, lang in enumerate(languages)}
    k = len(languages)
    z, n = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))  # the last bucket is the bias

    def leader(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    taught = [r for i, r in enumerate(rows) if i % 5] or rows
    checked = [r for i, r in enumerate(rows) if i % 5 == 0]
    for _ in range(epochs if k > 1 else 0):
        for lang, buckets, shares in taught:
            at = np.append(buckets, BUCKETS)
            x = np.append(shares * idf[buckets] * scale, 1.0)
            w = leader(at)
            error = softmax(x @ w)
            error[place[lang]] -= 1
            g = x[:, None] * error[None, :]
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    w = leader(np.arange(BUCKETS + 1))
    model = LanguageModel(languages, w[:-1] * idf[:, None] * scale, w[-1])
    if k > 1 and checked:
        logits = np.array([model.bias + shares @ model.weights[buckets] for _, buckets, shares in checked])
        truth = np.array([place[lang] for lang, _, _ in checked])

        def loss(t: float) -> float:
            s = logits / t
            s = s - s.max(axis=1, keepdims=True)
            return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), truth]).mean())

        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return model


def held_out(doc_id: Column) -> Column:
    """True for documents kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, total = 0, np.zeros(BUCKETS, np.int64)
    for part in slices(batches):
        for text in part.column("text").to_pylist():
            seen = np.zeros(BUCKETS, bool)
            for buckets in ngrams(text):
                seen[buckets] = True
            total += seen
            docs += 1
    yield pa.record_batch([pa.array(np.arange(-1, BUCKETS, dtype=np.int32)), pa.array(np.append(docs, total))],
                          ["bucket", "docs"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = []
        for text in part.column("text").to_pylist():
            buckets, counts = np.unique(np.concatenate([*ngrams(text)]), return_counts=True)
            rows.append((buckets.astype("<u2").tobytes(), (counts / counts.sum()).astype("<f4").tobytes()))
        yield pa.record_batch([part.column("lang"), *[pa.array(c, pa.binary()) for c in zip(*rows)]],
                              ["lang", "buckets", "shares"])


def learn_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs(doc_id, text, lang)`` without the held-out rows.

    The document frequencies count every training document. The weights are
    fitted on about ``sample`` documents of each language, drawn by a hash of
    the id; what reaches the driver is bounded by that and by the number of
    languages.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "doc_id", "lang", "text")
    counted = dict(known.select("text").mapInArrow(_frequencies, "bucket int, docs long").groupBy("bucket").agg(
        F.sum("docs")).collect())
    frequency = np.array([counted.get(b, 0) for b in range(BUCKETS)])
    idf = np.log((1 + counted.get(-1, 0)) / (1 + frequency)) + 1
    sizes = broadcast_if_small(checkpointed(known.groupBy("lang").count()))
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.join(sizes, "lang").where(draw < F.lit(float(sample)) / F.col("count"))
    rows = drawn.select("lang", "text").mapInArrow(_features, "lang string, buckets binary, shares binary").collect()
    rows = sorted((r["lang"], r["buckets"], r["shares"]) for r in rows)
    order = np.random.default_rng(7).permutation(len(rows))
    return train([(rows[i][0], np.frombuffer(rows[i][1], "<u2").astype(np.int64), np.frombuffer(rows[i][2], "<f4"))
                  for i in order], idf)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for each row of ``docs(doc_id, text, lang)``.

    Whole texts are read. A null text, a text without letters, or a table
    without any known language gives ``und`` with score 0. Rows without
    ``doc_id`` are predicted and not held out, repeated rows get equal results,
    other columns are ignored.
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    learned = learn_languages(docs)
    shared = docs.sparkSession.sparkContext.broadcast(
        (learned.languages, learned.weights, learned.bias, learned.temperature))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for part in slices(batches):
            found = [model.predict(t) for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
