"""Document quality by regularised quadratic discriminant analysis.

A document becomes a few transformed statistics of its bytes, words and lines.
Each class has a mean and a covariance shrunk towards its diagonal; the score
is the difference of the two log densities, computed from Mahalanobis
distances with Cholesky factors that are formed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.words import slices, unused
from landledger.workspace import checkpointed, ship_code

FEATURES = ["length", "upper", "digits", "marks", "symbols", "bars", "shouts", "word_length", "variety", "runs",
            "same_lines", "first_letters"]
KEEP_FROM = 0.3


def _byte_classes() -> np.ndarray:
    """Byte value by class: letters, capitals, digits, sentence marks, symbols, bars, exclamation marks."""
    table = np.zeros((256, 7))
    table[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)], 0] = 1
    table[65:91, 1] = 1
    table[48:58, 2] = 1
    table[[ord(c) for c in ".,;:'\"()-?"], 3] = 1
    table[[ord(c) for c in "#*$%&<>{}[]\\^~=+_@/"], 4] = 1
    table[ord("|"), 5] = 1
    table[ord("!"), 6] = 1
    return table


def statistics(text: str | None, classes: np.ndarray) -> list[float]:
    """The transformed statistics of one text; all of them defined for empty texts too."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    letters, upper, digits, marks, symbols, bars, shouts = (
        np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ classes).tolist()
    words = raw.split()
    n = len(words)
    size = max(1, len(raw))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    capital = sum(map(bytes.istitle, words)) / max(1, n)
    part = lambda count, total: float(np.log((count + 0.5) / (total + 50)))
    return [float(np.log1p(n)), part(upper, letters), part(digits, size), part(marks, size), part(symbols, size),
            part(bars, size), part(shouts, size), float(np.log1p((size - n) / max(1, n))),
            float(np.log((len(set(words)) + 1) / (n + 1) ** 0.85)), part(repeats, n),
            part(len(lines) - len(set(lines)), len(lines)), capital]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = _byte_classes()
    for part in slices(batches):
        values = np.array([statistics(t, classes) for t in part.column("text").to_pylist()])
        yield pa.record_batch([part.column("doc_id"), *[pa.array(values[:, i]) for i in range(len(FEATURES))]],
                              ["doc_id", *FEATURES])


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, <statistics>)`` of each row of ``docs``, over its whole text."""
    ship_code()
    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure, schema)


@dataclass
class Discriminant:
    """Per class: log prior, mean and the inverse of the Cholesky factor of the shrunk covariance."""

    priors: list[float]
    means: list[np.ndarray]
    inverses: list[np.ndarray]

    def log_density(self, values: np.ndarray, k: int) -> np.ndarray:
        scaled = (values - self.means[k]) @ self.inverses[k].T
        return self.priors[k] + np.log(np.diag(self.inverses[k])).sum() - 0.5 * (scaled ** 2).sum(axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """How likely class 1 is, from 0 to 1."""
        gap = np.clip(self.log_density(values, 1) - self.log_density(values, 0), -40, 40)
        return 1 / (1 + np.exp(-gap))


def fit(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 0.02) -> Discriminant | float:
    """Fit on ``labelled(quality, <statistics>)``: all rows, summed up on the cluster.

    Only counts, sums and sums of products of the two classes reach the
    driver. Without rows of both classes there is nothing to tell apart, and
    the share of class 1 (0.5 for no rows at all) stands in for every score.
    """
    d = len(FEATURES)
    sums = [F.sum(f) for f in FEATURES] + [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j]))
                                           for i in range(d) for j in range(i, d)]
    rows = {r[0]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count(F.lit(1)), *[s.alias(f"s{i}") for i, s in enumerate(sums)]).collect()}
    counts = [rows[k][1] if k in rows else 0 for k in (0, 1)]
    if min(counts) < 2:
        return (counts[1] + 1) / (sum(counts) + 2)
    model = Discriminant([], [], [])
    for k in (0, 1):
        mean = np.array(rows[k][2:2 + d]) / counts[k]
        products = np.zeros((d, d))
        products[np.triu_indices(d)] = rows[k][2 + d:]
        cov = (products + np.triu(products, 1).T) / counts[k] - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + floor * np.eye(d)
        model.priors.append(float(np.log(counts[k] / sum(counts))))
        model.means.append(mean)
        model.inverses.append(np.linalg.inv(np.linalg.cholesky(cov)))
    return model


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for documents kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text)``.

    Learns from the rows of ``labels(doc_id, quality)`` that are not held out;
    a null quality teaches nothing. Null and empty texts get the score of a
    text without words. Rows without ``doc_id`` are scored and not held out,
    repeated rows get equal scores, other columns are ignored.
    """
    values = checkpointed(measured(docs))
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), "quality").where("quality is not null").distinct()
    model = fit(values.join(known, F.col("doc_id") == F.col("_id")).where(~held_out(F.col("doc_id"))))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            score = np.full(len(x), model) if isinstance(model, float) else model.score(x)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return values.mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose quality is rejected, all columns kept.

    Null and empty texts are judged like texts without words. Repeated rows
    share one verdict, rows without ``doc_id`` stay, and an empty table gives an
    empty result.
    """
    key = unused(docs, "rejected_doc")
    rejected = score_quality(docs, labels).where("predicted = 0").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(rejected, docs["doc_id"] == F.col(key), "left_anti")
