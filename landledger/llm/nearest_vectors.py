"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into a 64-bit code whose
Hamming distances follow the angles. Codes are cut into substrings, each with
an index of its own. Codes within radius ``r`` agree up to ``r / 8`` bits in at
least one of the eight substrings (pigeonhole), so probing those buckets finds
every code within the radius. What is found is ranked by the exact products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.workspace import checkpointed, ship_code

BITS = 64
SUBSTRINGS = 8
SAMPLE_VECTORS = 8_000
INDEX_BLOCK = 16_384
QUERY_BLOCK = 16_384
_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class Codes:
    """Mean, rotation and search radius learned from a sample."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def widened(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Unit vectors whose angles order as the inner products do.

        One more coordinate fills indexed vectors up to the longest length.
        """
        norms = np.linalg.norm(vectors, axis=1)
        if queries:
            return np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
        rest = np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        return np.column_stack([vectors / self.longest, rest])

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of ``SUBSTRINGS`` bytes."""
        return np.packbits((self.widened(vectors, queries) - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, neighbours: int, rounds: int = 30, coverage: float = 0.98) -> Codes:
    """Principal directions, rotated until the signs lose least, and a radius that covers ``coverage`` of the nearest.

    The radius is measured on the sample. Nearest vectors lie farther apart in
    a sample than in the whole table, so it errs on the wide side.
    """
    codes = Codes(longest, np.zeros(sample.shape[1] + 1), np.zeros((0, 0)), BITS)
    wide = codes.widened(sample, False)
    codes.mean = wide.mean(axis=0)
    rng = np.random.default_rng(11)
    _, axes = np.linalg.eigh(np.cov((wide - codes.mean).T))
    axes = axes[:, ::-1][:, :BITS]
    if axes.shape[1] < BITS:  # few dimensions: random directions give the remaining bits
        axes = np.column_stack([axes, rng.normal(size=(len(axes), BITS - axes.shape[1]))])
    flat = (wide - codes.mean) @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    codes.rotation = axes @ turn
    asked = sample[:500]
    products = asked @ sample.T
    products[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(neighbours, len(sample) - 1)
    if k > 0:
        top = np.argpartition(-products, k - 1, axis=1)[:, :k]
        apart = np.bitwise_count(codes.of(asked, True)[:, None] ^ codes.of(sample)[top]).sum(axis=2)
        codes.radius = int(np.ceil(np.quantile(apart, coverage)))
    return codes


class MultiIndex:
    """One block of indexed vectors with the buckets of each code substring as bit masks over the block's rows.

    ``near[j, v]`` marks all rows whose substring ``j`` lies near the value
    ``v``, so a query merges one mask for each substring.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        found = codes.of(vectors)
        probed = _DISTANCE <= codes.radius // SUBSTRINGS
        self.near = np.stack([np.packbits(probed.take(found[:, j], axis=1), axis=1) for j in range(SUBSTRINGS)])
        self.whole = found.view(np.uint64)[:, 0]

    def within(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius."""
        found = np.bitwise_or.reduce(self.near[np.arange(SUBSTRINGS), code], axis=0)
        at = np.flatnonzero(np.unpackbits(found, count=len(self.ids)))
        return at[np.flatnonzero(np.bitwise_count(self.whole[at] ^ code.view(np.uint64)) <= self.codes.radius)]

    def search(self, own: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest of the block by exact product, ties to smaller ids; all rows if the radius holds too few."""
        at = self.within(code)
        at = at[self.ids[at] != own]
        if len(at) < k:
            at = np.flatnonzero(self.ids != own)
        if len(at) > k:
            # A matrix product rounds differently from the sums below, by less than a quarter of ``slack``.
            rough = self.vectors.take(at, axis=0) @ query
            slack = 4 * len(query) * np.finfo(float).eps * self.codes.longest * np.linalg.norm(query)
            at = at[~(rough < np.partition(rough, -k)[-k] - slack)]
        # Summed row by row, so that equal vectors have equal products.
        scores = (self.vectors[at] * query).sum(axis=1)
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that can take part: not null or zero, all components finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias(
        "embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, k: int = 20, query_step: int = 20, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product with each query row.

    Queries are the rows whose ``vec_id`` is divisible by ``query_step``;
    candidates are all rows but the query's own. Null, zero and non-finite
    vectors take no part, nor do vectors of another size than most have (of two
    sizes as common, the larger). Rows that repeat a ``vec_id`` count once. The
    codes are learned on about ``sample`` vectors, every vector is indexed.
    Blocks of queries meet blocks of the index, and each pair of blocks returns
    ``k`` rows for a query at most.
    """
    ship_code()
    spark = vectors.sparkSession
    good = checkpointed(usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    lengths = good.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    schema = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, longest = common
    good = good.where(F.size("embedding") == size)
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    codes = learn_codes(np.array([r[0] for r in drawn]), longest, k)
    learned = spark.sparkContext.broadcast((codes.longest, codes.mean, codes.rotation, codes.radius))
    index_blocks, query_blocks = -(-n // INDEX_BLOCK), -(-n // (QUERY_BLOCK * query_step))
    block = lambda seed, blocks: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = good.withColumn("i", block(1, index_blocks)).withColumn("q", every(query_blocks))
    queries = good.where(F.col("vec_id") % query_step == 0).withColumn("q", block(2, query_blocks)).withColumn(
        "i", every(index_blocks))

    def search(key, asked: pd.DataFrame, indexed: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(indexed):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        codes = Codes(*learned.value)
        block = MultiIndex(indexed["vec_id"].to_numpy(), np.stack(indexed["embedding"].to_numpy()), codes)
        wanted, owners = np.stack(asked["embedding"].to_numpy()), asked["vec_id"].to_numpy()
        ids, scores = zip(*[block.search(*one, k) for one in zip(owners, wanted, codes.of(wanted, True))])
        return pd.DataFrame({"query_id": np.repeat(owners, [len(found) for found in ids]),
                             "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    found = queries.groupBy("i", "q").cogroup(index.groupBy("i", "q")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
