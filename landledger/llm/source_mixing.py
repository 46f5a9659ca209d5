"""Mixing sources to target weights by Sainte-Laguë apportionment, in native expressions.

The words of a mix are handed out in equal blocks. Sources win blocks by
highest quotients (target over 1, 3, 5, ...), and so do the shards inside each
source, so every shard gets an integer quota. Inside a shard the documents
lie in a seeded order, and the quota is read off along it, starting over when
the shard is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.words import SPACES, unused
from landledger.workspace import checkpointed

BLOCK_WORDS = 16
SHARD_DOCS = 5_000
MOST_REPEATS = 3
BROADCAST_ROWS = 100_000


def count_words(text: Column) -> Column:
    """Words in a text; 0 for a null text."""
    return F.coalesce(F.size(F.filter(F.split(text, SPACES), lambda w: w != "")).cast("long"), F.lit(0)) * \
        text.isNotNull().cast("long")


def unnamed(docs: DataFrame) -> Column:
    """A hash of the text for rows without ``doc_id``, which tells them apart; null for all others."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"]))


def capped_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the share of all words each row of ``(source, source_size, weight)`` should get.

    Words go out by weight, a source stops at ``most_repeats`` times its size,
    and the excess is shared again by weight until none is above. The fixed
    point has one level per unit of weight for all sources below their limit;
    it is found in one pass over the sources, ordered by where each is full.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), F.col("place"))
    everything = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    leveled = sources.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("weight") > cap)
    final = F.min(F.when(~F.col("_full"), F.struct(cap / F.col("weight"), F.col("place"), F.col("_level")))).over(everything)
    return leveled.withColumn("_final", final["_level"]).withColumn(
        "target", F.least(cap, F.coalesce(F.col("_final") * F.col("weight"), cap))).drop("_level", "_full", "_final")


def apportion(claims: DataFrame, by: list[str], key: str, claim: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of the group's ``seats`` each claim wins by highest quotients.

    Seat number ``j`` of a claim has the quotient ``claim / (2j - 1)``. A claim's
    proportional share is off by half the number of claims times its share at
    most, so only the seats around it are compared; those below are won in any
    case. Ties go to the smaller ``key``. Groups without claims get nothing.
    """
    group = Window.partitionBy(*[F.col(c) for c in by]) if by else Window.partitionBy(F.lit(0))
    share = F.col(claim) / F.sum(claim).over(group)
    slack = F.ceil(share * F.count(F.lit(1)).over(group) / 2) + 2
    near = claims.where(F.col(claim) > 0).select(*by, key, claim, seats, share.alias("_share"), slack.alias("_slack"))
    sure = F.greatest(F.floor(F.col("_share") * F.col(seats)) - F.col("_slack"), F.lit(0)).cast("long")
    near = near.withColumn("_sure", sure).withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    tried = near.select(*by, key, claim, "_sure", "_open", F.explode(F.sequence(
        F.col("_sure") + 1, F.ceil(F.col("_share") * F.col(seats)) + F.col("_slack"))).alias("_seat"))
    ranked = tried.withColumn("_rank", F.row_number().over(
        group.orderBy((F.col(claim) / (2 * F.col("_seat") - 1)).desc(), F.col(key))))
    won = ranked.groupBy(*by, key).agg((F.first("_sure") + F.sum(
        (F.col("_rank") <= F.col("_open")).cast("long"))).alias("quota"))
    cond = F.lit(True)
    won = won.select(*[F.col(c).alias(f"_w_{c}") for c in [*by, key]], "quota")
    for c in [*by, key]:
        cond = cond & claims[c].eqNullSafe(F.col(f"_w_{c}"))
    return claims.join(won, cond, "left").select(*[claims[c] for c in claims.columns],
                                                 F.coalesce("quota", F.lit(0)).cast("long").alias("quota"))


def mix_sources(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs(doc_id, text, source)``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... ``taken``
    counts the words that the mix takes from a document, repeats included, and
    never exceeds ``most_repeats`` times its size. Null and blank texts have
    size 0 and give nothing. Rows that repeat a document count one by one. The
    same rows and ``seed`` give the same mix. An empty table gives an empty
    result.
    """
    return _taken_words(docs, seed, block_words, shard_docs, most_repeats).drop("_unnamed")


def _taken_words(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS,
                 most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The result of ``mix_sources`` with ``_unnamed``, the key of rows without ``doc_id``."""
    sized = checkpointed(docs.select("doc_id", unnamed(docs).alias("_unnamed"), "source", count_words(F.col("text")).alias("size")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weighted = per_source.withColumn("place", place).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    targets = capped_targets(weighted, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    targets = apportion(targets.withColumn("_blocks", blocks), [], "place", "target", "_blocks")
    targets = checkpointed(targets.select(
        F.col("source").alias("_source"), "place", "source_size", "target", F.col("quota").alias("_source_quota"),
        F.ceil(F.col("_docs") / shard_docs).alias("_shards")))
    small = targets.count() <= BROADCAST_ROWS
    placed = sized.join(F.broadcast(targets) if small else targets, sized["source"].eqNullSafe(F.col("_source")))
    draw = F.xxhash64(F.lit(seed), "doc_id", "_unnamed")
    placed = placed.withColumn("_draw", draw).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "_unnamed"), F.col("_shards")))
    shards = placed.groupBy("place", "_shard").agg(F.sum("size").alias("_shard_size"),
                                                   F.first("_source_quota").alias("_source_quota"))
    quotas = apportion(shards, ["place"], "_shard", "_shard_size", "_source_quota").select(
        F.col("place").alias("_p"), F.col("_shard").alias("_s"), "_shard_size",
        F.least(F.col("quota") * block_words, F.col("_shard_size") * most_repeats).alias("_words"))
    along = Window.partitionBy("place", "_shard").orderBy("_draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    laid = placed.withColumn("_before", F.coalesce(F.sum("size").over(along), F.lit(0)))
    mixed = laid.join(quotas, (F.col("place") == F.col("_p")) & (F.col("_shard") == F.col("_s")))
    rounds = F.when(F.col("_shard_size") > 0, F.floor(F.col("_words") / F.col("_shard_size"))).otherwise(0)
    rest = F.col("_words") - rounds * F.col("_shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return mixed.select("doc_id", "_unnamed", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as its taken words fill it, rounded.

    A document taken in part counts from half its words on. Documents that the
    mix does not take are left out, all columns stay. Rows without ``doc_id``
    are told apart by their texts.
    """
    doc, text, times, copy = (unused(docs, name) for name in ("taken_doc", "taken_text", "times", "copy"))
    taken = _taken_words(docs.select("doc_id", "text", "source"), seed).where("taken > 0").groupBy("doc_id", "_unnamed").agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(times)).where(F.col(times) > 0).select(
        F.col("doc_id").alias(doc), F.col("_unnamed").alias(text), times)
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(F.col(doc)) & unnamed(docs).eqNullSafe(F.col(text)))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[docs[c] for c in docs.columns])
