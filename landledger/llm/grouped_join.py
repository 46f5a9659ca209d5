"""N-gram Jaccard join: documents whose shingle sets have nearly everything in common.

Sets as similar as asked for share one of their rarest shingles, their prefix.
Documents with equal sets form a class, and classes of one size with identical
prefixes form a group, so whole groups are joined on their prefixes and paired
or ruled out at once. Pairs that remain are expanded to members and verified
on the full sets.

Only the components that links form are asked for. Each group is therefore
compared with its neighbours first, which joins a crowd of similar documents in
one linear pass. Groups of different components are then joined exactly; the
pairs inside a component, which would grow with the square of its size, are not
needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.components import connected_components
from landledger.llm.words import WordHashes, slices, windows
from landledger.workspace import broadcast_if_small, checkpointed, ship_code

SHINGLE_WORDS = 3
PERCENT = 90
COUNT_BITS = 18
SKETCH_WORDS = 8
SPREAD_ROWS = 4_096
KEPT_SHINGLES = 2_000_000


def shingles(text: str | None, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased; fewer words form one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return np.unique(windows(hashes.of(words), size))


def _buckets(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have the shingles of each of ``2**COUNT_BITS`` hash buckets, over all documents.

    A table of fixed size. It only orders the shingles from rare to frequent;
    any order gives right results.
    """
    ship_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(1 << COUNT_BITS, np.int64)
        for part in slices(batches):
            found = [shingles(text, hashes, size) for text in part.column("text").to_pylist()]
            total += np.bincount(_buckets(np.concatenate(found)), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def sketch(found: np.ndarray) -> np.ndarray:
    """The parity of the shingles in each of at least as many buckets as there are shingles.

    Two sketches of one length never differ in more bits than their sets in
    shingles. The length is ``SKETCH_WORDS``, doubled as often as needed;
    ``folded`` halves it again.
    """
    words = SKETCH_WORDS
    while 64 * words < len(found):
        words *= 2
    parity = np.bincount((found % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def folded(bits: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """The sketch of the same set with ``words`` words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def described(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: size, prints of its set and of its prefix, the prefix from rare to frequent and the sketches."""
    # The count comes first, as its place among all counts, the hash second.
    level = np.unique(counts, return_inverse=True)[1].astype(np.uint64) << np.uint64(64 - COUNT_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, level = WordHashes(), shared.value
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                found = shingles(text, hashes, size)
                n = len(found)
                if not n:
                    rows.append((0, None, None, None, None, None))
                    continue
                # A set that has `percent` in common with this one has at least this many of its shingles.
                least = -(-n * percent // 100)
                order = np.argsort(level[_buckets(found)] | found >> np.uint64(COUNT_BITS), kind="stable")
                prefix = found[order[:n - least + 1]].view(np.int64)
                bits = sketch(found)
                rows.append((n, xxhash.xxh3_128_digest(found.tobytes()), xxhash.xxh3_128_digest(prefix.tobytes(), seed=n),
                             prefix, folded(bits), bits))
            types = [pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 3]
            yield pa.record_batch([part.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]],
                                  ["doc_id", "n", "set_print", "prefix_print", "prefix", "sketch", "full_sketch"])

    return docs.mapInArrow(run, "doc_id long, n long, set_print binary, prefix_print binary, prefix array<long>, "
                                "sketch array<long>, full_sketch array<long>")


def _common_enough(most_common: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with ``sizes`` shingles in total can be similar with so many in common."""
    return most_common * (100 + percent) >= sizes * percent


def _close_enough(a: Column, b: Column, sizes: Column, percent: int) -> tuple[Column, Column]:
    """In how many bits two sketches differ, and whether so many differing shingles allow the similarity."""
    apart = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return apart, apart * (100 + percent) <= sizes * (100 - percent)


def plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(doc_id, other)`` of classes whose sizes and sketches allow the similarity, and how far ``apart`` they are."""
    side = lambda name, n, bits: classes.select(F.col("doc_id").alias(name), F.col("n").alias(n), F.col("sketch").alias(bits))
    both = pairs.join(side("doc_id", "_n", "_a"), "doc_id").join(side("other", "_m", "_b"), "other")
    sizes = F.col("_n") + F.col("_m")
    apart, close = _close_enough(F.col("_a"), F.col("_b"), sizes, percent)
    return both.where(_common_enough(F.least("_n", "_m"), sizes, percent) & close).select(*pairs.columns, apart.alias("apart"))


def _named(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in ``pairs``, not shuffled while those ids are few."""
    ids = checkpointed(pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct())
    return rows.join(broadcast_if_small(ids), "doc_id", "left_semi")


def close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The plausible ``(low, high)`` pairs whose full sketches allow the similarity too.

    Those are as fine for long texts as for short ones, and a small part of the
    texts' size. Pairs in which one is more than twice as long as the other,
    which only a low ``percent`` leaves, stay.
    """
    bits = _named(classes.select("doc_id", "n", "full_sketch"), pairs)
    side = lambda name, n, bit: bits.select(F.col("doc_id").alias(name), F.col("n").alias(n), F.col("full_sketch").alias(bit))
    differing = lambda x, y: x.bitwiseXOR(y)
    fold = lambda a, b: F.when(F.size(a) > F.size(b), F.zip_with(
        F.slice(a, 1, F.size(b)), F.slice(a, F.size(b) + 1, F.size(b)), differing)).otherwise(F.col(a))
    apart = F.aggregate(F.zip_with(fold("_a", "_b"), fold("_b", "_a"), differing), F.lit(0), lambda n, x: n + F.bit_count(x))
    unlike = F.greatest(F.size("_a"), F.size("_b")) > 2 * F.least(F.size("_a"), F.size("_b"))
    return pairs.join(side("low", "_n", "_a"), "low").join(side("high", "_m", "_b"), "high").where(
        unlike | (apart * (100 + percent) <= (F.col("_n") + F.col("_m")) * (100 - percent))).select("low", "high")


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The plausible ``(low, high)`` pairs that hold on the full sets.

    Only the texts of close pairs are read again. Texts travel with the pairs,
    since they are smaller than their sets.
    """
    pairs = checkpointed(close_pairs(checkpointed(pairs), classes, percent))
    texts = _named(docs, pairs)
    both = pairs.join(texts.select(F.col("doc_id").alias("low"), F.col("text").alias("a")), "low").join(
        texts.select(F.col("doc_id").alias("high"), F.col("text").alias("b")), "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known, held = WordHashes(), {}, 0
        for part in slices(slices(batches, "a"), "b"):
            keep = []
            for pair in zip(part.column("a").to_pylist(), part.column("b").to_pylist()):
                if held > KEPT_SHINGLES:
                    known, held = {}, 0
                for text in pair:  # in a crowd, each text is in many pairs
                    if text not in known:
                        known[text] = shingles(text, hashes, size)
                        held += len(known[text])
                own, other = map(known.get, pair)
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(common * (100 + percent) >= (len(own) + len(other)) * percent)
            yield part.select(["low", "high"]).filter(pa.array(keep, pa.bool_()))

    return checkpointed(both.mapInArrow(compare, "low long, high long"))


def _ordered(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]


def shared_postings(rows: DataFrame, percent: int) -> DataFrame:
    """The rows ``(group_id, n, shingle, left)`` whose shingle another group of a similar size has, with its ``groups``.

    Sizes are sorted into bands so wide that similar sets lie in one band or in
    adjacent ones. A 64-bit mask for each shingle says which bands are met;
    bands that share a bit keep a few rows more.
    """
    band = (F.floor(F.log("n") / math.log(100.1 / percent)) % 64).cast("int")
    rows = rows.withColumn("band", F.call_function("shiftleft", F.lit(1).cast("long"), band))
    met = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups"), F.bit_or("band").alias("some"),
                                      F.bit_xor("band").alias("odd"))
    some, odd = F.col("some"), F.col("odd")
    even = some.bitwiseAND(F.bitwise_not(odd))
    # Unless a band has three groups or more, those with an odd number have one.
    several = F.when(F.col("groups") == F.bit_count(odd) + 2 * F.bit_count(even), even).otherwise(some)
    beside = F.shiftleft(some, 1).bitwiseOR(F.shiftrightunsigned(some, 63)).bitwiseOR(
        F.shiftrightunsigned(some, 1)).bitwiseOR(F.shiftleft(some, 63))
    bands = several.bitwiseOR(some.bitwiseAND(beside)).alias("bands")
    shared = checkpointed(met.where("groups > 1").select("shingle", "groups", bands).where("bands != 0"))
    return checkpointed(rows.join(broadcast_if_small(shared), "shingle").where(
        F.col("band").bitwiseAND(F.col("bands")) != 0).drop("band", "bands"))


def neighbour_pairs(postings: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, other, central)``: a few pairs for each group, and one for each member with the first of its group.

    At each prefix shingle, a group meets the next one in size and the central
    one: the group in which fewest rarer shingles come before. In a crowd of
    altered copies that is the original, or the copy closest to it. Groups whose
    sizes rule out the similarity do not meet.
    """
    salt = F.pmod(F.xxhash64("group_id"), F.floor(F.col("groups") / SPREAD_ROWS) + 1)
    near = Window.partitionBy("shingle", salt).orderBy("n", "group_id")
    beside = postings.select(F.col("group_id").alias("doc_id"), F.lead("group_id").over(near).alias("other"),
                             F.lit(False).alias("central"), "n", F.lead("n").over(near).alias("m"))
    centres = postings.groupBy("shingle").agg(F.min(F.struct(F.col("n") - F.col("left"), "group_id", "n")).alias("c"))
    around = postings.join(centres, "shingle").select(F.col("group_id").alias("doc_id"), F.col("c.group_id").alias("other"),
                                                      F.lit(True).alias("central"), "n", F.col("c.n").alias("m"))
    met = beside.unionAll(around).where(_common_enough(F.least("n", "m"), F.col("n") + F.col("m"), percent)).drop("n", "m")
    inside = members.select("doc_id", F.col("group_id").alias("other"), F.lit(False).alias("central"))
    return met.unionAll(inside).where("doc_id != other").distinct()


def unsettled(postings: DataFrame, members: DataFrame) -> DataFrame:
    """The postings of shingles at which neighbours are not all there is to compare.

    Most shared shingles are shared by chance, by two groups. These have met as
    neighbours, unless one of them has several sets.
    """
    two = postings.where("groups = 2")
    several = members.where("doc_id != group_id").select("group_id").distinct()
    left = two.join(broadcast_if_small(several), "group_id", "left_semi").select("shingle").distinct()
    return postings.where("groups > 2").unionByName(two.join(broadcast_if_small(left), "shingle", "left_semi"))


def remaining_pairs(postings: DataFrame, met: DataFrame, members: DataFrame, classes: DataFrame, components: DataFrame,
                    percent: int) -> DataFrame:
    """All pairs of classes in different components whose groups share a prefix shingle and may be similar.

    ``met`` has the plausible pairs of neighbours. For each shingle, groups that
    lie wholly in its most frequent component are joined with others only.
    Sketches rule out pairs inside the join.
    """
    placed = checkpointed(members.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "group_id", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    # A group whose members lie in several components has none of its own.
    groups = placed.groupBy("group_id").agg(F.min("component").alias("component"), F.max("component").alias("_most")).select(
        "group_id", F.when(F.col("component") == F.col("_most"), F.col("component")).alias("component"))
    rows = checkpointed(unsettled(postings, members)).join(groups, "group_id")
    placed_in = F.when(F.col("component").isNotNull(), F.struct("count", "component"))
    open_ones = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
        (F.max(F.col("component").isNull()) | (F.min("component") != F.max("component"))).alias("_open"),
        F.max_by("component", placed_in).alias("main")).where("_open").drop("_open")
    # A group of several sets has no sketch of its own and is ruled out by its members only.
    single = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("_sets")).where("_sets = 1").join(
        classes.select(F.col("doc_id").alias("group_id"), "sketch"), "group_id").drop("_sets")
    rows = checkpointed(rows.join(open_ones, "shingle").join(single, "group_id", "left"))
    keys = F.floor(F.col("groups") / SPREAD_ROWS) + 1  # a frequent shingle is spread over several keys
    every = rows.withColumn("key", F.pmod(F.xxhash64("group_id"), keys)).alias("x")
    others = rows.where("main is null or component is null or component != main").withColumn(
        "key", F.explode(F.sequence(F.lit(0), keys - 1))).alias("y")
    sizes = F.col("x.n") + F.col("y.n")
    _, close = _close_enough(F.col("x.sketch"), F.col("y.sketch"), sizes, percent)
    pairs = every.join(others, ["shingle", "key"]).where(
        (F.col("x.group_id") != F.col("y.group_id")) & ~F.coalesce(F.col("x.component") == F.col("y.component"), F.lit(False)) &
        _common_enough(F.least("x.left", "y.left"), sizes, percent) & F.coalesce(close, F.lit(True))).select(
        *_ordered("x.group_id", "y.group_id")).distinct()
    split = groups.where("component is null").select(F.col("group_id").alias("low"), F.col("group_id").alias("high"))
    side = lambda group, name: placed.select(F.col("group_id").alias(group), F.col("doc_id").alias(name), F.col("component").alias(f"{name}_in"))
    known = met.select(*_ordered("doc_id", "other")).distinct()
    apart = pairs.unionAll(known).unionAll(split).join(side("low", "doc_id"), "low").join(side("high", "other"), "high").where(
        "doc_id_in != other_in")
    return plausible(apart.select("doc_id", "other"), classes, percent).select(*_ordered("doc_id", "other")).distinct()


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when ``percent`` of the union of their sets of
    ``size``-word shingles is common to both; a component is named after its
    smallest document. No link between components is missed. A text of fewer
    words has its whole sequence as one shingle. A null, empty or blank text
    has none and stands alone. Repeated rows get equal results, a row without
    ``doc_id`` has a null component and links nothing, and an empty table gives
    an empty result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = checkpointed(described(docs, shingle_counts(docs, size), size, percent).withColumn("row", F.monotonically_increasing_id()))
    # The first row of each set stands for its class. The copies are left out by their numbers, so sketches and prefixes stay in place.
    sets = every.where("doc_id is not null and n > 0")
    first = sets.groupBy("set_print").agg(F.min_by("row", F.struct("doc_id", "row")).alias("first"))
    copies = checkpointed(sets.select("set_print", "row").join(first, "set_print").where("row != first").select("row"))
    classes = checkpointed(sets.join(broadcast_if_small(copies), "row", "left_anti").drop("row"))
    groups = classes.groupBy("prefix_print").agg(F.min("doc_id").alias("group_id"))
    members = checkpointed(classes.join(groups, "prefix_print").select("group_id", "doc_id", "prefix_print"))
    # Few sets share their whole prefix, so the heads of groups are what the other members leave.
    others = members.where("doc_id != group_id").select("doc_id", "prefix_print")
    heads = classes.join(broadcast_if_small(others), ["doc_id", "prefix_print"], "left_anti")
    rows = heads.select(F.col("doc_id").alias("group_id"), "n", F.posexplode("prefix").alias("place", "shingle")).select(
        "group_id", "n", "shingle", (F.col("n") - F.col("place")).alias("left"))
    postings = shared_postings(rows, percent)
    # Two pairs for each class join most of a crowd; the exact join finds whatever that leaves open.
    met = checkpointed(plausible(neighbour_pairs(postings, members, percent), classes, percent))
    nearest = met.groupBy("doc_id", "central").agg(F.min_by("other", F.struct("apart", "other")).alias("other"))
    near = verified(nearest.select(*_ordered("doc_id", "other")).distinct(), classes, docs, size, percent)
    rest = remaining_pairs(postings, met, members, classes, connected_components(near), percent)
    links = near.unionAll(verified(rest, classes, docs, size, percent))
    named = classes.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "set_print", F.coalesce("component", "doc_id").alias("component_id"))
    return every.join(named, "set_print", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
