"""Near-duplicate documents: an LSH forest over MinHash signatures, confirmed on whole shingle sets.

Documents with equal shingle sets form a class at once, so thousands of copies
cost one row each. The classes enter several sorted orders of their
signatures. In each order, the rows next to one another share the longest
common prefix there is in that region: in a sparse region a short prefix
suffices, in a crowd of similar documents the order itself goes deeper. Such
neighbours are the candidates. The links that hold on the full sets are joined
into components, and components that lie near each other without a link are
searched once more by an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.components import connected_components
from landledger.llm.words import WordHashes, shingle_set, slices, unused
from landledger.workspace import broadcast_if_small, checkpointed, ship_code

HASHES = 64
ORDERS = 16
NEIGHBOURS = 4
SPREAD_ROWS = 10_000
# Agreeing signature values below which a candidate is not looked up. A pair at
# similarity 0.75 agrees in 48 of 64 on average, with a deviation of 3.5.
LEAST_AGREEING = 32
_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray, block: int = 4096) -> np.ndarray:
    """The low 16 bits of the smallest value under each of ``HASHES`` multiplications."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), block):
        least = np.minimum(least, (shingles[None, start:start + block] * _MULTIPLIERS[:, None]).min(axis=1))
    return (least & np.uint64(0xFFFF)).astype(">u2")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for part in slices(batches):
        sizes, prints, signatures = [], [], []
        for text in part.column("text").to_pylist():
            found = shingle_set(text, hashes)
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found).tobytes() if len(found) else None)
        yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                               pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_print", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch], ends: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among the ``NEIGHBOURS`` next rows of a sorted partition.

    With ``ends``, the outermost rows are passed on too (``high`` is null), to
    be compared across the partition's borders.
    """
    names = ["low", "high", "turn", "key"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    held, first = None, True

    def border(turn, key, ids):
        return pa.record_batch([pa.array(ids, types[0]), pa.nulls(len(ids), types[1]), pa.array(turn, types[2]),
                                pa.array([x.tobytes() for x in key], types[3])], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        turn = batch.column("turn").to_numpy(zero_copy_only=False)
        key = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2").reshape(-1, HASHES)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        if ends and first:
            yield border(turn[:NEIGHBOURS], key[:NEIGHBOURS], ids[:NEIGHBOURS])
        first = False
        if held:
            turn, key, ids = (np.concatenate(pair) for pair in zip(held, (turn, key, ids)))
        old = len(held[2]) if held else 0
        low, high = [], []
        for step in range(1, NEIGHBOURS + 1):
            start = max(0, old - step)  # pairs inside the held rows are known
            a, b = slice(start, max(start, len(ids) - step)), slice(start + step, None)
            near = (turn[a] == turn[b]) & ((key[a] == key[b]).sum(axis=1) >= LEAST_AGREEING)
            low.append(np.minimum(ids[a], ids[b])[near])
            high.append(np.maximum(ids[a], ids[b])[near])
        low, high = np.concatenate(low), np.concatenate(high)
        yield pa.record_batch([pa.array(low, types[0]), pa.array(high, types[1]), pa.nulls(len(low), types[2]),
                               pa.nulls(len(low), types[3])], names)
        held = tuple(x[-NEIGHBOURS:] for x in (turn, key, ids))
    if ends and held:
        yield border(*held)


def _candidates(classes: DataFrame) -> DataFrame:
    """``(low, high)`` pairs of classes that lie next to one another in some order."""
    step = 2 * (HASHES // ORDERS)
    turned = [F.struct(F.lit(t).alias("turn"), F.concat(F.expr(f"substring(signature, {t * step + 1})"),
                                                       F.expr(f"substring(signature, 1, {t * step})")).alias("key"))
              for t in range(ORDERS)]
    rows = classes.select("doc_id", F.explode(F.array(*turned)).alias("o")).select("o.turn", "o.key", "doc_id")
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["turn", "key", "doc_id"]
    schema = "low long, high long, turn int, key binary"
    found = checkpointed(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _neighbours(batches, True), schema))
    # A few rows for each partition and order; those of one order meet again.
    borders = found.where("high is null").select("turn", "key", F.col("low").alias("doc_id")).distinct()
    across = borders.repartition("turn").sortWithinPartitions(*order).mapInArrow(
        lambda batches: _neighbours(batches, False), schema)
    return found.where("high is not null").unionAll(across).select("low", "high").where("low < high").distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for part in slices(batches):
        found = [shingle_set(text, hashes).view(np.int64) for text in part.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), np.concatenate(found))],
                              ["doc_id", "shingles"])


def shingle_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents that ``pairs(low, high)`` name, and of no others.

    While the named ids are few enough to broadcast, no text is shuffled.
    """
    named = checkpointed(pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct())
    return docs.join(broadcast_if_small(named), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int = 75) -> DataFrame:
    """The ``(low, high)`` pairs whose whole shingle sets have ``percent`` of their union in common."""
    both = pairs.join(sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("a")), "low").join(
        sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("b")), "high")
    common = F.size(F.array_intersect("a", "b"))
    return both.select("low", "high", common.alias("common"), (F.size("a") + F.size("b")).alias("total")).where(
        F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("low", "high")


def overlooked_pairs(pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int = 75) -> DataFrame:
    """``(low, high)`` pairs that can still link two components which ``pairs`` found near each other.

    In a crowd of altered copies, a document's one true link can lie further
    off than the neighbours of every order. Components with an unlinked
    candidate pair between them are therefore searched again, this time
    exactly: with the shingles of each set sorted from rare to frequent, two
    linked sets meet early in both, so only those beginnings are joined. The
    component that has most of a shingle's rows is not joined with itself.
    """
    placed = lambda name: members.select(F.col("node").alias(name), F.col("component").alias(f"{name}_in"))
    apart = pairs.join(placed("low"), "low", "left").join(placed("high"), "high", "left").select(
        F.coalesce("low_in", "low").alias("a"), F.coalesce("high_in", "high").alias("b")).where("a != b")
    near = apart.select(F.explode(F.array("a", "b")).alias("component")).distinct()
    region = sets.join(members, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.size("shingles").alias("n"), "shingles").join(
        near, "component", "left_semi")
    rows = region.select("doc_id", "component", "n", F.explode("shingles").alias("shingle"))
    # Shingles of one component alone link nothing; they count as the rarest.
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows"), F.min("component").alias("a"),
                                         F.max("component").alias("b")).where("a != b").select("shingle", "rows")
    ordered = rows.join(shared, "shingle").groupBy("doc_id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("rows", "shingle"))).alias("found"))
    starts = checkpointed(ordered.select("doc_id", "component", "n", F.size("found").alias("m"), F.posexplode("found")).select(
        "doc_id", "component", "n", "col.*", (F.col("m") - F.col("pos")).alias("left")).where(
        F.col("left") * 100 >= F.col("n") * percent))
    main = starts.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    # A frequent shingle is spread over several keys.
    keys = F.floor(F.col("rows") / SPREAD_ROWS) + 1
    every = starts.withColumn("key", F.pmod(F.xxhash64("doc_id"), keys)).alias("x")
    others = starts.join(main, "shingle").where("component != main").withColumn(
        "key", F.explode(F.sequence(F.lit(0), keys - 1))).alias("y")
    met = every.join(others, ["shingle", "key"]).where(
        (F.col("x.component") != F.col("y.component")) &
        (F.least("x.left", "y.left") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent))
    return met.select(F.least("x.doc_id", "y.doc_id").alias("low"), F.greatest("x.doc_id", "y.doc_id").alias("high")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when ``percent`` of the union of their five-word
    shingle sets is common to both; a component is named after its smallest
    document, which is the one kept. A null, empty or blank text has no
    shingles and stands alone. Rows that repeat a document get equal results,
    a row without ``doc_id`` stands alone and is kept with a null component,
    and an empty table gives an empty result. Other columns are ignored.
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = checkpointed(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_print binary, signature binary"))
    classes = checkpointed(described.where("doc_id is not null and set_print is not null").groupBy("set_print").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    pairs = checkpointed(_candidates(classes))
    sets = checkpointed(shingle_sets(docs, pairs))
    links = checkpointed(confirmed_links(pairs, sets, percent))
    overlooked = overlooked_pairs(pairs, connected_components(links), sets, percent)
    members = connected_components(links.unionAll(confirmed_links(overlooked, sets, percent)))
    named = classes.join(members, F.col("doc_id") == F.col("node"), "left").select(
        "set_print", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.join(named, "set_print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    Null, empty and blank texts are like no other and stay, as do rows without
    ``doc_id``. Rows that repeat the kept document stay too. An empty table
    gives an empty result.
    """
    key = unused(docs, "dropped_doc")
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col(key), "left_anti")
