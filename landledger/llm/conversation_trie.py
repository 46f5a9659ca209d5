"""A prefix trie of conversations that are rebuilt from one another, without rebuilding their texts.

A turn is known by a hash of role and text, and a run of turns by the sum of
their hashes, each times a power that tells its place. Such sums form a monoid:
runs are joined by adding one to the other, shifted to its new place. A
conversation that begins like another one and goes on with its own turns gets
all its fingerprints from the stored sums of both. Equal fingerprints are
verified: their last turns must have equal texts, and they must continue equal
prefixes. Should a hash have failed, everything is hashed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.words import SPACES
from landledger.workspace import checkpointed, ship_code

# Two odd factors; a fingerprint is a pair of 64-bit sums.
FACTORS = np.array([0x9E3779B97F4A7C17, 0xD1342543DE82EF97], np.uint64)
ID_BLOCK = 1 << 16
RUN_BLOCK = 1 << 14
ATTEMPTS = 4
NODE = ["depth", "f1", "f2"]


def _power(exponents: np.ndarray, lane: int) -> np.ndarray:
    """``FACTORS[lane]`` to each exponent, negative ones too, modulo 2**64."""
    factor = int(FACTORS[lane])
    out = np.ones(len(exponents), np.uint64)
    for sign in (1, -1):
        base, left = factor if sign > 0 else pow(factor, -1, 1 << 64), np.maximum(0, exponents * sign)
        while left.any():
            out[left % 2 == 1] *= np.uint64(base)
            base, left = base * base % (1 << 64), left >> 1
    return out


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _hashed(conversations: DataFrame, seed: int) -> DataFrame:
    content = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *content).where("conv_id is not null")
    words = F.size(F.filter(F.split("text", SPACES), lambda w: w != "")).cast("long")
    return turns.select("*", words.alias("words"), F.xxhash64(F.lit(seed), "role", "text").alias("t1"),
                        F.xxhash64(F.lit(seed + 1), "text", "role").alias("t2"))


def _clash(turns: DataFrame) -> bool:
    """Whether two different turns have one hash; texts are combined before they are shuffled."""
    found = turns.groupBy("t1", "t2").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("role", "text") for f in (F.min, F.max)])
    return bool(found.where("min_role != max_role or min_text != max_text").limit(1).count())


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place in its conversation and running sums of each sorted turn, counted from the partition's start."""
    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = _numbers(batch, "conv_id")
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
        place = np.arange(n) - first[run] + 1
        goes_on = held is not None and held[0] == conv[0]
        if goes_on:
            place[run == 0] += held[1]
        sums = []
        for lane, name in enumerate(("t1", "t2")):
            total = np.cumsum(_numbers(batch, name).astype(np.int64).view(np.uint64) * _power(-place, lane))
            total -= np.append(np.uint64(0), total)[first][run]
            if goes_on:
                total[run == 0] += held[2][lane]
            sums.append(total)
        held = conv[-1], place[-1], [s[-1] for s in sums]
        yield pa.record_batch([pa.array(np.full(n, part, np.int32)), batch.column("conv_id"), pa.array(place.astype(np.int64)),
                               batch.column("words"), batch.column("t1"), batch.column("t2"),
                               *[pa.array(s.view(np.int64)) for s in sums]],
                              ["part", "conv_id", "place", "words", "t1", "t2", "s1", "s2"])


def _numbered(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, words, t1, t2, s1, s2)``: the turns in order, with the sum of all up to each.

    Turns lie in sorted ranges, so one huge conversation is spread over many
    tasks. Each range passes on one row: where its last conversation stands.
    """
    ship_code()
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = checkpointed(turns.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(
        _summed, "part int, conv_id long, place long, words long, t1 long, t2 long, s1 long, s2 long"))
    # One row a partition, whatever the size of the table.
    ends = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "s1", "s2")).alias("last"))
    carried, before = {}, None
    for row in sorted(ends.collect()):
        conv, place, *sums = row["last"]
        if before and before[0] == row["first"]:
            carried[row["part"]] = before
            if conv == row["first"]:
                shift = [int(_power(np.array([-before[1]]), lane)[0]) for lane in (0, 1)]
                sums = [(old + s * k) % (1 << 64) for old, s, k in zip(before[2], sums, shift)]
                place += before[1]
        before = conv, place, [s % (1 << 64) for s in sums]

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (held := carried.get(batch.column("part")[0].as_py())):
                goes_on = _numbers(batch, "conv_id") == held[0]
                columns = {c: batch.column(c) for c in batch.schema.names}
                columns["place"] = pa.array(_numbers(batch, "place") + np.where(goes_on, held[1], 0))
                for lane, name in enumerate(("s1", "s2")):
                    own = _numbers(batch, name).view(np.uint64)
                    moved = own * _power(np.array([-held[1]]), lane) + np.uint64(held[2][lane])
                    columns[name] = pa.array(np.where(goes_on, moved, own).view(np.int64))
                batch = pa.record_batch(list(columns.values()), list(columns))
            yield batch

    return (local.mapInArrow(carry, local.schema) if carried else local).drop("part")


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of prefixes that end in an own turn: the head's sum and the own run, moved to its new place."""
    for batch in batches:
        depth = _numbers(batch, "place") - _numbers(batch, "head") + _numbers(batch, "taken")
        columns = [batch.column("conv_id"), pa.array(depth)]
        parents = []
        for lane in (0, 1):
            word = lambda name: _numbers(batch, f"{name}{lane + 1}").astype(np.int64).view(np.uint64)
            run = (word("s") - word("skip")) * _power(_numbers(batch, "head") - _numbers(batch, "taken"), lane)
            print_ = word("base") + run
            columns.append(pa.array(print_.view(np.int64)))
            parents.append(pa.array((print_ - word("t") * _power(-depth, lane)).view(np.int64)))
        yield pa.record_batch([*columns, *parents, *[batch.column(c) for c in ("t1", "t2", "words")]],
                              ["conv_id", *NODE, "p1", "p2", "t1", "t2", "words"])


def _prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """``(conv_id, depth, f1, f2, p1, p2, t1, t2, words)``: each prefix of each rebuilt conversation, the empty one too.

    ``p1, p2`` is the fingerprint without the last turn, ``t1, t2`` that turn.
    """
    convs = turns.where("place = 1").select("conv_id", base.cast("long").alias("base_id"), head.cast("long").alias("head"))
    wanted = convs.groupBy(F.col("base_id").alias("conv_id")).agg(F.max("head").alias("_most"))
    heads = turns.join(wanted, "conv_id").where("place <= _most").select(
        F.col("conv_id").alias("base_id"), "place", "words", "t1", "t2", "s1", "s2")
    given = checkpointed(convs.join(heads, "base_id").where("place <= head"))
    last = given.groupBy("conv_id").agg(F.max(F.struct("place", "s1", "s2")).alias("_last"))
    # The sum of the own turns that the head replaces is subtracted from all later ones.
    skipped = turns.join(convs.select("conv_id", "head"), "conv_id").where("place = head").select(
        "conv_id", F.col("s1").alias("skip1"), F.col("s2").alias("skip2"))
    zero = lambda c, name: F.coalesce(c, F.lit(0)).alias(name)
    plan = convs.join(last, "conv_id", "left").join(skipped, "conv_id", "left").select(
        "conv_id", "head", zero("_last.place", "taken"), zero("_last.s1", "base1"), zero("_last.s2", "base2"),
        zero("skip1", "skip1"), zero("skip2", "skip2"))
    schema = "conv_id long, depth long, f1 long, f2 long, p1 long, p2 long, t1 long, t2 long, words long"
    own = turns.join(plan, "conv_id").where("place > head").mapInArrow(_joined_runs, schema)
    before = Window.partitionBy("conv_id").orderBy("place")
    shared = given.select("conv_id", F.col("place").alias("depth"), F.col("s1").alias("f1"), F.col("s2").alias("f2"),
                          *[F.lag(s, 1, 0).over(before).alias(p) for s, p in (("s1", "p1"), ("s2", "p2"))], "t1", "t2", "words")
    nothing = [F.lit(0).cast("long").alias(c) for c in schema.replace(" long", "").split(", ")[1:]]
    return checkpointed(own.unionAll(shared).unionAll(convs.select("conv_id", *nothing)))


def _sums_below(steps: DataFrame, values: list[str]) -> DataFrame:
    """Turn each of ``values`` into its sum over this step and all deeper ones of the conversation.

    Long conversations are summed up in blocks first, so none has to fit into one task.
    """
    steps = steps.withColumn("_block", F.floor(F.col("depth") / RUN_BLOCK))
    deeper = Window.partitionBy("conv_id").orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "_block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "_block", *[F.coalesce(F.sum(v).over(deeper), F.lit(0)).alias(f"_after_{v}") for v in values])
    inside = Window.partitionBy("conv_id", "_block").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inner = steps.select("conv_id", "_block", *NODE, *[F.sum(v).over(inside).alias(v) for v in values])
    long_ones = blocks.where(" or ".join(f"_after_{v} != 0" for v in values))
    return inner.join(long_ones, ["conv_id", "_block"], "left").select(
        *NODE, *[(F.col(v) + F.coalesce(f"_after_{v}", F.lit(0))).alias(v) for v in values])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, fed in block by block in ascending order."""
    node, digest, done = None, None, []

    def results():
        return pa.record_batch([*[pa.array(c, pa.int64()) for c in zip(*[k for k, _ in done])],
                                pa.array([h for _, h in done])], [*NODE, "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield results()
            done = []
    if node:
        done.append((node, digest.hexdigest()))
        yield results()


def _ends(prefixes: DataFrame) -> DataFrame:
    """``(depth, f1, f2, ends_sha256)`` of the nodes at which conversations end."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("_last")).select("conv_id", "_last.*")
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("_block")
    ids = last.groupBy(*NODE, block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition(*NODE).sortWithinPartitions(*NODE, "_block").mapInArrow(
        _hash_ids, "depth long, f1 long, f2 long, ends_sha256 string")


def _verified_nodes(conversations: DataFrame, base: Column, head: Column, seed: int) -> tuple[DataFrame, DataFrame] | None:
    """The prefixes of all rebuilt conversations and their groups; None if a hash failed to tell two apart.

    Groups are right if equal hashes mean equal turns, and if all members of a
    group have one last turn and continue one group.
    """
    turns = _hashed(conversations, seed)
    if _clash(turns):
        return None
    prefixes = _prefixes(checkpointed(_numbered(turns)), base, head)
    origin = ["p1", "p2", "t1", "t2"]
    nodes = checkpointed(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
        *[f(c).alias(c if f is F.min else f"_{c}") for c in origin for f in (F.min, F.max)]))
    return None if nodes.where(" or ".join(f"{c} != _{c}" for c in origin)).limit(1).count() else (prefixes, nodes)


def prefix_trie(conversations: DataFrame, base: Column, head: Column, seed: int = 1) -> DataFrame:
    """The prefix trie of rebuilt conversations, one row for each different prefix.

    Conversation ``conv_id`` of ``conversations(conv_id, turn, role, text)`` is
    rebuilt from the first ``head`` turns of conversation ``base`` (all if it
    has fewer, none if it is absent) and its own turns after its first ``head``;
    both are expressions of ``conv_id``. Turns are ordered by ``turn``, null
    first, then role and text; a null role or text counts as empty. Rows
    without ``conv_id`` are ignored, repeated rows are turns of their own,
    and an empty table gives an empty result.

    Columns: ``conv_id`` (the smallest conversation beginning with the prefix),
    ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``,
    ``n_children``, ``n_leaves`` (prefixes below, or this one, that nothing
    continues), ``saved_tokens`` (words that need not be stored again if shared
    turns are stored once, here and below) and ``ends_sha256`` (of the ids, in
    ascending order, of the conversations that end here).
    """
    for attempt in range(ATTEMPTS):
        found = _verified_nodes(conversations, base, head, seed + 2 * attempt)
        if found:
            break
    else:
        raise RuntimeError(f"hashes of different turns were equal {ATTEMPTS} times")
    prefixes, nodes = found
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"),
                                                F.col("p2").alias("f2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    # Each node's own worth is booked once, on its smallest conversation, and summed along the paths.
    worth = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                         (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    values = ["n_leaves", "saved_tokens"]
    steps = prefixes.select("conv_id", *NODE).join(worth, ["conv_id", "depth"], "left").fillna(0, values)
    below = _sums_below(steps, values).groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, NODE).join(_ends(prefixes), NODE, "left").join(parents, ["depth", "p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
