"""Token-id files: documents tokenized, entropy-coded in blocks and read back.

A token folder holds two Parquet tables. ``frequencies`` has the one static
table that all blocks share. ``blocks`` has one row for each block of whole
documents in ascending ``doc_id`` order, coded as ``ans`` describes. Blocks do
not depend on one another, so any task can decode any of them.
"""

from __future__ import annotations

import gc
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landledger.llm.ans import LANES, Block, Coder, quantized
from landledger.llm.words import slices
from landledger.workspace import run_dir, ship_code

END_ID = 2
BLOCK_TOKENS = 1 << 18
VOCABULARY = "byte_bpe_50k.json"
_BLOCKS = ("part int, part_start long, doc_ids array<long>, lengths array<long>, words binary, offsets array<long>, "
           "states binary, checksum long")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer at ``path``, by default ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


# Punctuation that forms one pre-token when it ends a word. The apostrophe can begin a contraction.
MARKS = string.punctuation.replace("'", "")
RUN = re.compile(r" \s")  # a space that more white space follows


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids (as bytes) of words that follow a space, for byte-level tokenizers.

    Such a tokenizer cuts a text before each space that precedes a visible
    character, whatever stands before it, so equal words have equal ids.
    ``limit`` words are remembered: those met first, which the frequent ones
    are among. With ``plain``, special strings are ordinary text.
    """

    def __init__(self, tokenizer: str, limit: int = 600_000, plain: bool = False):
        super().__init__()
        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for entry, i in vocabulary.items() if entry.startswith(self.letters[32])]] = True
        self.limit = limit

    def merged(self, part: str) -> bytes:
        """Ids of one pre-token, written in the letters of the vocabulary."""
        return array("I", [t.id for t in self.library.model.tokenize(part)]).tobytes()

    def after_space(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word with a space before it.

        Letters, and letters with marks behind them, go straight to the merges.
        Other words go through the whole library, many at a time if they hold no spaces.
        """
        out, rest, marks = {}, [], {}
        for word in words:
            letters = word.rstrip(MARKS)
            if not letters.isalpha():
                rest.append(word)
                continue
            written = letters if letters.isascii() else letters.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
            ids = self.merged(self.letters[32] + written)
            if letters != word:
                end = word[len(letters):]
                if end not in marks:
                    marks[end] = self.merged(end)
                ids += marks[end]
            out[word] = ids
        for start in range(0, len(rest), 8192):
            part = rest[start:start + 8192]
            text = " " + " ".join(part)
            if "" not in part and text.count(" ") == len(part) and not RUN.search(text):
                found = np.frombuffer(next(self.ids([text])), "<u4")
                first = np.flatnonzero(self.opens[found])
                if len(first) == len(part):
                    raw, ends = found.tobytes(), [*(4 * first[1:]).tolist(), 4 * len(found)]
                    out.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends))))
                    continue
            out.update(zip(part, self.ids([" " + w for w in part])))
        return out

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 4096):
            for found in self.library.encode_batch_fast(texts[start:start + 4096], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        cut = [t.split(" ") for t in texts]
        for i, text in enumerate(texts):
            # Runs of white space belong together, and special strings are one id: such texts go whole.
            if RUN.search(text) or any(s in text for s in self.special):
                cut[i] = [text]
        new = list(set(chain.from_iterable(found[1:] for found in cut)).difference(self))
        self.update(self.after_space(new))
        out = [first + b"".join(map(self.__getitem__, found[1:]))
               for first, found in zip(self.ids([found[0] for found in cut]), cut)]
        if len(self) > self.limit:
            for word in new:
                del self[word]
        return out


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, ids)``: ids of each whole text and ``end_id``, as little-endian 16-bit integers (32 for large vocabularies)."""
    ship_code()
    # A worker keeps the value for all its tasks, and with it the words that it has learned.
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    kind = id_type(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = shared.value.get("words") or WordIds(shared.value["tokenizer"])
        shared.value["words"] = known
        end = np.array([end_id], kind).tobytes()
        for part in slices(batches, max_bytes=2 << 20):
            found = known.encode([t or "" for t in part.column("text").to_pylist()])
            gc.freeze()  # the learned words stay; the garbage collector need not visit them again and again
            yield pa.record_batch([part.column("doc_id"), pa.array(
                [np.frombuffer(ids, "<u4").astype(kind).tobytes() + end for ids in found], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def id_type(tokenizer: str) -> str:
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def frequencies(tokens: DataFrame, kind: str) -> DataFrame:
    """``(id, count)`` over all documents; tasks add up their own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for part in slices(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), kind), minlength=len(total))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total += found
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["id", "count"])

    return tokens.select("ids").mapInArrow(count, "id int, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of ``docs(doc_id, text)`` to the token folder ``path``, in ascending ``doc_id`` order.

    A null text counts as empty and has its end id alone. Rows without
    ``doc_id`` come first, repeated rows are all written, other columns are
    ignored. ``path`` must not exist.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or tokenizer_text()
    kind = id_type(tokenizer)
    kept = run_dir(spark, "tokens")
    tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(kept)
    tokens = spark.read.parquet(kept)
    frequencies(tokens, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark, path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = Coder(table.value), TaskContext.get().partitionId(), 0
        names = [c.split()[0] for c in _BLOCKS.split(", ")]
        docs, held, size = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(held), kind)
            coded = coder.encode(ids)
            row = [part, start, docs, [len(h) // ids.itemsize for h in held], coded.words, coded.offsets, coded.states,
                   coded.checksum]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()),
                 pa.binary(), pa.int64()]
        width = np.dtype(kind).itemsize
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                held.append(ids)
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    start += size
                    docs, held, size = [], [], 0
        if docs:
            yield block()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").asc_nulls_first()
    tokens.repartitionByRange(n, order).sortWithinPartitions(order).mapInArrow(encode, _BLOCKS).write.option(
        "compression", "none").parquet(f"{path}/blocks")


def _table(spark: SparkSession, path: str) -> np.ndarray:
    """The shared frequency table: as many rows as the vocabulary has ids."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["count"]
    return quantized(counts)


def read_tokens(spark: SparkSession, path: str, ids: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in a token folder, decoded from its blocks.

    ``start`` counts the ids of all documents before it; ``ids`` adds the ids
    themselves. A block whose checksum does not match raises an error.
    """
    ship_code()
    table = spark.sparkContext.broadcast(_table(spark, path))
    schema = "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                found = coder.checked(Block(sum(row["lengths"]), row["words"], row["offsets"], row["states"], row["checksum"]))
                ends = np.cumsum([0, *row["lengths"]])
                raw = memoryview(found.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
                columns = [pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["part_start"] + ends[:-1]), pa.array(row["lengths"], pa.int64()),
                           pa.array(sums, pa.int64())]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found))
                yield pa.record_batch(columns, [c.split()[0] for c in schema.split(", ")])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row for each written part: what all parts before it hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy(
        "part").agg(F.sum("n").alias("n")).select(F.col("part").alias("_part"),
                                                   F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    docs = blocks.mapInArrow(decode, schema).join(totals, F.col("part") == F.col("_part"))
    return docs.select("doc_id", (F.col("part_start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32",
                       *["ids"] * ids)
