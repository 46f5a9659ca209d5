"""Alignment of two tokenizers over a corpus, each distinct text once.

Both tokenizers cut a text into tokens that cover the same bytes. Where tokens
of both end at one byte, a group ends; tokens that overlap are linked. Texts
are shuffled whole, so copies meet: a distinct text is tokenized and aligned
once and its links are weighted by the number of its copies. What was measured
on it then goes to every document that has it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.token_counts import SPACE, model_bytes
from landledger.llm.token_files import WordIds, byte_letters, tokenizer_text
from landledger.llm.words import slices
from landledger.workspace import BROADCAST_MAX_ROWS, broadcast_if_small, run_dir, ship_code

# Neither tokenizer joins anything across a single space before a visible character.
WORD_START = re.compile(r"(?<! ) (?=\S)")
SPACE_RUN = re.compile(r" \s| $")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def cut_words(text: str) -> list[str]:
    """Parts of a text that both tokenizers encode on their own, each to be read with a space before it."""
    if not SPACE_RUN.search(" " + text):
        return text.split(" ")
    first, *rest = WORD_START.split(" " + text)
    return [first[1:], *rest] if first else rest


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[str, list[tuple[int, int]]]:
    """Groups, as ``a1,a2|b1;a3|b2``, and linked ids of two token lists over the same bytes."""
    groups, links = [], []
    i = j = first_i = first_j = 0
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    while True:
        links.append((a[i], b[j]))
        if a_end < b_end:
            i += 1
            a_end += a_sizes[a[i]]
        elif b_end < a_end:
            j += 1
            b_end += b_sizes[b[j]]
        else:
            i, j = i + 1, j + 1
            groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
            if i == len(a):
                return ";".join(groups), links
            first_i, first_j = i, j
            a_end += a_sizes[a[i]]
            b_end += b_sizes[b[j]]


class Aligner:
    """Aligned words of a byte-level and a SentencePiece tokenizer, remembered up to ``limit`` words."""

    def __init__(self, tokenizer: str, model: bytes, limit: int = 300_000):
        self.a = WordIds(tokenizer, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.a_bytes = [b""] * self.a.library.get_vocab_size()
        for entry, i in self.a.library.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in entry) if letters.keys() >= set(entry) else entry.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_sizes, self.b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        self.groups: dict[str, str | None] = {}
        self.links: dict[str, bytes] = {}
        self.n_a: dict[str, int] = {}
        self.limit = limit

    def learn(self, words: set[str]) -> list[str]:
        """Align the words that are not known yet and return them."""
        # Words with spaces of their own come last, so that few are encoded one by one.
        new = sorted(words.difference(self.groups), key=lambda w: " " in w or not w)
        width = self.b.vocab_size()
        for start in range(0, len(new), 4096):
            part = new[start:start + 4096]
            ids = self.a.after_space(part)
            for word, b in zip(part, self.b.encode(part, num_threads=1)):
                a = np.frombuffer(ids[word], "<u4").tolist()
                raw = (" " + word).encode("utf-8", "surrogatepass")
                same = b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b))
                self.groups[word], links = align(a, b, self.a_sizes, self.b_sizes) if same else (None, [])
                self.links[word] = np.array([x * width + y for x, y in links], np.int64).tobytes()
                self.n_a[word] = len(a)
        return new

    def measure(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of both, groups, links, the hash of the groups, and the different links with their counts."""
        cut = [cut_words(t) if t else [] for t in texts]
        new = self.learn(set(chain.from_iterable(cut)))
        for words in cut:
            groups = list(map(self.groups.__getitem__, words))
            if not words or None in groups:
                yield 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            written = ";".join(groups)
            links = np.frombuffer(b"".join(map(self.links.__getitem__, words)), np.int64)
            n_a, n_groups = sum(map(self.n_a.__getitem__, words)), written.count("|")
            # Each token end but the last of a group begins one more link.
            n_b = len(links) - n_a + n_groups
            yield n_a, n_b, n_groups, len(links), hashlib.sha256(written.encode()).hexdigest(), *np.unique(
                links, return_counts=True)
        if len(self.groups) > self.limit:  # the words met first stay, which the frequent ones are among
            for word in new:
                del self.groups[word], self.links[word], self.n_a[word]


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def align_texts(texts: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """``(text_key, copies, n_a, n_b, n_groups, n_links, groups_sha256, links)`` of each row of ``texts(text, copies)``."""
    ship_code()
    # A worker keeps the value for all its tasks, and with it the words that it has aligned.
    shared = texts.sparkSession.sparkContext.broadcast({"files": (tokenizer, model)})
    names = ["text_key", "copies", *MEASURES[:4], "groups_sha256", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = shared.value["aligner"] = shared.value.get("aligner") or Aligner(*shared.value["files"])
        for part in slices(batches, max_bytes=2 << 20):
            *sizes, hashes, ids, counts = zip(*aligner.measure(part.column("text").to_pylist()))
            links = pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], ["pair", "n"])
            ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            yield pa.record_batch([part.column("text_key"), part.column("copies"), *[pa.array(s, pa.int64()) for s in sizes],
                                   pa.array(hashes), pa.ListArray.from_arrays(ends, links)], names)

    return texts.select(_text_key(F.col("text")).alias("text_key"), "copies", "text").mapInArrow(
        run, "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "links array<struct<pair:long,n:long>>")


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``(pair, count, best)``: links of each id pair in all documents, and whether its second id has no more with any other."""
    pairs = aligned.select("copies", F.inline("links")).groupBy("pair").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    second = F.col("pair") % width
    most = pairs.groupBy(second.alias("_b")).agg(F.max("count").alias("_most"))
    return pairs.join(most, second == F.col("_b")).select("pair", "count", (F.col("count") == F.col("_most")).alias("best"))


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, model: bytes | None = None,
                     broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``docs(doc_id, text)``.

    Tokenizer A is byte-level and reads a space and the text; B is a
    SentencePiece model that adds the space itself. Special strings are plain
    text. ``count_sum`` adds up how often each link's id pair is linked in the
    whole corpus, ``n_best`` counts the links whose pair is the most frequent
    one of its B id. Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have zeros and an empty hash. Every row has its
    result, repeated ones and those without ``doc_id`` too; other columns are
    ignored. The pair counts are broadcast up to ``broadcast_rows`` rows and
    joined by a shuffle beyond.
    """
    spark = docs.sparkSession
    model = model or model_bytes()
    width = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    path = run_dir(spark, "aligned")
    texts = docs.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    align_texts(texts, tokenizer or tokenizer_text(), model).write.option("compression", "zstd").parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")
    pair_counts(aligned, width).write.parquet(f"{path}/pairs")
    pairs = broadcast_if_small(spark.read.parquet(f"{path}/pairs"), max_rows=broadcast_rows)
    weighed = aligned.select("text_key", F.inline("links")).join(pairs, "pair").groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    measures = aligned.drop("links", "copies").join(weighed, "text_key", "left")
    found = docs.select("doc_id", _text_key(F.col("text")).alias("text_key")).join(measures, "text_key", "left")
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES], "groups_sha256")
