"""Token counts of a SentencePiece model with a whole-token shortcut.

Which vocabulary strings encode alone as one token is proved once, by encoding
each. A word of a text that is one of them counts as one token without being
tokenized; only the other words go through the model's merges. This is exact
for models whose pieces never hold a space after another character, because no
merge then crosses the start of a word; ``WholeTokens`` checks that.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.words import slices
from landledger.workspace import ship_code

SPACE = "▁"
MODEL = "piece_bpe_32k.model"


def model_bytes(path: str | None = None) -> bytes:
    """The tokenizer model at ``path``, by default ``MODEL`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


class WholeTokens(dict):
    """Token counts by word, beginning with the words proved to be one token."""

    def __init__(self, model: bytes, limit: int = 400_000):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) and \
            self.library.encode("a a", out_type=str)[0].startswith(SPACE)
        words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and SPACE not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1}
        self.update(self.whole)
        self.limit = limit

    def learn(self, words: set[str]) -> list[str]:
        """Merge the words that are not known yet, all at once, and return them."""
        new = list(words.difference(self))
        self.update(zip(new, map(len, self.library.encode(new, num_threads=1))))
        return new

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, as the library counts them."""
        # Runs of spaces join the word that follows them; such texts are rare and go through the library whole.
        plain = [self.splits and t != "" and "  " not in t and SPACE not in t and t[0] != " " and t[-1] != " "
                 for t in texts]
        cut = [t.split(" ") if p else None for t, p in zip(texts, plain)]
        new = self.learn(set(chain.from_iterable(filter(None, cut))))
        counts = [sum(map(self.__getitem__, words)) if words else len(self.library.encode(t))
                  for t, words in zip(texts, cut)]
        if len(self) > self.limit:  # the words met first stay, which the frequent ones are among
            for word in new:
                del self[word]
        return counts


def count_tokens(docs: DataFrame, model: bytes | None = None, limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs(doc_id, text)``, over whole texts.

    No begin, end or other special tokens are added, and strings that look
    like them are ordinary text. Null and empty texts have no tokens. Repeated
    rows are counted one by one, other columns are ignored.
    """
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(model or model_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WholeTokens(shared.value)
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts],
                                                                  pa.int64()),
                                   pa.array(known.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
