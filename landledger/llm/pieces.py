"""SentencePiece encoding and decoding by a streaming Viterbi search.

The trellis has one state for each character boundary, and a piece leads from
one boundary to the next. For a merge-based model the best path is exact: a
sequence of pieces is what the merges give if and only if each pair of
neighbours is, so a piece may follow another only where merging the two
together leaves both as they are. Every boundary then has one surviving
backpointer. The search keeps a window as long as the longest piece, and
writes out ids as soon as all paths in the window meet at one boundary.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.token_counts import SPACE, model_bytes
from landledger.llm.words import slices
from landledger.workspace import ship_code


class _State(dict):
    """The longest end of a text that some piece begins with; leads to the state after each next character."""

    __slots__ = ("shorter", "ending")

    def __init__(self, shorter: _State | None, ending: tuple):
        super().__init__()
        self.shorter = shorter  # the next shorter such end
        # Length, text and possible predecessors of all pieces that end here, longest first, single characters left out.
        self.ending = ending

    def __missing__(self, char: str) -> _State:
        found = self[char] = self.shorter[char] if self.shorter is not None else self
        return found


def _ending_states(follows: dict[str, dict[str, bool]]) -> _State:
    """The state before any text, from which characters lead to the pieces that end at each boundary."""
    begun = sorted({p[:i] for p in follows for i in range(1, len(p) + 1)}, key=len)
    states = {"": _State(None, ())}
    for text in begun:
        shorter = next(states[text[i:]] for i in range(1, len(text) + 1) if text[i:] in states)
        own = ((len(text), text, follows[text]),) if text in follows else ()
        states[text] = _State(shorter, own + shorter.ending)
    for text in begun:
        states[text[:-1]][text[-1]] = states[text]
    return states[""]


class PieceModel:
    """Vocabulary of a merge-based SentencePiece model with byte fallback."""

    def __init__(self, model: bytes, limit: int = 300_000):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(names) if library.is_byte(i)}
        self.ids = {n: i for i, n in enumerate(names)
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.raw = [n.replace(SPACE, " ").encode() if n in self.ids else b"" for n in names]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        # Whether a piece may follow another, by its text and that of the one before; each may begin a text.
        self.follows: dict[str, dict[str, bool]] = {n: {"": True} for n in self.ids if len(n) > 1}
        self.pairs = 0
        self.start = _ending_states(self.follows)
        self.packed = {n: array("i", [i]).tobytes() for n, i in self.ids.items()}  # ids as 32-bit integers
        # Text is cut where no piece reaches across: before a space that follows
        # another character. All paths meet there, whatever comes later.
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words: dict[str, bytes] = {}  # ids as 32-bit integers
        self.limit = limit

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces leaves both as they are.

        The line break keeps the mark of the first word away; no piece holds one.
        """
        if self.pairs >= self.limit:
            self.pairs = 0
            for known in self.follows.values():
                known.clear()
                known[""] = True
        merged = self.library.encode("\n" + (left + right).replace(SPACE, " "))
        fits = self.follows[right][left] = merged[2:] == self.id_list(left) + self.id_list(right)
        self.pairs += 1
        return fits

    def id_list(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]

    def extend(self, text: str, last: list[str], state: _State) -> _State:
        """Carry the search on over ``text``, from ``state`` to the one returned.

        ``last`` has the last piece of the best path to each boundary so far,
        beginning with an empty one for boundary 0.
        """
        for end, best in enumerate(text, len(last)):
            state = state[best]
            for length, piece, follows in state.ending:
                if length <= end:
                    left = last[end - length]
                    fits = follows.get(left)
                    if fits is None:
                        fits = self.may_follow(left, piece)
                    if fits:
                        best = piece
                        break
            last.append(best)
        return state

    def search(self, text: str) -> Iterator[str]:
        """Pieces of a long text, written out as soon as they are certain."""
        last, state, longest = [""], self.start, self.longest
        for start in range(0, len(text), 4 * longest):
            state = self.extend(text[start:start + 4 * longest], last, state)
            # Follow the paths of the newest boundaries back until they meet.
            open_ends = set(range(max(0, len(last) - 1 - longest), len(last)))
            while len(open_ends) > 1:
                far = max(open_ends)
                open_ends.remove(far)
                open_ends.add(far - len(last[far]))
            meet = open_ends.pop()
            yield from self._path(last, meet)
            # The piece before the window still decides what may follow it.
            del last[:meet]
        yield from self._path(last, len(last) - 1)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def learn(self, words: set[str]) -> list[str]:
        """Encode the words that are not known yet and return them."""
        new = list(words.difference(self.words))
        for word in new:
            text = word.replace(" ", SPACE)
            if len(text) > 4 * self.longest:
                path = self.search(text)
            else:
                last = [""]
                self.extend(text, last, self.start)
                path = self._path(last, len(text))
            self.words[word] = self._packed(path)
        return new

    def _packed(self, path: Iterable[str]) -> bytes:
        path, packed = list(path), self.packed
        try:
            return b"".join(map(packed.__getitem__, path))
        except KeyError:  # a character outside the vocabulary is written byte by byte
            for char in set(path).difference(packed):
                packed[char] = array("i", self.id_list(char)).tobytes()
            return b"".join(map(packed.__getitem__, path))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts as 32-bit integers, without begin or end marks."""
        if not self.cuts:
            return [np.frombuffer(self._packed(self.search(SPACE + t.replace(" ", SPACE))) if t else b"", np.int32) for t in texts]
        # A word with the spaces before it has the same ids everywhere.
        cut = [_split_words(t) if t else [] for t in texts]
        new = self.learn(set(chain.from_iterable(cut)))
        out = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]
        if len(self.words) > self.limit:  # the words met first stay, which the frequent ones are among
            for word in new:
                del self.words[word]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space put before the first word."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        return (raw[1:] if raw[:1] == b" " else raw).decode("utf-8", "surrogatepass")


def _split_words(text: str) -> list[str]:
    """Cut ``text``, with a space put before it, in front of each run of spaces."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return re.findall(" +[^ ]*|[^ ]+", " " + text)
    return [" " + w for w in text.split(" ")]


def encode_pieces(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, round_trip)`` for each row of ``docs(doc_id, text)``.

    Whole texts are encoded and the ids decoded again; ``round_trip`` says
    whether that gave the text back, which only a text that itself holds the
    model's space mark fails. Null and empty texts have no ids. Repeated rows
    are encoded one by one, other columns are ignored.
    """
    ship_code()
    # A worker keeps the value for all its tasks, and with it the words that it has learned.
    shared = docs.sparkSession.sparkContext.broadcast({"model": model or model_bytes()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.get("pieces") or PieceModel(shared.value["model"])
        shared.value["pieces"] = pieces
        for part in slices(batches, max_bytes=2 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            found = pieces.encode(texts)
            gc.freeze()  # the learned words stay; the garbage collector need not visit them again and again
            same = [pieces.decode(ids.tolist()) == t for ids, t in zip(found, texts)]
            sizes = list(map(len, found))
            ends = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()),
                                   pa.ListArray.from_arrays(ends, np.concatenate(found)), pa.array(same)],
                                  ["doc_id", "n_tokens", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")
