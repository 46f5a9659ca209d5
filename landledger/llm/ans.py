"""Range asymmetric numeral system (rANS) coding of token ids in interleaved blocks.

One static frequency table serves all blocks. Inside a block, ``LANES``
independent coder states take turns over the tokens, so that numpy codes a
whole row of tokens at once. A block also keeps the states at regular
checkpoints: decoding can start at any of them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

TABLE_BITS = 20
LANES = 1024
CHECKPOINT_ROWS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << 32) - 1)
_BITS = np.uint64(TABLE_BITS)


def quantized(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** TABLE_BITS``, at least 1 for each id that occurs."""
    counts = np.asarray(counts, np.float64)
    total = 1 << TABLE_BITS
    present = counts > 0
    if not present.any():
        return np.zeros(len(counts), np.int64)
    if present.sum() > total:
        raise ValueError(f"more than {total} different ids")
    freq = np.where(present, np.maximum(1, np.floor(counts / counts.sum() * total)), 0).astype(np.int64)
    while gap := total - int(freq.sum()):
        order = np.argsort(-freq, kind="stable")
        if gap > 0:
            freq[order[0]] += gap
        else:
            most = order[: max(1, min(-gap, int((freq > 1).sum())))]
            freq[most] -= 1
    return freq


@dataclass
class Block:
    """``n`` ids as a stream of 32-bit words, with (word offset, states) for each checkpoint."""

    n: int
    words: bytes
    offsets: list[int]
    states: bytes
    checksum: int


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(freq), dtype=np.int32), freq)

    def encode(self, ids: np.ndarray) -> Block:
        state = np.full(LANES, _LOW)
        freq, start = self.freq[ids], self.start[ids]
        rows = -(-len(ids) // LANES)
        written, marks, size = [], [], 0
        for row in range(rows - 1, -1, -1):  # a coder is a stack: last token first
            f, s = freq[row * LANES:(row + 1) * LANES], start[row * LANES:(row + 1) * LANES]
            x = state[:len(f)]
            full = x >= f << (np.uint64(63) - _BITS)
            out = x[full]
            written.append((out & _MASK).astype("<u4"))
            size += len(out)
            x[full] = out >> _WORD
            turns, rest = np.divmod(x, f)
            state[:len(f)] = (turns << _BITS) + rest + s
            if row % CHECKPOINT_ROWS == 0:
                marks.append((size, state.astype("<u8").tobytes()))
        words = np.concatenate(written[::-1]).tobytes() if written else b""
        marks.reverse()
        return Block(len(ids), words, [size - at for at, _ in marks], b"".join(s for _, s in marks),
                     zlib.crc32(ids.astype("<u4").tobytes()))

    def decode(self, block: Block, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids from a checkpoint on, up to the end or over so many checkpoints."""
        if not block.n:
            return np.empty(0, np.int32)
        words = np.frombuffer(block.words, "<u4").astype(np.uint64)
        state = np.frombuffer(block.states, "<u8")[checkpoint * LANES:(checkpoint + 1) * LANES].astype(np.uint64)
        at = block.offsets[checkpoint]
        first = checkpoint * CHECKPOINT_ROWS
        rows = -(-block.n // LANES)
        last = rows if checkpoints is None else min(rows, first + checkpoints * CHECKPOINT_ROWS)
        out = []
        for row in range(first, last):
            x = state[:min(LANES, block.n - row * LANES)]
            slot = x & np.uint64((1 << TABLE_BITS) - 1)
            ids = self.symbols[slot]
            x = self.freq[ids] * (x >> _BITS) + slot - self.start[ids]
            short = x < _LOW
            n = int(short.sum())
            if at + n > len(words):
                raise ValueError("a token block is damaged: it ends too early")
            x[short] = (x[short] << _WORD) | words[at:at + n]
            at += n
            state[:len(x)] = x
            out.append(ids)
        return np.concatenate(out)

    def checked(self, block: Block) -> np.ndarray:
        """All ids of a block, after comparing its checksum."""
        ids = self.decode(block)
        if zlib.crc32(ids.astype("<u4").tobytes()) != block.checksum:
            raise ValueError("a token block is damaged: its checksum does not match")
        return ids
