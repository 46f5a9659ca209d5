"""Tokenizer alignment against one built from byte offsets of whole texts, on made-up texts."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from landledger.llm import token_alignment
from landledger.llm.token_files import byte_letters


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    out = [None, "", " ", "  ", "a ", "  a  b ", "\n", "a\n b", "a\n  b", "<s> hi </s>", "x <|endoftext|> y", "ﬁ Å 日本語 😀", "\x00\x01 a",
           " " * 50, "a" * 3000, "é" * 100, "\r\n\r\n};\r\n", "don't 'll we'll  x", "a b 　c", "holds ▁ the mark", "tab\tx \ty"]
    parts = ["a", "b", "th", "e", " ", "  ", "ing", "\n", "1", ".", "é", "tion", "日", " the", " of", " unbelievably"]
    return out + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]


def expected(texts):
    folder = Path(os.environ["TOKENIZER_DIR"])
    a_lib = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in byte_letters().items()}
    cut = []
    for text in texts:
        if not text:
            cut.append(None)
            continue
        a = [(i, bytes(letters[c] for c in a_lib.id_to_token(i))) for i in a_lib.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode())
             for i in b_lib.encode(text)]
        whole = (" " + text).encode()
        cut.append((spans(a), spans(b)) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else None)
    links = [[(i, j) for i, s, e in ab[0] for j, t, f in ab[1] if s < f and t < e] if ab else [] for ab in cut]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    out = []
    for ab, found in zip(cut, links):
        if not ab:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        ends = sorted({e for *_, e in ab[0]} & {e for *_, e in ab[1]})
        groups = [[",".join(str(i) for i, s, e in side if start <= s < end) for side in ab] for start, end in zip([0, *ends], ends)]
        out.append((len(ab[0]), len(ab[1]), len(groups), len(found), sum(counts[p] == most[p[1]] for p in found),
                    sum(counts[p] for p in found), hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
    return out


def spans(tokens):
    out, at = [], 0
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_equals_byte_offsets(spark, texts, broadcast_rows):
    texts = texts + texts[30:60] * 3
    docs = spark.createDataFrame([(i or None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, copies int")
    found = {r[0] or 0: tuple(r[1:]) for r in token_alignment.align_tokenizers(docs, broadcast_rows=broadcast_rows).collect()}
    assert found == dict(enumerate(expected(texts)))


def test_empty_table(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
