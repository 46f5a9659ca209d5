"""Tokenizing, token files and vector search: equal to the tokenizer libraries, exact round trips, measured recall."""

import gc
import os
import random
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from landledger.llm import ans, nearest_vectors, pieces, token_counts, token_files

SCHEMA = "doc_id long, text string, ids string, part string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = [None, "", " ", "  ", "a ", "  a  b ", "\n", "a\n b", "<s> hi </s>", "x <|endoftext|> y", "ﬁ Å 日本語 😀", "\x00\x01 a",
           " " * 50, "a" * 3000, "é" * 100, "\r\n\r\n};\r\n", " " * 33 + "a", "don't 'll we'll  x", "a b 　c"]
    parts = ["a", "b", "th", "e", " ", "  ", "ing", "\n", "1", ".", "é", "tion", "日", " the", " of"]
    return out + ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(500)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(len(texts) - i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "x", "y"), (5, texts[-5], "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=token_counts.model_bytes())


def test_pieces_equal_the_library(docs, library):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    got = pieces.encode_pieces(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.ids == library.encode(text[r.doc_id]) and r.round_trip and r.n_tokens == len(r.ids)


def test_workers_keep_the_piece_model_for_later_tasks(docs, scratch, monkeypatch):
    made = scratch / "models"
    made.mkdir()

    class Counted(pieces.PieceModel):
        def __init__(self, *args):
            super().__init__(*args)
            (made / os.urandom(8).hex()).touch()

    monkeypatch.setattr(pieces, "PieceModel", Counted)
    assert len(pieces.encode_pieces(docs.repartition(40)).collect()) == docs.count()
    assert 0 < len(list(made.iterdir())) < 40


@pytest.mark.parametrize("module, model, run", [
    (pieces, "PieceModel", pieces.encode_pieces),
    (token_files, "WordIds", lambda docs: token_files.tokenized(docs, token_files.tokenizer_text())),
])
def test_garbage_collector_skips_learned_words(docs, scratch, monkeypatch, module, model, run):
    class Watched(getattr(module, model)):
        def encode(self, texts):
            visited = any(o is self for o in gc.get_objects())
            (scratch / f"{'visited' if visited else 'skipped'}-{os.urandom(8).hex()}").touch()
            return super().encode(texts)

    monkeypatch.setattr(module, model, Watched)
    assert len(run(docs.repartition(40)).collect()) == docs.count()
    assert list(scratch.glob("skipped-*"))


def test_streamed_search_equals_the_library(texts, library):
    model = pieces.PieceModel(token_counts.model_bytes())
    for t in filter(None, texts):
        found = model.search(pieces.SPACE + t.replace(" ", pieces.SPACE))
        assert [i for p in found for i in model.id_list(p)] == library.encode(t)


def test_search_meets_only_pieces_that_end_at_the_boundary():
    model = pieces.PieceModel(token_counts.model_bytes())
    text = "▁international▁中文\n▁▁▁thinking..."
    state = model.start
    for end in range(1, len(text) + 1):
        state = state[text[end - 1]]
        ending = [text[start:end] for start in range(end - 1) if text[start:end] in model.ids]
        assert [piece for _, piece, _ in state.ending] == ending


def test_token_counts_equal_the_library(docs, library):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, limit=100).collect():
        n = len(library.encode(text[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text[r.doc_id].encode()), n, n > 100)


def test_token_files_give_every_id_back(spark, docs, scratch):
    library = Tokenizer.from_str(token_files.tokenizer_text())
    token_files.write_tokens(docs, str(scratch / "tokens"))
    got = sorted(token_files.read_tokens(spark, str(scratch / "tokens"), ids=True).collect(), key=lambda r: r.start)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        ids = library.encode(text[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.ids, r.start, r.n_tokens) == (ids, at, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_blocks_decode_from_any_checkpoint_and_notice_damage():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_001), 50_000).astype(np.int64)
    coder = ans.Coder(ans.quantized(np.bincount(ids)))
    block = coder.encode(ids)
    step = ans.LANES * ans.CHECKPOINT_ROWS
    assert len(block.offsets) == -(-len(ids) // step) > 1
    for k in range(len(block.offsets)):
        assert (coder.decode(block, k, 1) == ids[k * step:(k + 1) * step]).all()
    damaged = bytearray(block.words)
    damaged[1000] ^= 1
    block.words = bytes(damaged)
    with pytest.raises(ValueError, match="damaged"):
        coder.checked(block)


def test_rare_ids_keep_a_frequency():
    freq = ans.quantized(np.array([10**12, 1, 0, 1, 5]))
    assert freq.sum() == 1 << ans.TABLE_BITS and (freq > 0).tolist() == [True, True, False, True, True]


def exact(vectors, k):
    """Nearest by exact product among usable vectors, ties to smaller ids."""
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids])
    out = {}
    for q in (i for i in ids if i % 20 == 0):
        scores = (matrix * np.array(vectors[q])).sum(axis=1)
        out[q] = [(i, s) for s, i in sorted(((-s, i) for i, s in zip(ids, scores) if i != q))[:k]]
        out[q] = [(i, -s) for i, s in out[q]]
    return out


def test_small_odd_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=6).astype("f4").astype(float).tolist() for i in range(15)} | {20: [1.0] * 6, 21: [1.0] * 6, 22: [1.0] * 6}
    odd = [(100, None, "x"), (101, [0.0] * 6, "x"), (102, [None] + [1.0] * 5, "x"), (103, [float("nan")] * 6, "x"),
           (104, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x"), (20, [1.0] * 6, "x"), (105, [9.0] * 4, "x"), (120, [9.0] * 7, "x")]
    df = spark.createDataFrame([(i, v, "x") for i, v in good.items()] + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in sorted(nearest_vectors.nearest_vectors(df).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == exact(good, 20)
    assert nearest_vectors.nearest_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("radius", [0, 7, 20, 30, 64])
def test_index_ranks_all_codes_within_the_radius(radius):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(3, 8)), 40, axis=0), np.full((1, 8), 1e-3)])
    ids = rng.permutation(len(vectors))
    codes = nearest_vectors.learn_codes(vectors, np.linalg.norm(vectors, axis=1).max(), 20)
    codes.radius = radius
    index = nearest_vectors.MultiIndex(ids, vectors, codes)
    stored = codes.of(vectors)
    for own, query, code in zip(ids, vectors, codes.of(vectors, True)):
        near = np.flatnonzero(np.bitwise_count(stored ^ code).sum(axis=1) <= radius)
        assert index.within(code).tolist() == near.tolist()
        others = near[ids[near] != own]
        others = others if len(others) >= 20 else np.flatnonzero(ids != own)
        scores = (vectors * query).sum(axis=1)
        want = sorted((-scores[i], ids[i]) for i in others)[:20]
        found, products = index.search(own, query, code, 20)
        assert list(zip(-products, found)) == want


def test_recall_of_nearest_vectors(spark):
    df = spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1" / "embeddings.parquet"))
    want = exact({r.vec_id: np.array(r.embedding, float) for r in df.collect()}, 20)
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(df).collect()}
    total = {(q, i) for q, near in want.items() for i, _ in near}
    assert len(found & total) / len(total) >= 0.9
