"""Packed sequences against the tokenizer's own ids, and hard negatives against all inner products."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from invented_corpus import corpus, no_documents, texts

from airspace.llm import packing, queries
from airspace.llm.hard_negatives import PackedVectors


def expected_ids(text):
    from tokenizers import Tokenizer

    usual = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return usual.encode(text or "", add_special_tokens=False).ids + [1]


def test_every_token_lies_in_one_full_sequence(spark, corpus, texts):
    rows = queries.packed_sequences(spark, corpus).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_document[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        ids, at = expected_ids(text), 0
        for r in sorted(of_document[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for own in of_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) == own[0].window <= 2048 and own[0].window & (own[0].window - 1) == 0


def test_no_documents_make_no_sequences(spark, no_documents):
    assert queries.packed_sequences(spark, no_documents).count() == 0


def test_documents_go_to_their_tier_and_few_are_cut():
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 3000, 2000).tolist()
    packed = list(packing.pack_pieces(((i, bytes(4 * n)) for i, n in enumerate(lengths)), [2048, 1024, 512, 256]))
    assert sum(window for window, _ in packed) == sum(lengths)
    assert all(sum(p.length for p in pieces) == window for window, pieces in packed)
    assert sum(len(pieces) for _, pieces in packed) < len(lengths) + 1.5 * len(packed)
    assert sum(window < 256 for window, _ in packed) <= 8


def test_steps_have_equally_many_tokens(spark):
    rows = [(part << 40 | n, 0, 4 if n % 2 else 2, n // 2) for part in range(3) for n in range(7 + part)]
    pieces = spark.createDataFrame(rows, "sequence_id long, offset long, window int, place long")
    steps = defaultdict(int)
    for r in packing.balance_steps(pieces, step_tokens=8).collect():
        steps[r.window, r.step] += r.window
    assert all(tokens == 8 or (window, step + 1) not in steps for (window, step), tokens in steps.items())
    assert sum(steps.values()) == sum(r[2] for r in rows)


@pytest.mark.parametrize("largest", [0, 1, 300, 2**20, 2**28])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    anchors, vectors = (draw.integers(-largest, largest + 1, (n, 24)) for n in (5, 43))
    assert (PackedVectors(vectors, largest).scores(anchors) == anchors @ vectors.T).all()


def plain_negatives(rows):
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = (label + 1) % 10 if vec_id % 7 == 0 else label, np.floor(256 * np.array(vector)).astype(int)
    for anchor in (i for i in usable if i % 50 == 0):
        label, own = usable[anchor]
        ranked = sorted((-int(own @ v), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            hard = [x for x in ranked if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score]
            for rank, (negative_score, negative, _) in enumerate(hard[:3], 1):
                yield anchor, positive, rank, negative, -score, -negative_score


def test_hard_negatives_are_those_of_all_products(spark, tmp_path):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=16)
    rows = [(i, (centre + draw.normal(size=16)).round(1).tolist(), int(draw.integers(4))) for i in range(320)]
    rows[100:104] = [(i, rows[50][1], i % 3) for i in range(100, 104)]
    rows[150], rows[7], rows[8], rows[9] = (150, None, 1), (7, [float("nan")] * 16, 1), (8, [None] + [1.0] * 15, 1), (9, rows[3][1], None)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = [tuple(r) for r in queries.mined_negatives(spark, str(tmp_path)).collect()]
    expected = sorted(plain_negatives(rows))
    assert sorted(found) == expected and len(expected) > 50


def test_no_vectors_give_no_negatives(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.mined_negatives(spark, str(tmp_path)).count() == 0
