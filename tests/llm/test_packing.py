"""Packed sequences against the tokenizer library, on small made-up texts."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import packing, queries

# Made-up texts: white space and marks of many kinds, special strings, capitals with odd lower cases.
PARTS = ["a", "\x01", "S", "'s", "'RE", ".", ",", "!", " ", " ", "\n", "\t", "́", "̇", "I", "İ", "Σ", "é", "1", "漢", "\x1c", "\xa0", "<|endoftext|>", "<|ENDOFTEXT|>", "K"]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.WORD_BPE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_pieces_hold_every_token_once_and_fill_sequences_without_gaps(spark, path, library):
    r = random.Random(1)
    texts = ["".join(r.choices(PARTS, k=r.randint(0, 120))) for _ in range(600)] + [None, "", "word " * 500, "x" * 3000]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(40)
    packed = packing.pack(docs, path, capacity=128, end=1).collect()
    whole, sequences = {}, {}
    for p in packed:
        assert 0 < len(p.token_ids) <= 128
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.token_ids)))
        if p.doc_id is not None and p.doc_id != 5:
            whole.setdefault(p.doc_id, {})[p.start] = (p.piece, p.token_ids)
    for i, text in enumerate(texts):
        if i % 7 and i != 5:
            expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert whole[i] == {s: (n, expected[s : s + 128]) for n, s in enumerate(range(0, len(expected), 128))}
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 128
    tokens = sum(len(p.token_ids) for p in packed)
    assert tokens == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert len(sequences) <= 1.1 * tokens / 128


def test_the_tightest_space_is_chosen_and_the_fullest_sequence_closes():
    r, bins, free = random.Random(2), packing.OpenSequences(50, limit=5), []
    for n in range(3000):
        size = r.randint(1, 50)
        space = min((s for s in free if s >= size), default=50)
        if space in free:
            free.remove(space)
        closes = space - size if space == size else None
        if closes is None:
            free.append(space - size)
            if len(free) > 5:
                closes = min(free)
                free.remove(closes)
        closed = bins.add(packing.Piece(n, 0, 0, np.zeros(size, np.int32)))
        assert closes == (None if closed is None else 50 - sum(len(p.ids) for p in closed))
        assert sorted(free) == [s for s, held in enumerate(bins.held) for _ in held]


def test_null_texts_without_an_end_id_and_no_rows_give_no_pieces(spark, path):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert packing.pack(docs, path).count() == 0
    assert packing.pack(docs.limit(0), path, end=1).count() == 0


def test_checksums_are_those_of_the_ids(spark, sf001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.packed_sequences(spark, sf001).where(F.col("start") == 0).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows[:50]:
        ids = [*library.encode(docs[r.doc_id], add_special_tokens=False).ids, 1][: r.length]
        assert r.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
