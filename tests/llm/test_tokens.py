"""Token operators against the public tokenizer libraries, and exact round trips."""

import os
import random

import pytest
import tiktoken

from tickerlake.llm import byte_bpe, queries, token_counts

# Made-up texts: odd white space, contractions, special strings, long runs, other scripts.
ODD = [None, "", " ", "it's  a\ttest\n\n", "IT'S Σ ΌΣΟΣ İ", "a\x1cb\x85c\xa0 d", "=" * 3000, "漢字かな 😀👩‍👧", "<|endoftext|> x <|startoftext|>", "x" * 5000, "ﬁ Å é"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    return ODD + ["".join(r.choice("abcdeinorst '=\n19é") for _ in range(r.randint(1, 80))) for _ in range(300)]


@pytest.fixture(scope="module")
def ranks_path():
    return queries.tokenizer_file(queries.BYTE_BPE)


def test_encoding_equals_the_public_library_and_decodes_exactly(spark, texts, ranks_path):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "id long, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_edits_recompute_to_the_same_table(ranks_path):
    encoder, r = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(ranks_path)), random.Random(5)
    text = lambda n: "".join(r.choice("abcdeinorst =") for _ in range(r.randint(0, n))).encode()
    for _ in range(200):
        old, new = text(900), text(9)
        start = r.randint(0, len(old))
        end = min(len(old), start + r.randint(0, 9))
        changed, table = encoder.edit(old, encoder.table(old), start, end, new)
        assert changed == old[:start] + new + old[end:] and table == encoder.table(changed)


def test_counts_equal_the_public_library(spark, texts):
    path = queries.tokenizer_file(queries.WORD_BPE)
    library = token_counts.WordCounter(path).tokenizer
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    counts = {r.id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_no_rows_give_no_rows(spark, ranks_path):
    empty = spark.createDataFrame([], "text string")
    assert byte_bpe.encode(empty, ranks_path).count() == 0
    assert token_counts.count_tokens(empty, os.path.join(os.path.dirname(ranks_path), queries.WORD_BPE)).count() == 0
