"""BPE and packing against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silokit.llm import bpe, packing

PIECES = ["'s", "'", "'re", " ", "  ", "\n", "\t", " ", " ", "　", "é", "日本", "a", "B", "1", "!", "<|endoftext|>",
          "<|", "|>", "“", "—", "x́", "😀", "\x00", "\x1c", "\x85", "ll", "'ll", ".", "word", " word"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [None, "", "word " * 30_000, *("".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000))]
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, ids int")


def test_ids_and_texts_equal_the_library(docs):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    rows = docs.select("text", bpe.encode(F.col("text"), path).alias("e")).withColumn("d", bpe.decode(F.col("e"), path)).collect()
    assert len(rows) == docs.count()
    for r, want in zip(rows, library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)):
        assert r.e == want.ids and r.d == (r.text or "") == library.decode(want.ids, skip_special_tokens=False)


def test_pieces_cover_all_ids_without_padding(docs):
    tokens = {r.doc_id: r.token_ids for r in packing.tokenised(docs).collect()}
    pieces = packing.pack(packing.tokenised(docs)).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.length == len(p.token_ids) and p.doc_tokens == len(tokens[p.doc_id])
        found[p.doc_id] += p.token_ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == tokens
    for spans in sequences.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= packing.SEQUENCE_TOKENS and ends & (ends - 1) == 0


def test_costs_are_balanced():
    rng = random.Random(1)
    sizes = [rng.randint(1, 900) for _ in range(2000)]
    cost = {}
    for _, _, n, sequence, _ in packing.assign(sizes):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / packing.SPAN
    full = sorted(cost.values())[10:]
    assert full[-1] <= 1.6 * full[len(full) // 2]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenised(none)).count() == 0
