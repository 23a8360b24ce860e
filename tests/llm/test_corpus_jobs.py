"""Near-duplicates, scores, chat formatting, archives and neighbours against brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from silokit.llm import chat, near_duplicates, neighbours, scoring, warc
from silokit.llm.graph import components
from silokit.llm.tables import shared_folder


def _texts(rng, n, words):
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words)) for _ in range(n)]


def test_classes_equal_brute_force(spark):
    rng = random.Random(2)
    rows, base = [], _texts(rng, 30, 200)
    for text in base:
        rows.append(text)
        for changes in (0, 1, 2, 3, 12):  # the last is too far from the text
            words = text.split()
            for k in rng.sample(range(200), changes):
                words[k] = "changed" + str(rng.random())
            rows.append(" ".join(words).upper() + "!")
    passage = _texts(rng, 1, 60)[0]
    rows += [f"{t} {passage}" for t in _texts(rng, 60, 150)] + [None, "", "...", "three short words", "Three short words."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, group_id int")
    got = {r.doc_id: r.group_id for r in near_duplicates.classes(docs).collect()}
    def grams(t):
        w = (t or "").lower().replace("!", "").replace("0.", "0 ").replace(".", "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    sets, root = [grams(t) for t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    assert got == dict(enumerate(root))
    assert sorted(r.doc_id for r in near_duplicates.deduplicated(docs.union(docs)).collect()) == sorted(set(root))


@pytest.mark.parametrize("common", [170, 175])  # of 200 k-mers, so that strangers have a similarity of 0.74 or 0.78
def test_twins_in_a_family_of_one_template(spark, common):
    rng, rows = random.Random(5), []
    template, twins = _texts(rng, 1, common + 4)[0], 150
    for _ in range(twins):
        both = _texts(rng, 1, 180 - common)[0]  # with these, twins share 180 k-mers
        rows += [f"{template} {both} {own}" for own in _texts(rng, 2, 20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(2 * twins)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 103: 100}


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BATCH_CHARS", 400)  # several batches and parts
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "of", "a", *(f"w{i}" for i in range(30))], k=rng.randint(1, 40))) for _ in range(60)]
    texts += [texts[0], None, "", "unheard"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = [[Counter(zip(*((t or "").split()[k:] for k in range(n)))) for n in (1, 2, 3)] for t in texts]
    all_1, all_2, all_3 = (sum((c[k] for c in counts), Counter()) for k in (0, 1, 2))
    for r in scoring.score(docs).collect():
        words, (own_1, own_2, own_3) = (texts[r.doc_id] or "").split(), counts[r.doc_id]
        total, want = sum(all_1.values()) - len(words), []
        for i, w in enumerate(words):
            pair = (words[i - 1], w)
            seen = all_2[pair] - own_2[pair] if i else 0
            three = tuple(words[i - 2:i + 1]) if i > 1 else None
            longest = all_3[three] - own_3[three] if three else 0
            discount = 0.4 if i > 1 else 1
            if longest:
                want.append(math.log(longest / (all_2[three[:2]] - own_2[three[:2]])))
            elif seen:
                want.append(math.log(discount * seen / max(seen, all_1[pair[:1]] - own_1[pair[:1]])))
            else:
                want.append(math.log(discount * (0.4 if i else 1) * max(1, all_1[(w,)] - own_1[(w,)]) / total))
        assert r.n_words == len(words)
        assert r.score is None if not words else math.isclose(r.score, sum(want) / len(want), rel_tol=1e-9)


def test_conversations_are_read_back(spark):
    # invented turns, with control strings in texts and roles
    odd = "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|> <\\\\/s> \\ $1 <<SYS>>"
    rows = [(1, 0, "user", "hi", 9), (1, 1, "assistant", odd, 9), (2, 1, "assistant", "first", 9), (2, 0, "user", None, 9), (2, 2, None, odd, 9),
            (3, 0, "us<|im_sep|>er", "", 9), (None, 0, "user", "x", 9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: False, None: False}
    for conv, r in got.items():
        own = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        plain = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(plain.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[1].count("<|im_end|>") == 2 and "</s>" not in text[1] and "[INST]" not in text[1]


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    html = ["<p>é</p>", None, "", "x" * 2500, "<p>é</p>", "😀" * 999, "WARC/1.1\r\n\r\n" * 200]
    rows = [(i, f"http://a.example/{i} b\r\n", t, b"") for i, t in enumerate(html)] + [(0, None, html[0], b"")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, data binary")
    back = warc.read_archives(warc.write(warc.chunks(pages), shared_folder(spark, "warc")), most=1000).collect()
    last = sorted((r for r in back if r.last), key=lambda r: r.page_id)
    assert [r.page_id for r in last] == [0, 0, *range(1, len(html))]
    first = {}
    for r in last:
        data = (html[r.page_id] or "").encode()
        source = first.setdefault(data, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if source == r.page_id else ("revisit", source))
    parts = sorted((r.chunk, bytes(r.data)) for r in back if r.page_id == 5)
    assert len(parts) == 4 and b"".join(d for _, d in parts).decode() == html[5]


@pytest.mark.parametrize("groups", [0, 12])
def test_neighbours_recall(spark, monkeypatch, groups):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 32)) if not groups else rng.normal(size=(groups, 32))[rng.integers(0, groups, 2000)] + 0.1 * rng.normal(size=(2000, 32))
    x[:300] = x[0]  # a hot group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] + [1.0] * 31), (None, x[0].tolist()), (7, x[7].tolist())]
    vectors = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert vectors.count() == 2000
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")).collect():
        assert math.isclose(r.score, float(x[r.query_id] @ x[r.vec_id]), rel_tol=1e-9, abs_tol=1e-9)
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 2000, 20):
        score = (x * x[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(2000), -score)) if i != q][:20]
        assert sorted(got[q]) == list(range(1, 21))
        hits += len(set(want) & set(got[q].values()))
        if q < 300:
            assert [got[q][k] for k in range(1, 21)] == want
    assert hits >= 0.9 * 2000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.classes(docs).count() == near_duplicates.deduplicated(docs).count() == scoring.score(docs).count() == 0
    vectors = neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert neighbours.nearest(vectors, vectors.withColumnRenamed("vec_id", "query_id")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_conversations(turns)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write(warc.chunks(pages), shared_folder(spark, "warc"))).count() == 0


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > 0


@pytest.mark.parametrize("n", [5, 15, 21])
def test_small_tables_give_all_neighbours(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(n, 64)).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(vectors, vectors.withColumnRenamed("vec_id", "query_id")).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [n - 1] * n
