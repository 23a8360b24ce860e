"""Exact copies, differences between sources and whitened vectors against plain results."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from silokit.llm import divergence, exact_copies, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, item string, bucket string"


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _plain(docs, sql):
    documents = docs.toPandas()  # read by its name
    table = duckdb.sql(sql)
    return Counter(table.fetchall()), table.columns


def _documents(spark):
    """Made-up texts with copies within and across sources, odd texts, repeated rows and missing values."""
    rng = random.Random(3)
    word = lambda: rng.choice(["Korn", "silo", "ÉTÉ", "été", "x2y", "dry", "damp", "ſ"]) + rng.choice(["", "s", "-Ab"])
    texts = [" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(60)] + ["", None, "...", "silo " * 20_000]
    rows = [(i, rng.choice(texts), rng.choice(["de", "en", None]), rng.choice(["a", "b", "c", "", None]), "x", "y") for i in range(400)]
    rows += rows[:5] + [(None, "only without id", "fr", "a", "x", "y")] * 2 + [(1000, "few", "it", s, "x", "y") for s in "ab"]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_copies_equal_sql(spark):
    docs = _documents(spark)
    want, columns = _plain(docs, exact_copies.DOCUMENT_COPIES_SQL)
    assert _rows(exact_copies.copies(docs), columns) == want
    assert exact_copies.copies(docs.limit(0)).count() == 0


def test_texts_of_one_key_are_told_apart_by_their_bytes(spark):
    rows = [(0, 7, text, i, 1) for i, text in enumerate(["a", "b", "a", "c", "b", "a"])] + [(0, 8, "a", 9, 2)]
    found = (spark.createDataFrame(rows, "bucket int, key long, text string, keep_id long, group_size long").coalesce(1)
             .mapInArrow(exact_copies._chains, "bucket int, key long, text_sha256 string, keep_id long, group_size long"))
    assert sorted((r.key, r.keep_id, r.group_size) for r in found.collect()) == [(7, 3, 1), (7, 4, 2), (7, 5, 3), (8, 9, 2)]


def test_directory_splits_only_overfull_buckets():
    sizes = np.array([9, 1, 1, 1, 1, 1, 1, 30])
    found = exact_copies.directory(sizes, 10)
    assert sorted(np.bincount(found, sizes)) == [1, 2, 2, 10, 30]
    for bucket in range(found.max() + 1):
        own = np.flatnonzero(found == bucket)
        assert (np.diff(own) == 1).all() and (sizes[own].sum() <= 10 or len(own) == 1)
    assert exact_copies.directory(sizes, 100).tolist() == [0] * 8


def test_divergence_equals_sql(spark):
    docs = _documents(spark)
    want, columns = _plain(docs, divergence.SOURCE_DIVERGENCE_SQL)
    found = divergence.divergence(docs)
    assert _rows(found, columns) == want and found.where("part = 'term'").count() > 10
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_shares_of_very_frequent_terms(spark):
    count = spark.range(1).select(F.lit(3 * 10 ** 12).alias("n"), F.lit(7 * 10 ** 12).alias("size"), F.lit(5).alias("terms"))
    assert count.select(divergence.share("n", "size", "terms")).first()[0] == 1 + 10 ** 9 * (3 * 10 ** 12 + 2) // (7 * 10 ** 12 + 10)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    good = np.round(rng.normal(size=(300, 4)) @ rng.normal(size=(4, 6)), 3).tolist()  # of rank 4, but for rounding
    good += [good[0]] * 150
    bad = [None, [], [1.0] * 5, [float("nan")] * 6, [None] * 6, [1.0] * 5 + [float("inf")]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(good + bad)], "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(whitening.stepped(vectors), 3).toPandas()
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for k in (1, 2, 3):
        one = found[found.component == k].sort_values("vec_id")
        assert one.vec_id.tolist() == list(range(450)) and set(one.n) == {450}
        want = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want @ one.whitened)
        assert one.whitened.to_numpy() == pytest.approx(sign * want, abs=1e-9)
        assert one.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
        assert one.deviation.tolist() == ((450 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(whitening.stepped(vectors)).count() == 0


def test_very_large_entries(spark):
    vectors = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(whitening.stepped(vectors), 1).collect()
    assert len(found) == 3 and all(r.deviation is None or r.deviation >= 0 for r in found)
