"""Near-duplicate documents by order MinHash.

A text's k-mers are its runs of five words, each labelled with how often it has occurred before,
so that all are different. A sketch takes the few k-mers with the smallest hashes and keeps them in
the order of the text; texts share a sketch only if they share these k-mers in that order, as texts
at a small edit distance mostly do. Each text has several sketches, every one in a short and a long
form.

Texts with a common sketch are not paired with each other but each with the first of them, which
keeps the pairs linear in the texts. Where many texts follow one template, that first text is mostly
a stranger to the others. So all texts that were compared are grouped once more, by what is left of
them without the k-mers of the texts they were compared with: by every single k-mer left, and by
sketches of these. Near-duplicates meet there in the k-mers that only they have.

Candidates are verified by a banded alignment: the longest run of common k-mers that stand in the
same order in both texts, within the band that the similarity allows. Verified pairs are joined to
classes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silokit.llm.bpe import list_parts
from silokit.llm.graph import components
from silokit.llm.tables import read, stored
from silokit.llm.words import mixed, runs, word_hashes

WORDS, SIMILARITY = 5, 0.8
SKETCHES, SHORT, LONG = 16, 3, 5
_SEEDS = np.random.default_rng(11).integers(1, 2 ** 63, SKETCHES, dtype=np.uint64)


def kmers(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words (all words, if fewer), different for each occurrence."""
    h = runs(words, min(WORDS, len(words)))
    n = len(h)
    order = np.argsort(h, kind="stable")
    new = np.concatenate([[True], h[order][1:] != h[order][:-1]])
    if not new.all():
        place = np.arange(n)
        seen = np.empty(n, np.uint64)
        seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        h = np.where(seen > 0, mixed(h + seen), h)
    return h


def sketches(h: np.ndarray) -> np.ndarray:
    """Keys of a text's sketches, in their short and long forms, from its k-mers."""
    ranks = mixed(h[None, :] ^ _SEEDS[:, None])
    least = np.argpartition(ranks, LONG, axis=1)[:, :LONG] if len(h) > LONG else np.tile(np.arange(len(h)), (SKETCHES, 1))
    least = np.take_along_axis(least, np.argsort(np.take_along_axis(ranks, least, 1), axis=1), 1)
    keys = []
    for size in (SHORT, LONG):
        key = _SEEDS + np.uint64(size)
        for column in h[np.sort(least[:, :size], axis=1)].T:
            key = mixed(key + column)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two texts' k-mers that stand in the same order in both, within the band."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - SIMILARITY) * max(len(a), len(b))
    j = j[near][np.argsort(i[near])]
    common = len(j)
    if common < SIMILARITY * max(len(a), len(b)):
        return common / (len(a) + len(b) - common)
    if not (np.diff(j) > 0).all():
        ends: list[int] = []  # ends[n]: the smallest end of an ordered run of n + 1 k-mers
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at:at + 1] = [x]
        common = len(ends)
    return common / (len(a) + len(b) - common)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sketches(words: pa.Array) -> pa.Array:
    flat, bounds = list_parts(words)
    none = np.zeros(0, np.int64)
    keys = [sketches(kmers(flat[a:b])) if a < b else none for a, b in zip(bounds, bounds[1:])]
    ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([none, *keys]))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _rest_keys(rest: pa.Array) -> pa.Array:
    """The k-mers left of each text, and the keys of their sketches."""
    flat, bounds = list_parts(rest)
    keys = [np.concatenate([h, sketches(h.view(np.uint64))]) if len(h) else h
            for h in (flat[a:b] for a, b in zip(bounds, bounds[1:]))]
    return pa.array(keys, pa.list_(pa.int64()))


@F.arrow_udf(T.StructType().add("similarity", T.DoubleType()).add("rest", T.ArrayType(T.LongType())))
def _comparison(first: pa.Array, second: pa.Array) -> pa.Array:
    """Similarity of two texts, and the k-mers of the second that the first does not have."""
    (a, at), (b, bt) = list_parts(first), list_parts(second)
    scores, rests = [], []
    for s, t, u, v in zip(at, at[1:], bt, bt[1:]):
        x, y = kmers(a[s:t]), kmers(b[u:v])
        scores.append(similarity(x, y))
        rests.append(y[~np.isin(y, x)].view(np.int64))
    return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(rests, pa.list_(pa.int64()))],
                                      ["similarity", "rest"])


def _pairs(keys: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of the first text of each ``key`` with every other text of that key."""
    groups = keys.groupBy("key").agg(F.min("text_id").alias("a"), F.max("text_id").alias("z")).where("a < z").select("key", "a")
    return keys.join(groups, "key").where("a < text_id").select("a", F.col("text_id").alias("b")).distinct()


def _compared(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs with their ``similarity``, and the k-mers of ``b`` that ``a`` does not have (``rest``)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    chosen = (rows.join(wanted, "text_id").groupBy("text_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("r"))
              .select("text_id", "r.*"))
    texts = (docs.select("text", F.xxhash64("text").alias("text_hash"), F.col("doc_id").alias("_id"))
             .join(chosen, "text_hash").where(F.col("_id").eqNullSafe(F.col("doc_id"))).select("text_id", "text"))
    first = texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b"))
    found = _comparison(word_hashes(F.col("text_a")), word_hashes(F.col("text_b")))
    return stored(pairs.join(second, "b").join(first, "a").select("a", "b", found.alias("found")).select("a", "b", "found.*"),
                  "compared")


def _verified(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different texts that are near-duplicates."""
    pairs = stored(_pairs(rows.select("text_id", F.explode("sketches").alias("key"))), "pairs")
    once = _compared(docs, rows, pairs)
    rest = F.reduce(F.collect_list("rest"), F.lit(None).cast("array<bigint>"),
                    lambda left, new: F.coalesce(F.array_intersect(left, new), new))
    left = once.groupBy(F.col("b").alias("text_id")).agg(rest.alias("rest"))
    keys = stored(left.select("text_id", F.explode(_rest_keys("rest")).alias("key")), "rest-keys")
    sizes = rows.select("text_id", "n_kmers").distinct()
    a, b = (sizes.select(F.col("text_id").alias(x), F.col("n_kmers").alias(f"n_{x}")) for x in "ab")
    # texts of too different lengths cannot be near-duplicates
    more = (_pairs(keys).join(pairs, ["a", "b"], "left_anti").join(a, "a").join(b, "b")
            .where(F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")).select("a", "b"))
    again = _compared(docs, rows, stored(more, "pairs"))
    return once.union(again).where(F.col("similarity") >= SIMILARITY).select("a", "b").distinct()


def classes(docs: DataFrame) -> DataFrame:
    """Class of every row of (``doc_id``, ``text``): (``doc_id``, ``text_hash``, ``group_id``).

    ``group_id`` is the smallest ``doc_id`` of the class. Texts of the same words are one class;
    null texts and texts without words are in the class of the empty text. Repeated rows each give
    a row; a class whose rows all lack a ``doc_id`` has a null ``group_id``.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    rows = stored(words.select("doc_id", "text_hash", F.xxhash64("words").alias("text_id"),
                               F.greatest(F.size("words") - WORDS + 1, F.lit(1)).alias("n_kmers"),
                               _sketches("words").alias("sketches")), "sketches")
    roots = components(_verified(docs, rows))
    ids = rows.groupBy("text_id").agg(F.min("doc_id").alias("first"))
    named = stored(ids.join(roots, ids["text_id"] == roots["node"], "left")
                   .select("text_id", "first", F.coalesce("root", "text_id").alias("root")), "classes")
    least = named.groupBy("root").agg(F.min("first").alias("group_id"))
    return (rows.select("doc_id", "text_hash", "text_id").join(named.join(least, "root").select("text_id", "group_id"), "text_id")
            .select("doc_id", "text_hash", "group_id"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest ``doc_id``, of several such any."""
    found = classes(docs)
    first = (found.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).groupBy("group_id")
             .agg(F.min("text_hash").alias("text_hash")))
    same = docs["doc_id"].eqNullSafe(first["group_id"]) & (F.xxhash64(docs["text"]) == first["text_hash"])
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(read(spark, folder, "documents")).select("doc_id", "group_id")
