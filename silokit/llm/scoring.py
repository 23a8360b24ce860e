"""Stupid-backoff scores of documents under the n-gram model of all the others.

The probability of a word after the words before it is the share of its n-gram among those of its
context; an n-gram that no other document has falls back on the next shorter one, at a discount.

Documents are dealt into batches. Each batch asks for the counts of its different n-grams once,
hashed into the parts of the count table; each part adds up its n-grams over all batches and
answers; and each batch joins the answers to its documents' n-grams and sums them up. A frequent
n-gram so moves once for a batch, not once for each place, and no part or batch grows with the
corpus. Hashes move in order, as the steps between them, and answers as the counts in other batches,
which are mostly 0; both take much less room than whole numbers. Hashes have as many bits as keep the
chance that an n-gram takes another's count below one in a million, so they grow with the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.tables import read
from silokit.llm.words import runs, word_hashes

ORDER, DISCOUNT = 3, 0.4
BATCH_CHARS = 8_000_000
#: Bits of a hash beyond those that number the characters of the corpus.
SPARE_BITS = 20


def _grams(words: np.ndarray, order: int, bits: int) -> list[np.ndarray]:
    """Hashes of the n-grams of n = 0, 1, ... words; the empty one stands before every word."""
    return [runs(words, n)[:len(words)] >> np.uint64(64 - bits) for n in range(order + 1)]


def _different(batch: pd.DataFrame, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    grams = [g for words in batch["words"] for g in _grams(words, order, bits)]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)


def _steps(ordered: np.ndarray, start: np.uint64) -> bytes:
    """Ascending numbers from ``start`` on as their steps, each in as many bytes as the largest needs.

    Only the highest bytes are compressed: they are mostly small, and the others are random.
    """
    steps = np.diff(ordered, prepend=start).astype("<u8")
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    *low, high = steps.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + len(steps).to_bytes(4, "little") + b"".join(x.tobytes() for x in low) + zlib.compress(high.tobytes(), 1)


def _from_steps(data: bytes, start: np.uint64) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:5], "little")
    end = 5 + (width - 1) * n
    steps = np.zeros((n, 8), np.uint8)
    steps[:, :width] = np.frombuffer(data[5:end] + zlib.decompress(data[end:]), np.uint8).reshape(width, n).T
    return start + np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def log_scores(words: np.ndarray, order: int, bits: int, count) -> np.ndarray:
    """Natural logarithm of each word's score; ``count`` gives the n-grams' counts in all documents.

    The document's own n-grams are taken off. A word that no other document has scores as if one
    had it once.
    """
    others = []
    for g in _grams(words, order, bits):
        _, which, own = np.unique(g, return_inverse=True, return_counts=True)
        others.append(np.maximum(count(g) - own[which], 0))
    total = max(1, int(others[0][0])) if len(words) else 1
    score = np.log(np.maximum(others[1], 1) / total)
    for n in range(2, order + 1):
        seen, context = others[n], others[n - 1][:len(others[n])]
        score += np.log(DISCOUNT)
        score[:n - 1] -= np.log(DISCOUNT)  # the first words have no longer n-gram
        hit = np.flatnonzero(seen > 0)
        score[hit + n - 1] = np.log(seen[hit] / np.maximum(context[hit], seen[hit]))
    return score


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` (mean logarithm per word) of every row of ``docs``.

    Null texts and texts without words have a null score. Repeated rows count as documents of
    their own. Other columns are left out.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, bits = 1 + chars // BATCH_CHARS, min(64, chars.bit_length() + SPARE_BITS)
    batches = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("batch"))
               .repartition(parts, "batch").select("batch", "doc_id", word_hashes(F.col("text")).alias("words")))

    def start(part: int) -> np.uint64:
        return np.uint64((int(part) << bits) // parts)

    def ask(batch: pd.DataFrame) -> pd.DataFrame:
        grams, counts = _different(batch, order, bits)
        edges = [*np.searchsorted(grams, np.array([start(p) for p in range(parts)], np.uint64)), len(grams)]
        rows = [(p, int(batch["batch"].iloc[0]), _steps(grams[a:b], start(p)), zlib.compress(counts[a:b].astype(np.uint32), 1))
                for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pd.DataFrame(rows, columns=["part", "batch", "grams", "counts"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        grams = [_from_steps(g, start(p)) for p, g in zip(part["part"], part["grams"])]
        own = np.frombuffer(b"".join(map(zlib.decompress, part["counts"])), np.uint32)
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        others = np.bincount(which, own)[which].astype(np.int64) - own
        ends = np.cumsum([len(g) for g in grams])[:-1]
        return pd.DataFrame({"batch": part["batch"], "part": part["part"],
                             "counts": [zlib.compress(t, 1) for t in np.split(others, ends)]})

    def join(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams, own = _different(batch, order, bits)
        total = own + np.frombuffer(b"".join(map(zlib.decompress, answers.sort_values("part")["counts"])), np.int64)
        scores = [log_scores(w, order, bits, lambda g: total[np.searchsorted(grams, g)]).mean() if len(w) else None
                  for w in batch["words"]]
        return pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": batch["words"].str.len(),
                             "score": pd.array(scores, "Float64")})

    counts = (batches.groupBy("batch").applyInPandas(ask, "part int, batch int, grams binary, counts binary")
              .groupBy("part").applyInPandas(answer, "batch int, part int, counts binary"))
    return (batches.groupBy("batch").cogroup(counts.groupBy("batch"))
            .applyInPandas(join, "doc_id long, n_words long, score double"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under the trigram model of all the others."""
    return score(read(spark, folder, "documents"))
