"""Cost-balanced packing of tokenised documents into training sequences.

A piece of n tokens costs ``n + n * n / SPAN``: a linear part and the attention within the piece.
The documents of a group are taken in descending length and each goes to the sequence of lowest cost that has
tokens left; what does not fit goes on to the next such sequence. The group's sequences hold
exactly its tokens: as many full ones as possible, and for the rest some whose lengths are powers
of two, which need no padding either. Neighbouring documents of a task are packed in groups of
about a million tokens, so nothing is shuffled and memory is bounded by the group.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm import bpe
from silokit.llm.tables import read

SEQUENCE_TOKENS = 1024
#: Length at which the attention within a piece costs as much as the rest.
SPAN = 1024
#: Tokens of the documents that are packed together.
GROUP_TOKENS = 1 << 20
#: The id that ends each document.
END_ID = 0


def capacities(total: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences that hold ``total`` tokens without padding."""
    full, rest = divmod(total, most)
    return [most] * full + [1 << k for k in range(rest.bit_length()) if rest >> k & 1]


def assign(sizes: list[int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of documents of these sizes."""
    room = capacities(sum(sizes), most)
    heap = [(0.0, -size, k) for k, size in enumerate(room)]
    heapq.heapify(heap)
    used, pieces = [0] * len(room), []
    for doc in sorted(range(len(sizes)), key=lambda d: (-sizes[d], d)):
        start = 0
        while start < sizes[doc]:
            cost, _, k = heapq.heappop(heap)
            n = min(room[k] - used[k], sizes[doc] - start)
            pieces.append((doc, start, n, k, used[k]))
            used[k] += n
            start += n
            if used[k] < room[k]:
                heapq.heappush(heap, (cost + n + n * n / SPAN, used[k] - room[k], k))
    return pieces


def pack(tokens: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of sequences from rows (``doc_id``, ``token_ids``); other columns are left out.

    Every id lies in exactly one piece. A document without ids gives no piece; rows with the same
    ``doc_id`` are packed separately. ``sequence_id`` is unique over the whole result.
    """
    def batches(rows):
        sequence = TaskContext.get().partitionId() << 40
        for batch in rows:
            flat, bounds = bpe.list_parts(batch.column("token_ids"))
            for first, last in bpe.slices(np.diff(bounds), GROUP_TOKENS):
                sizes = np.diff(bounds[first:last + 1])
                if not sizes.any():
                    continue
                doc, start, length, seq, offset = np.array(assign(sizes.tolist(), most), np.int64).T
                ids = bpe.gather(flat, bounds[first + doc] + start, length)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + doc)), pa.array(start), pa.array(length),
                    pa.array(sizes[doc]), pa.array(seq + sequence), pa.array(offset),
                    pa.ListArray.from_arrays(ends, ids.astype(np.int32))],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
                sequence += int(seq.max()) + 1

    return tokens.select("doc_id", "token_ids").mapInArrow(
        batches, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                 "offset long, token_ids array<int>")


def tokenised(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids``: the text's ids (null text: none), then the end id."""
    ids = bpe.encode(F.col("text"), path or bpe.default_vocabulary(), END_ID)
    return docs.select("doc_id", ids.alias("token_ids"))


def packed_pieces(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a CRC-32 of its ids
    (little-endian unsigned 32-bit)."""
    @F.arrow_udf("long")
    def ids_crc32(lists: pa.Array) -> pa.Array:
        flat, bounds = bpe.list_parts(lists)
        return pa.array([zlib.crc32(flat[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:])],
                        pa.int64())

    pieces = pack(tokenised(read(spark, folder, "documents"), path))
    return pieces.select("doc_id", "start", "length", ids_crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
