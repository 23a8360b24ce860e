"""Documents whose texts are exactly equal, found by an extendible-hash index on shared files.

A text's key is a 64-bit hash. The directory divides all keys into ranges, one for each bucket: it
begins with a single bucket, and wherever a bucket holds too much text it is split in two, the
directory doubling when it has no slot left to tell the halves apart. Each bucket belongs to one
task, which reads its entries in the order of their keys, chains the different texts of one key and
compares their bytes. So it holds one chain at a time, never a bucket.

Equal texts that are read together become one entry before they move, so that a text with very
many copies does not fill its owner's input.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.bpe import slices
from silokit.llm.tables import read, shared_folder, stored

#: Leading bits of a key that the directory can tell apart, and bytes of text that fill a bucket.
DIRECTORY_BITS, BUCKET_BYTES = 16, 64 << 20
SLICE_BYTES = 16 << 20


def directory(sizes: np.ndarray, most: int = BUCKET_BYTES) -> np.ndarray:
    """Bucket of every range of keys, from the bytes of text in each; there are 2 ** n ranges.

    A range that is too full by itself keeps a bucket of its own.
    """
    slots, depths = np.zeros(1, np.int64), [0]  # the bucket of each slot, and how often it was split
    while True:
        filled = np.bincount(slots, sizes.reshape(len(slots), -1).sum(axis=1), len(depths))
        full = [b for b in np.flatnonzero(filled > most) if 1 << depths[b] < len(sizes)]
        if not full:
            return np.repeat(slots, len(sizes) // len(slots))
        if any(1 << depths[b] == len(slots) for b in full):
            slots = np.repeat(slots, 2)
        for b in full:
            own = np.flatnonzero(slots == b)
            slots[own[len(own) // 2:]] = len(depths)
            depths[b] += 1
            depths.append(depths[b])


def _entries(buckets: np.ndarray):
    """One entry for equal texts of a batch, with the bucket of its key."""
    shift = np.uint64(64 - (len(buckets).bit_length() - 1))

    def entries(batches):
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column("text")).to_numpy(), SLICE_BYTES):
                found = (pa.table(batch.slice(a, b - a)).group_by("text", use_threads=False)
                         .aggregate([("key", "min"), ("doc_id", "max"), ("doc_id", "count", pc.CountOptions("all"))]))
                found = found.rename_columns({"key_min": "key", "doc_id_max": "keep_id", "doc_id_count": "group_size"})
                key = found.column("key").to_numpy().view(np.uint64)
                cell = key >> shift if len(buckets) > 1 else np.zeros(len(key), np.int64)
                found = found.append_column("bucket", pa.array(buckets[cell].astype(np.int32)))
                yield from found.select(["bucket", "key", "text", "keep_id", "group_size"]).to_batches()
    return entries


def _chains(batches):
    """The different texts among entries that come in the order of their keys."""
    names = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
    types = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    last, chain = None, []  # the key at hand, and its texts with their largest id and number

    def rows(entries):
        digests = [(*at, hashlib.sha256(text.encode()).hexdigest(), keep, n) for at, text, keep, n in entries]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*digests) if digests else [()] * 5, types)], names)

    for batch in batches:
        done = []
        for bucket, key, text, keep, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, key) != last:
                done += chain
                last, chain = (bucket, key), []
            same = next((entry for entry in chain if entry[1] == text), None)
            if same is None:
                chain.append([last, text, keep, n])
            else:
                same[2] = max((x for x in (same[2], keep) if x is not None), default=None)
                same[3] += n
        yield rows(done)
    yield rows(chain)


def index(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The index of the texts of ``docs``, written by bucket: one row per different text, with its
    SHA-256, its largest ``doc_id`` and its number of rows."""
    cell = F.expr(f"shiftrightunsigned(key, {64 - DIRECTORY_BITS})").alias("cell")
    filled = (rows.groupBy("key").agg(F.max("size").alias("size")).groupBy(cell)
              .agg(F.sum("size").alias("size")).toPandas())  # at most one row for each range
    sizes = np.zeros(1 << DIRECTORY_BITS, np.int64)
    sizes[filled["cell"].to_numpy(np.int64)] = filled["size"]
    buckets = directory(sizes)
    found = (docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
             .mapInArrow(_entries(buckets), "bucket int, key long, text string, keep_id long, group_size long")
             .repartitionById(int(buckets.max()) + 1, "bucket").sortWithinPartitions("key")
             .mapInArrow(_chains, "bucket int, key long, text_sha256 string, keep_id long, group_size long"))
    path = shared_folder(docs.sparkSession, "text-index")
    found.write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` which document stays of those with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the equal texts), ``group_size``, ``kept``
    and ``text_sha256``. A null text equals an empty one. Rows that repeat the ``doc_id`` that stays are
    all kept, and texts whose rows all lack an id stay under a null one. Other columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"),
                              F.octet_length("text").cast("long").alias("size")), "text-keys")
    several = index(docs, rows).where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    found = rows.join(several, ["key", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


#: The same result as ``document_copies``.
DOCUMENT_COPIES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id is not distinct from max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with exactly the same text stays, for every document."""
    return copies(read(spark, folder, "documents"))
