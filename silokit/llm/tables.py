"""Reading corpus tables, and materialising intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 256


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir``, which driver and executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables are written under it")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the columns they need instead of computing ``df`` again, survive the loss of
    executors, and know the table's size, so that Spark broadcasts it only when it is small.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for the row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def part(values: Column, start: Column, end: Column) -> Column:
    """``values[start:end]``, at least one value long; ``slice`` would copy the whole array first."""
    return F.transform(F.sequence(start.cast("int"), end.cast("int") - 1), lambda i: F.get(values, i))


def running_totals(values: Column) -> Column:
    """Sums of an array of whole numbers up to and including each place.

    The array is worked out in blocks, as adding to the end of an array copies all of it.
    """
    def sums(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))

    def of_blocks(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.size(v) - 1) / BLOCK)),
                             lambda b: sums(part(v, b * BLOCK, F.least((b + 1) * BLOCK, F.size(v)))))
        return let(blocks, lambda bs: let(sums(F.transform(bs, lambda b: F.element_at(b, -1))), lambda before: F.flatten(
            F.transform(bs, lambda b, k: F.transform(F.slice(b, F.lit(2), F.size(b)), lambda x: x + F.get(before, k))))))
    return F.when(F.size(values) > 0, let(values, of_blocks)).otherwise(F.array().cast("array<bigint>"))
