"""Headered CSV snapshots of the readings, and the shared folder jobs write their side tables to.

Every snapshot goes to a new folder named by the run's time. When it is complete, a record in the fixed
folder ``<name>_latest`` names it as the current one. So ``read_latest`` always opens one whole snapshot,
also while a new one is being written, and older snapshots stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": "",
               "emptyValue": ""}

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("gas_value", T.DoubleType()),
    T.StructField("motion", T.IntegerType()),
])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised side tables: ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write side tables under it")
    return path.rstrip("/")


def run_stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder in the shared one, and read back.

    Later steps read the columns they need instead of computing ``df`` again, and survive lost
    executors. ``checkpoint()`` would compute the last stage twice.
    """
    path = f"{shared_dir(df.sparkSession)}/stored/{run_stamp()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, buckets: int, *keys: str) -> DataFrame:
    """``stored`` in ``buckets`` by ``keys``, so that joining and grouping on them does not move the rows again."""
    name = f"stored_{uuid.uuid4().hex}"
    path = f"{shared_dir(df.sparkSession)}/stored/{run_stamp()}"
    df.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    table = df.sparkSession.table(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay
    return table


def write_snapshot(df: DataFrame, folder: str, name: str = "readings", stamp: str | None = None) -> str:
    """Write ``df`` as headered CSV to ``<folder>/<name>_<stamp>``, make it the latest one and return its path."""
    stamp, folder = stamp or run_stamp(), folder.rstrip("/")
    df.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}_{stamp}")
    record = df.sparkSession.createDataFrame([(stamp,)], "stamp string").coalesce(1)
    record.write.mode("append").parquet(f"{folder}/{name}_latest")
    return f"{folder}/{name}_{stamp}"


def read_latest(spark: SparkSession, folder: str, name: str = "readings", schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """The rows of the latest complete snapshot; it stays the same one however long it is used."""
    folder = folder.rstrip("/")
    stamp = spark.read.schema("stamp string").parquet(f"{folder}/{name}_latest").agg(F.max("stamp")).first()[0]
    return read_snapshot(spark, f"{folder}/{name}_{stamp}", schema)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """Read a headered CSV snapshot with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
