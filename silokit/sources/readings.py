"""The readings archive.

The archive holds each store's uploads; about 1 % of rows are delivered twice, and a copy equals
its original in every column, so one row per ``(channel_id, entry_id)`` is the distinct set.
Failed reads are NULL or NaN; NaN is turned into NULL here, once, so that no rule sees it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silokit import config as C
from silokit.functions.columns import nan_to_null
from silokit.operators import series

READINGS_SCHEMA = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("gas_value", T.DoubleType()),
    T.StructField("motion", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_COLUMNS = ["channel_id", "entry_id", "ts", "temperature", "humidity", "gas_value", "motion"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings with NaN read as NULL.

    Copies equal their original in every column, so filters of later steps apply before the copies
    are dropped, and reach the Parquet scan.
    """
    return (raw.select("channel_id", "entry_id", "ts",
                    nan_to_null("temperature").alias("temperature"),
                    nan_to_null("humidity").alias("humidity"),
                    nan_to_null("gas_value").alias("gas_value"),
                    F.col("motion").cast("int").alias("motion"),
                    "received_at").distinct())


def read_sensors(spark: SparkSession, base: str, columns: Sequence[str] = C.SENSORS) -> DataFrame:
    """Distinct archived readings with the given values alone, laid out by the time slices of ``series``.

    Copies share a slice, so dropping them and the ordered work that follows need the rows to move only once."""
    raw = read_table(spark, base, "silo_readings")
    rows = raw.select("channel_id", "entry_id", "ts", *[
        F.col(c).cast("int").alias(c) if c == "motion" else nan_to_null(c).alias(c) for c in columns])
    return series.segment(rows).repartition("channel_id", series.SEG).distinct()


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct archived readings of ``<base>/silo_readings.parquet``, NaN as NULL."""
    return clean_readings(read_table(spark, base, "silo_readings"))
