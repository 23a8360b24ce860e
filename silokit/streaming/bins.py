"""Bin means of arriving readings.

Readings are kept by day, so a micro-batch reads only the days that it changes and works their bins out
anew. What a job remembers lies in tables and not in memory, however many readings arrive at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silokit.operators import forecast
from silokit.streaming import sink
from silokit.streaming.scoring import CELL, KEYS, day_of_reading, read_days

HISTORY_SCHEMA = "channel_id long, entry_id long, ts timestamp, temperature double, humidity double, epoch int, slice int"
BIN_KEY = ["channel_id", "metric", "bin_start"]


def update_bins(arrived: DataFrame, out: str, epoch: int, lateness: str) -> None:
    """Restate the bins in ``out/bins`` that a micro-batch changes.

    Copies count once, within the micro-batch and with earlier ones. Readings that are ``lateness`` or more
    behind the newest of earlier micro-batches are left out, so older days are never read again.
    """
    spark, history = arrived.sparkSession, f"{out}/history"
    clock = sink.read_latest(spark, f"{out}/newest", ["clock"], "clock int, ts timestamp", before=epoch)
    newest = clock.agg(F.max("ts")).first()[0]
    rows = arrived.select(*KEYS, "ts", "temperature", "humidity", day_of_reading())
    if newest is not None:
        rows = rows.where(F.col("ts") > F.lit(newest) - F.expr(f"INTERVAL {lateness}"))
    # copies share channel and day
    fresh = rows.repartition(*CELL).dropDuplicates([*CELL, "entry_id"])
    begun = sink.exists(spark, history)
    if begun:
        seen = read_days(spark, history, HISTORY_SCHEMA, rows).where(F.col("epoch") < epoch)
        fresh = fresh.join(seen, [*CELL, "entry_id"], "left_anti")
    sink.write_epoch(fresh, history, epoch, "slice")

    written = spark.read.schema(HISTORY_SCHEMA).parquet(history).where(F.col("epoch") == epoch)
    days = written
    if begun:
        days = read_days(spark, history, HISTORY_SCHEMA, written).where(F.col("epoch") <= epoch).join(
            written.select(*CELL).distinct(), CELL, "left_semi")
    sink.upsert_epoch(forecast.resample_mean(days), f"{out}/bins", BIN_KEY, epoch)
    latest = F.greatest(F.max("ts"), F.lit(newest).cast("timestamp"))
    sink.upsert_epoch(written.agg(F.lit(0).alias("clock"), latest.alias("ts")), f"{out}/newest", ["clock"], epoch)
