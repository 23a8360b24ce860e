"""Whitened embeddings: uncorrelated components of variance one, most important first.

Equal vectors are collapsed to one with its number of rows as weight. Weighted sums give the mean,
weighted products of the centred vectors the covariance, and its eigenvectors the components. Every
different vector is then whitened once and joined back to its rows.

Vectors are rounded to whole steps first, which makes sums exact and lets nearly equal ones fall
together. Only sums over dimensions come to Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.bpe import list_parts
from silokit.llm.tables import read, stored

STEPS, OFFSET, COMPONENTS = 64, 1_000_000, 32
#: Larger entries are taken as this many steps; a component below this share of the largest is noise.
MOST_STEPS, NOISE = float(1 << 40), 1e-12


def stepped(embeddings: DataFrame) -> DataFrame:
    """(``vec_id``, ``x``): vectors in whole steps, without those that are null, empty or hold null or
    non-finite entries. Where lengths differ, vectors of the most frequent one stay (of several such,
    the longest)."""
    vector = F.col("embedding").cast("array<double>")
    finite = embeddings.where(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    steps = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))) + F.lit(OFFSET))
    rows = stored(finite.select("vec_id", steps.alias("x")).where("size(x) > 0"), "stepped")
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("x") == (length["n"] if length else 0))


def _matrix(lists: pa.Array) -> np.ndarray:
    return list_parts(lists)[0].reshape(len(lists), -1)


def _products(df: DataFrame, column: str, rows, d: int) -> np.ndarray:
    """Sum of ``weight * outer(v, v)`` over all rows; ``rows`` gives the vectors v of a column."""
    def partial(batches):
        total = np.zeros((d, d))
        for batch in batches:
            v = rows(batch.column(column))
            total += (v * batch.column("weight").to_numpy()[:, None]).T @ v
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    sums = (df.select(column, "weight").mapInArrow(partial, "i long, products array<double>")
            .select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
            .toPandas())
    out = np.zeros((d, d))
    out[sums["i"], sums["j"]] = sums["product"]
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of (``vec_id``, ``x``), x being whole numbers of one length.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (rows fitted), ``deviation`` (squared distance of n
    times the vector from the sum of all; null beyond the range of long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest difference between the covariance
    of the whitened vectors and the identity). Repeated rows weigh as often as they stand. Directions
    without variance give no component, so that a table of equal vectors, like an empty one, gives no rows.
    """
    schema = "n long, deviation long, whitened array<double>"
    distinct = stored(vectors.groupBy("x").agg(F.count("*").alias("weight")), "distinct-vectors")
    sums = (distinct.select("weight", F.posexplode("x").alias("i", "v")).groupBy("i")
            .agg(F.sum(F.col("weight") * F.col("v")).alias("s"), F.sum("weight").alias("n")).orderBy("i").toPandas())
    d, n, s = len(sums), int(sums["n"].max()) if len(sums) else 1, sums["s"].to_numpy(np.int64)

    def centred(lists: pa.Array) -> np.ndarray:
        return (_matrix(lists) - s // n) - (s % n) / n

    covariance = _products(distinct, "x", centred, d) / n
    values, axes = np.linalg.eigh(covariance)
    first = np.argsort(-values)[:components]
    first = first[values[first] > NOISE * values.max(initial=0)]
    scaled, explained = axes[:, first] / np.sqrt(values[first]), (values[first] / max(values.sum(), 1e-300)).tolist()

    def apply(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            v = centred(batch.column("x"))
            exact = ((n * x - s) ** 2).sum(axis=1)  # right wherever the sum itself fits, as overflows cancel
            fits = (v ** 2).sum(axis=1) * float(n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays([
                batch.column("x"), batch.column("weight"), pa.array(np.full(len(x), n)), pa.array(exact, mask=~fits),
                pa.array(list(v @ scaled), pa.list_(pa.float64()))], ["x", "weight", "n", "deviation", "whitened"])

    done = stored(distinct.mapInArrow(apply, f"x array<long>, weight long, {schema}"), "whitened")
    error = np.abs(_products(done, "whitened", _matrix, len(first)) / n - np.eye(len(first))).max(initial=0)
    shares = F.array(*map(F.lit, explained)) if explained else F.lit(None).cast("array<double>")
    return (vectors.join(done.drop("weight"), "x")
            .select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 most important whitened components of every embedding."""
    return whiten(stepped(read(spark, folder, "embeddings")))
