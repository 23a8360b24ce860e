"""Ordered per-channel computations that do not put a whole channel into one task.

A channel is a series ordered by ``(ts, entry_id)``. A plain ``Window.partitionBy("channel_id")``
sends each channel to a single task, and one channel may hold a large share of all rows. The
helpers here cut series into pieces and stitch the pieces back together exactly:

* ``segment``        adds the time slice of a row (``_seg``), worked out from its timestamp alone.
* ``scan``           everything that runs along a channel, in one pass: positions, the latest or next
                     non-null value, running totals. Windows work inside slices; one summary row
                     per slice carries values from slice to slice.
* ``with_position``, ``last_valid``  the most frequent uses of ``scan``.
* ``with_blocks``    fixed-size blocks of positions (``_blk``) with a halo: the last ``halo`` rows of
                     a block are repeated at the start of the next one, so that frames of up to
                     ``halo`` preceding rows are exact inside a block.

A slice covers ``silokit.series.sliceSeconds`` seconds, a day by default. A probe uploads at most
once in 20 s, so a slice has about 4,300 rows at most, however long the archive, and a stray
timestamp only adds a slice. Set fewer seconds for denser feeds. ``silokit.series.blockRows`` sets
the rows of a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silokit import config as C

SEG = "_seg"
BLK = "_blk"
HALO = "_halo"
SLICE_SECONDS_CONF = "silokit.series.sliceSeconds"
BLOCK_ROWS_CONF = "silokit.series.blockRows"
DEFAULT_SLICE_SECONDS = 86400
DEFAULT_ROWS = 1 << 20
BEFORE_ALL = -(1 << 62)      # slice of rows without a timestamp, which sort first


Key = str | Sequence[str]


def keys_of(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, None) or default)


def block_rows(df: DataFrame) -> int:
    """Rows of a position block in this session."""
    return _setting(df, BLOCK_ROWS_CONF, DEFAULT_ROWS)


def slice_micros(df: DataFrame) -> int:
    """Microseconds of a time slice in this session."""
    return _setting(df, SLICE_SECONDS_CONF, DEFAULT_SLICE_SECONDS) * 1_000_000


def segment(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``_seg``, the number of the time slice that holds the row."""
    if SEG in df.columns:
        return df
    number = F.floor(F.unix_micros(F.col(ts)) / slice_micros(df)).cast("long")
    return df.withColumn(SEG, F.coalesce(number, F.lit(BEFORE_ALL)))


def scan(df: DataFrame, latest: Mapping[str, Column | str] | None = None,
         following: Mapping[str, Column | str] | None = None,
         totals: Mapping[str, Column | str] | None = None, pos: str | None = None,
         count: str | None = None, placed: bool = False, at: str = "", key: Key = C.KEY,
         order: Sequence[str] = C.ORDER) -> DataFrame:
    """Add values that run along each channel, and the slice column ``_seg``.

    * ``latest``     name: expression; its latest non-null value at or before the row
    * ``following``  its earliest non-null value at or after the row
    * ``totals``     its sum up to and including the row (nulls count as 0)
    * ``pos``        name for the row's place in the channel, from 0
    * ``count``      name for the channel's number of rows

    With ``placed``, latest and following values are structs of position ``p`` and value ``v``; with ``at``, their
    positions are columns of their own, named by the value and this ending, which is much faster to compute with.
    ``order`` must be unique within a channel and start with a timestamp. The input is read twice:
    for the rows and for the summaries, which hold one row per slice.
    """
    latest, following, totals = dict(latest or {}), dict(following or {}), dict(totals or {})
    ks = keys_of(key)
    slice_keys = [*ks, SEG]
    upward = Window.partitionBy(*slice_keys).orderBy(*order)
    so_far = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried_names, positions = [*latest, *following], placed or bool(at)

    sliced = segment(df, order[0])
    keep = [c for c in sliced.columns if c not in {*latest, *following, *totals}]
    rows = sliced.select("*", *[(F.col(e) if isinstance(e, str) else e).alias(f"_v_{n}")
                                for n, e in {**latest, **following, **totals}.items()])
    rows = rows.withColumn("_row", F.row_number().over(upward) - 1)

    def place(name: str) -> Column:
        return F.when(F.col(f"_v_{name}").isNotNull(), F.col("_row"))

    # places are whole numbers, so that Spark can keep all these values in one hash table
    slices = rows.groupBy(*slice_keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.max_by(f"_v_{n}", place(n)).alias(f"_s_{n}") for n in latest],
        *[F.min_by(f"_v_{n}", place(n)).alias(f"_s_{n}") for n in following],
        *[F.max(place(n)).alias(f"_p_{n}") for n in latest if positions],
        *[F.min(place(n)).alias(f"_p_{n}") for n in following if positions],
        *[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in totals])
    channel = Window.partitionBy(*ks)
    earlier = channel.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    later = channel.orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))

    found = [f"_s_{n}" for n in latest], [f"_s_{n}" for n in following]
    if positions:
        slices = slices.withColumns({f"_p_{n}": F.col(f"_p_{n}") + F.col("_before") for n in carried_names})
        found = [*found[0], *[f"_p_{n}" for n in latest]], [*found[1], *[f"_p_{n}" for n in following]]
    carried = slices.select(
        *slice_keys, "_before", F.sum("_rows").over(channel).alias("_all"),
        *[F.last(c, True).over(earlier).alias(f"_c{c}") for c in found[0]],
        *[F.last(c, True).over(later).alias(f"_c{c}") for c in found[1]],
        *[F.sum(f"_s_{n}").over(earlier).alias(f"_c_s_{n}") for n in totals])

    def ahead(name: str) -> Column:
        """The row's own value, or the next one in the slice; rows are sorted once for both directions."""
        window = f"PARTITION BY {', '.join(f'`{k}`' for k in slice_keys)} ORDER BY {', '.join(f'`{o}`' for o in order)}"
        return F.coalesce(name, F.expr(f"lead(`{name}`) IGNORE NULLS OVER ({window})"))

    places = [place(n).alias(f"_r_{n}") for n in carried_names if positions]
    kinds = ("_v", "_r") if positions else ("_v",)
    local = rows.select("*", *places).select(
        *keep, "_row",
        *[F.last(f"{k}_{n}", True).over(so_far).alias(f"_l{k}_{n}") for n in latest for k in kinds],
        *[ahead(f"{k}_{n}").alias(f"_l{k}_{n}") for n in following for k in kinds],
        *[F.sum(f"_v_{n}").over(so_far).alias(f"_l_v_{n}") for n in totals])
    joined = local.join(carried, slice_keys)
    numbers = [] if pos is None else [(F.col("_before") + F.col("_row")).alias(pos)]
    numbers += [] if count is None else [F.col("_all").alias(count)]
    values = {n: F.coalesce(f"_l_v_{n}", f"_c_s_{n}") for n in carried_names}
    spots = {n: F.coalesce(F.col(f"_l_r_{n}") + F.col("_before"), f"_c_p_{n}") for n in carried_names if positions}
    if placed:
        values = {n: F.when(v.isNotNull(), F.struct(spots[n].alias("p"), v.alias("v"))) for n, v in values.items()}
    return joined.select(
        *keep, *numbers, *[v.alias(n) for n, v in values.items()],
        *[p.alias(n + at) for n, p in spots.items() if at],
        *[(F.coalesce(f"_l_v_{n}", F.lit(0)) + F.coalesce(f"_c_s_{n}", F.lit(0))).alias(n) for n in totals])


def with_position(df: DataFrame, key: Key = C.KEY, order: Sequence[str] = C.ORDER,
                  pos: str = "pos", count: str = "n") -> DataFrame:
    """Add ``pos`` (0-based place of the row in its channel's order) and ``n`` (channel length)."""
    return scan(df, pos=pos, count=count, key=key, order=order)


def last_valid(df: DataFrame, values: Mapping[str, Column | str], key: Key = C.KEY,
               order: Sequence[str] = C.ORDER) -> DataFrame:
    """For each ``name: expression``, add its latest non-null value at or before the row."""
    return scan(df, latest=values, key=key, order=order)


def with_blocks(df: DataFrame, halo: int, pos: str = "pos", count: str | None = "n") -> DataFrame:
    """Add ``_blk`` (``pos`` div block size) and ``_halo``; rows in the last ``halo`` places of a
    block are repeated as halo rows of the next block. Drop halo rows after the window work."""
    size = block_rows(df)
    if halo > size:
        raise ValueError(f"halo {halo} is longer than a block of {size} rows")
    p = F.col(pos)
    blk = F.floor(p / size).cast("long")
    own = F.struct(blk.alias(BLK), F.lit(False).alias(HALO))
    if halo <= 0:
        return df.withColumn(BLK, blk).withColumn(HALO, F.lit(False))
    nxt = F.struct((blk + 1).alias(BLK), F.lit(True).alias(HALO))
    repeat = p - blk * size >= size - halo
    if count is not None:
        repeat = repeat & ((blk + 1) * size < F.col(count))
    targets = F.when(repeat, F.array(own, nxt)).otherwise(F.array(own))
    return (df.withColumn("_t", F.explode(targets))
            .withColumn(BLK, F.col("_t." + BLK)).withColumn(HALO, F.col("_t." + HALO)).drop("_t"))


def block_window(key: Key = C.KEY, pos: str = "pos") -> Window:
    """Window over a block in position order; use with frames of at most ``halo`` preceding rows."""
    return Window.partitionBy(*keys_of(key), BLK).orderBy(pos)


def drop_halo(df: DataFrame, keep_block: bool = False) -> DataFrame:
    out = df.where(~F.col(HALO)).drop(HALO)
    return out if keep_block else out.drop(BLK)


def join_per_key(df: DataFrame, per_key: DataFrame, key: Key = C.KEY, count: str = "n") -> DataFrame:
    """Attach a one-row-per-channel table to rows that carry ``_blk``.

    The per-channel row is repeated once per block of the channel (``count`` rows make
    ``ceil(count / blockRows)`` blocks) and joined on ``(channel, block)``, so a long channel is
    spread over as many join tasks as it has blocks instead of landing in one.
    """
    size = block_rows(df)
    last_block = F.floor((F.col(count) - 1) / size).cast("long")
    spread = per_key.withColumn(BLK, F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    return df.join(spread, [*keys_of(key), BLK])


def join_per_slice(df: DataFrame, per_key: DataFrame, key: Key = C.KEY) -> DataFrame:
    """Attach a one-row-per-channel table to rows that carry ``_seg``.

    The per-channel row is repeated for each slice of the channel and joined on
    ``(channel, slice)``, so the rows of a long channel stay spread over its slices.
    """
    ks = keys_of(key)
    slices = df.select(*ks, SEG).distinct()
    return df.join(slices.join(per_key, ks), [*ks, SEG])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over four times as many partitions as the cluster has cores.

    Used before grouped pandas functions whose cost is compute, not data (model fits, policy
    search): their input is small, and adaptive execution would otherwise merge all groups into one
    partition and run them one after another. An explicit partition count is kept as it is, and
    several partitions per core let the scheduler even out groups that hash together. Both sides of
    a cogroup spread on the same keys share one partitioning, so no further shuffle is added.
    """
    return df.repartition(partitions(df), *keys)


def partitions(df: DataFrame) -> int:
    """Number of partitions that ``spread`` makes in this session."""
    spark = df.sparkSession
    return 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
