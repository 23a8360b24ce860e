"""Rate limits with memory: a row is sent when it is the channel's first or comes more than
``seconds`` after the last *sent* row. Rows in between are dropped and never restart the clock.

Most decisions need no memory. Within a time slice of ``series.segment``, a row that comes more than
``seconds`` after the row before it starts an island and is always sent, and the rows of the island's
first ``seconds`` never are. Only what comes later in an island, and the rows around the borders of
slices, depend on the previous decision. These rows are scanned in parallel:

1. For every slice, the first sent row can only be one of the rows in the first ``seconds`` of
   the slice (or the first row after them), whatever happened before. For each such candidate
   start, the chain of sends through the slice is fixed; record where it ends.
2. Per channel, walk the slice summaries in order: the last send of one slice picks the start of
   the next. The summaries have one row per slice, so this step is small.
3. Mark the sends of every slice from its chosen start.

Steps 1 and 3 are pandas functions that take many slices at once, up to about GROUP_ROWS rows; step 2
sees a few numbers per slice. A slice with more than SLICE_ROWS rows is cut into shorter ones for this, so the
rows of a task do not grow with how often a channel reports.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silokit import config as C
from silokit.operators import series
from silokit.sources.snapshot import stored

_US = "_us"
GROUP_ROWS = 100_000
SLICE_ROWS = 20_000


class Slices:
    """Rows of many slices, in order, whose rate limits are worked out together."""

    def __init__(self, slices: Sequence[np.ndarray], t: np.ndarray, gap: int):
        new = np.ones(len(t), bool)
        new[1:] = np.any([s[1:] != s[:-1] for s in slices], axis=0)
        # slices are set apart by more than the gap, so that no search for a time leaves its slice
        self._apart = np.cumsum(np.where(new, gap + 1, np.diff(t, prepend=0)))
        self.first = np.flatnonzero(new)
        self._ends = np.append(self.first[1:], len(t))
        self._after = np.searchsorted(self._apart, self._apart + gap, side="right")
        self._of_row = np.cumsum(new) - 1
        self._t, self._gap = t, gap

    def candidates(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per slice the times that can be sent first, and the last send of the chain from each."""
        place = np.arange(len(self._t))
        jump = np.where(self._after < self._ends[self._of_row], self._after, place)
        while ((further := jump[jump]) != jump).any():
            jump = further
        ends = np.minimum(self._after[self.first] + 1, self._ends)
        return ([self._t[a:b] for a, b in zip(self.first, ends)], [self._t[jump[a:b]] for a, b in zip(self.first, ends)])

    def sent(self, starts: Sequence[int | None]) -> np.ndarray:
        """Which rows are sent if the first of each slice is that at its start (None: no row)."""
        n = len(self._t)
        sent = np.zeros(n + 1, bool)
        jump = np.append(np.where(self._after < self._ends[self._of_row], self._after, n), n)
        reached = np.array([a + np.searchsorted(self._t[a:b], start) for a, b, start in zip(self.first, self._ends, starts)
                            if start is not None], np.int64)
        while not sent[reached].all():  # each step doubles the length of the chains that are marked
            sent[reached] = True
            reached = jump[np.flatnonzero(sent)]
            jump = jump[jump]
        return sent[:n]


def link(firsts: Sequence[np.ndarray], lasts: Sequence[np.ndarray], gap: int) -> list[int | None]:
    """First sent time of each slice of a channel, from the slices' ``candidates`` in order."""
    sent, starts = None, []
    for first, last in zip(firsts, lasts):
        j = 0 if sent is None else int(np.searchsorted(first, sent + gap, side="right"))
        # beyond the candidates, every row of the slice lies within the gap after the last send
        starts.append(int(first[j]) if j < len(first) else None)
        sent = int(last[j]) if j < len(first) else sent
    return starts


def _summarise(gap: int, key: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, series.SEG, _US])
        slices = Slices([rows[key].to_numpy(), rows[series.SEG].to_numpy()], rows[_US].to_numpy(), gap)
        first, last = slices.candidates()
        return rows[[key, series.SEG]].iloc[slices.first].assign(first=first, last=last)
    return run


def _stitch(gap: int, key: str):
    def run(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values([key, series.SEG])
        starts = [start for _, own in slices.groupby(key) for start in link(own["first"], own["last"], gap)]
        return slices[[key, series.SEG]].assign(start=pd.array(starts, "Int64"))
    return run


def _mark(gap: int, key: str, columns: Sequence[str]):
    def run(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, series.SEG, _US, "entry_id"])
        slices = Slices([rows[key].to_numpy(), rows[series.SEG].to_numpy()], rows[_US].to_numpy(), gap)
        start = starts.sort_values([key, series.SEG])["start"]
        return rows[[*columns]].assign(sent=slices.sent([None if pd.isna(s) else int(s) for s in start]))
    return run


def _short_slices(rows: DataFrame, key: str, ts: str, slice_rows: int) -> DataFrame:
    """Rows with their time ``_us``, and the begin and length of their slice, ``_begin`` and ``_span``, in microseconds.

    Slices of ``series.segment`` with more than ``slice_rows`` rows are cut into equal spans of time."""
    length, whole = series.slice_micros(rows), series.segment(rows, ts)
    begin = F.when(F.col(series.SEG) != series.BEFORE_ALL, F.col(series.SEG) * length)
    count = F.count(F.lit(1)).over(Window.partitionBy(key, series.SEG))
    cut = whole.withColumns({_US: F.unix_micros(F.col(ts)), "_span": F.ceil(length / F.ceil(count / slice_rows)).cast("long")})
    own = begin + F.floor((F.col(_US) - begin) / F.col("_span")).cast("long") * F.col("_span")
    return cut.withColumn("_begin", F.coalesce(own, F.lit(series.BEFORE_ALL)))


def rate_limit(df: DataFrame, eligible: Column | None = None, seconds: float = C.ALERT_COOLDOWN_S,
               key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Eligible rows of ``df`` with ``sent``: true for the channel's first eligible row and for
    every eligible row more than ``seconds`` after the last sent one (exactly ``seconds`` is not
    enough). Rows that are not eligible are left out."""
    gap = int(round(seconds * 1_000_000))
    rows = df if eligible is None else df.where(eligible)
    seg = _short_slices(rows, key, order[0], SLICE_ROWS)
    # naming the whole slice too leaves rows where they are
    upward = Window.partitionBy(key, series.SEG, "_begin").orderBy(*order)
    starts_island = F.col(_US) - F.lag(_US).over(upward) > gap
    seg = seg.withColumn("_start", F.when(starts_island, F.col(_US))).withColumn("_start", F.last("_start", True).over(upward))
    slice_end = F.col("_begin") + F.col("_span")
    needs_scan = (F.col("_start").isNull() | (F.col(_US) - F.col("_start") > gap)
                  | ((F.col(_US) == F.col("_start")) & (F.col(_US) >= slice_end - gap)))
    # of rows with one time, the first in order starts the island
    first = (F.col(_US) == F.col("_start")) & F.coalesce(F.col("_before") < F.col(_US), F.lit(True))
    seg = seg.withColumn("_before", F.lag(_US).over(upward)).withColumn("sent", F.when(~needs_scan, first))
    seg = stored(seg.drop(series.SEG, "_span", "_start", "_before").withColumnRenamed("_begin", series.SEG))
    columns = [c for c in seg.columns if c not in (_US, series.SEG, "sent")]
    open_rows = seg.where("sent is null")
    groups = F.lit(1 + open_rows.count() // GROUP_ROWS)
    by_slice, by_key = (F.pmod(F.xxhash64(*c), groups).alias("_group") for c in ([key, series.SEG], [key]))
    summary = (open_rows.select(key, series.SEG, _US).groupBy(by_slice).applyInPandas(
        _summarise(gap, key), f"{key} long, {series.SEG} long, first array<long>, last array<long>"))
    starts = summary.groupBy(by_key).applyInPandas(_stitch(gap, key), f"{key} long, {series.SEG} long, start long")
    scanned = (open_rows.select(*columns, series.SEG, _US).groupBy(by_slice).cogroup(starts.groupBy(by_slice))
               .applyInPandas(_mark(gap, key, columns), T.StructType([*seg.select(*columns).schema, T.StructField("sent", T.BooleanType())])))
    return seg.where("sent is not null").select(*columns, "sent").union(scanned)
