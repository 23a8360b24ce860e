"""Words of a text, in lower case and without punctuation, and hashes of their runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words in order; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scattered over their range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, from the words' hashes."""
    h = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
    for k in range(n):
        h = mixed(h + hashes[k:k + len(h)].view(np.uint64))
    return h
