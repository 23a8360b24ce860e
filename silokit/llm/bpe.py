"""Byte-level BPE encoding and decoding by forced boundaries.

A pair of neighbouring bytes that stands inside no token of the vocabulary can never be merged, so
the text may be cut there for certain. Each text is cut at all such pairs, equal fragments are
encoded once per batch, and the fragments' ids are put together again. The cuts also leave the
vocabulary's split pattern alone: none follows white space (its last blank belongs to the next
word) and none precedes an apostrophe (which may begin a contraction).

``encode`` and ``decode`` are column functions. A null text gives no ids, and no ids give an empty
text; other columns and repeated rows are not touched.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.tables import read

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Fragments whose ids a worker keeps, and bytes of text that it works on at a time.
CACHED_FRAGMENTS = 100_000
SLICE_BYTES = 2 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[str, int]:
    """Printable symbol of each byte in the vocabulary file: itself where it is printable,
    else the next free code point from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


class Codec:
    """A vocabulary with its table of byte pairs that occur inside tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][a + b] for a, b in pairs]
        if order != sorted(order):
            raise ValueError(f"{path}: merges are not in the order of the token ids")
        self._ranks, self._special = ranks, special
        tokens = {i: t for t, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        inside = np.zeros((256, 256), bool)
        for t in tokens.values():
            b = np.frombuffer(t, np.uint8)
            inside[b[:-1], b[1:]] = True
        self._cuttable = ~inside
        self._cuttable[:33] = False  # blanks and control characters
        self._cuttable[:, ord("'")] = False
        self._cuttable[:, 0x80:0xC0] = False  # the middle of a character
        sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self._token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(sizes))), np.uint8)
        self._token_sizes, self._token_starts = sizes, np.cumsum(sizes) - sizes
        self._known: dict[bytes, list[int]] = {}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks,
                                 special_tokens=self._special)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions in ``data`` (UTF-8) before which the text may be cut."""
        at = np.flatnonzero(self._cuttable[data[:-1], data[1:]]) + 1
        last, before, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        blank = (before == 0xC2) & ((last == 0x85) | (last == 0xA0))  # white space of 2 or 3 bytes
        blank |= (last >= 0x80) & (third >= 0xE1) & (third <= 0xE3) & np.isin(before, (0x80, 0x81, 0x9A))
        return at[~blank]

    def _fragment(self, fragment: bytes) -> list[int]:
        ids = self._known.get(fragment)
        if ids is None:
            text = fragment.decode()
            if (text[1:] if text[0] == " " else text).isalpha():  # one word: nothing to split
                ids = self._encoding._encode_single_piece(fragment)
            else:
                ids = self._encoding.encode(text, allowed_special="all")
            if len(self._known) >= CACHED_FRAGMENTS:
                self._known.clear()
            self._known[fragment] = ids
        return ids

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[bounds[i]:bounds[i + 1]]``, flat, and the texts' bounds in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        first = np.zeros(len(data) + 1, bool)
        first[self.cuts(data)] = True
        first[bounds] = True
        first[0], first[-1] = True, True
        starts = np.flatnonzero(first)
        fragments = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
            None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        ids = [self._fragment(f) for f in fragments.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        which = fragments.indices.to_numpy()
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        return (gather(flat, (np.cumsum(sizes) - sizes)[which], sizes[which]),
                ends[np.searchsorted(starts, bounds)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of the id lists ``ids[bounds[i]:bounds[i + 1]]``."""
        sizes = self._token_sizes[ids]
        data = gather(self._token_bytes, self._token_starts[ids], sizes).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def slices(sizes: np.ndarray, most: int):
    """Ranges of rows whose sizes add up to about ``most``, at least one row each."""
    group = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]


def _encode_texts(c: Codec, texts: pa.Array, end: int | None = None) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in slices(np.diff(bounds), SLICE_BYTES):
        ids, at = c.encode(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        if end is not None:
            ids, at = np.insert(ids, at[1:], end), at + np.arange(len(at))
        out.append(ids)
        ends.append(at[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(out))


def encode(text: Column, path: str, end: int | None = None) -> Column:
    """Token ids of a text, as an array of int, without special tokens but for ``end`` if given.

    The function is declared non-deterministic so that Spark computes it once for several readers.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encode_texts(codec(path), texts, end)
    return ids.asNondeterministic()(text)


def list_parts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and bounds of a list array; a null list is empty."""
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def decode(ids: Column, path: str) -> Column:
    """The text of an array of token ids; bytes that are no UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        flat, bounds = list_parts(lists)
        return pa.array([t for a, b in slices(np.diff(bounds), SLICE_BYTES)
                         for t in codec(path).decode(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])],
                        pa.string())
    return text(ids)


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids (little-endian unsigned 32-bit) and of
    the text decoded from them."""
    path = path or default_vocabulary()

    @F.arrow_udf("string")
    def ids_sha256(lists: pa.Array) -> pa.Array:
        flat, bounds = list_parts(lists)
        return pa.array([hashlib.sha256(flat[a:b].astype("<u4").tobytes()).hexdigest()
                         for a, b in zip(bounds, bounds[1:])], pa.string())

    docs = read(spark, folder, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       ids_sha256("ids").alias("ids_sha256"),
                       F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
