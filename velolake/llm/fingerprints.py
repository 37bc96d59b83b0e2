"""Document fingerprints of fixed size that estimate how alike two texts are, by one-permutation MinHash.

Every run of five words is hashed once: the leading bits choose one of ``BINS`` bins, and each bin keeps its least
hash.  An empty bin borrows from the first filled bin in an order of its own, the same for all texts.  Of each
hash only the lowest ``BITS`` bits are stored, so unequal bins agree by chance in one of ``2 ** BITS`` cases, which the estimate takes out.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.near_dedup import STEP, mixed

SHINGLE, BINS, BITS = 5, 1024, 2
EMPTY = np.uint64(2**64 - 1)


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are few."""

    def __missing__(self, word: bytes) -> int:
        number = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 64:
            if len(self) >= 200_000:
                self.clear()
            self[word] = number
        return number


@functools.lru_cache(maxsize=1)
def lenders() -> np.ndarray:
    """For each bin, the order in which it asks the others for a hash."""
    draws = mixed(np.arange(BINS * BINS, dtype=np.uint64) * STEP).reshape(BINS, BINS)
    return np.argsort(draws, axis=1).astype(np.int16)


@functools.lru_cache(maxsize=1)
def turns_to_lend() -> np.ndarray:
    """For each bin, at which turn it asks each other bin."""
    return np.argsort(lenders(), axis=1).astype(np.int16)


def least_hashes(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least hash in each bin of each text, ``EMPTY`` where none falls; a text without words counts as one empty run."""
    starts = np.concatenate(([0], ends[:-1]))
    text = np.repeat(np.arange(len(ends)), ends - starts)
    at = np.arange(len(words))
    # A text of fewer words than a run has is one shorter run.
    first = (at + SHINGLE <= ends[text]) | (at == starts[text])
    at, text = at[first], text[first]
    runs = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        within = at + k < ends[text]
        runs = mixed(runs + STEP) ^ np.where(within, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
    silent = np.flatnonzero(ends == starts)
    runs, text = mixed(np.concatenate([runs, np.zeros(len(silent), np.uint64)])), np.concatenate([text, silent])
    least = np.full(len(ends) * BINS, EMPTY)
    np.minimum.at(least, text * BINS + (runs >> np.uint64(54)).astype(np.int64), runs)
    return least.reshape(-1, BINS)


def densified(least: np.ndarray, few: int = 32) -> np.ndarray:
    """``least`` with every empty bin filled from the first filled bin that it asks."""
    filled, full = least != EMPTY, least.copy()
    counts = filled.sum(axis=1)
    for text in np.flatnonzero(counts <= few):
        have = np.flatnonzero(filled[text])
        nearest = have[turns_to_lend()[:, have].argmin(axis=1)]
        full[text] = np.where(filled[text], least[text], least[text, nearest])
    text, own = np.nonzero(~filled & (counts > few)[:, None])
    turn = 0
    while len(text):
        asked = lenders()[own, turn]
        found = filled[text, asked]
        full[text[found], own[found]] = least[text[found], asked[found]]
        text, own, turn = text[~found], own[~found], turn + 1
    return full


def packed(full: np.ndarray) -> np.ndarray:
    """The lowest bits of each bin, several bins to a byte.

    They are mixed with the bin's number first, or all bins that borrowed one hash would agree by chance together.
    """
    low = (mixed(full + STEP * np.arange(BINS, dtype=np.uint64)) & np.uint64(2**BITS - 1)).astype(np.uint8).reshape(len(full), -1, 8 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(8 // BITS, dtype=np.uint8) * BITS), axis=2)


def fingerprints(texts: Sequence[str | None], words_at_once: int = 200_000) -> np.ndarray:
    """Packed fingerprints, one row of bytes for each text; words are divided by ASCII white space."""
    hashes, found = word_hashes().__getitem__, []
    words, ends, held = [], [], 0
    for i, text in enumerate(texts):
        own = np.fromiter(map(hashes, (text or "").encode().split()), np.uint64)
        words.append(own)
        held += len(own)
        ends.append(held)
        if held >= words_at_once or len(ends) >= 500 or i == len(texts) - 1:
            found.append(packed(densified(least_hashes(np.concatenate(words), np.array(ends)))))
            words, ends, held = [], [], 0
    return np.concatenate(found) if found else np.zeros((0, BINS * BITS // 8), np.uint8)


@functools.lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """One per worker process."""
    return WordHashes()


def likenesses(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common word runs for each pair of packed fingerprints, from 0 to 1."""
    unequal, lowest = one ^ other, sum(1 << i for i in range(0, 8, BITS))
    for bit in range(1, BITS):
        unequal = unequal | (one ^ other) >> bit
    agreeing = 1 - np.bitwise_count(unequal & lowest).sum(axis=1) / BINS
    return np.clip((agreeing - 2.0**-BITS) / (1 - 2.0**-BITS), 0, 1)


def from_hex(values: Sequence[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(values)), np.uint8).reshape(len(values), -1)


def fingerprint(text: Column) -> Column:
    """Fingerprint in hexadecimal digits; null and empty texts share one, as do all texts with the same words."""

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes().hex() for row in fingerprints(texts.tolist())])

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated likeness (0 to 1) of the texts behind two fingerprints; null if one of them is null."""

    @F.pandas_udf("double")
    def compute(left: pd.Series, right: pd.Series) -> pd.Series:
        both = left.notna() & right.notna()
        found = pd.Series(np.nan, index=left.index, dtype="Float64").mask(both.astype(bool), 0.0)
        if both.any():
            found[both] = likenesses(from_hex(left[both]), from_hex(right[both]))
        return found.astype(object).where(both, None)

    return compute(one, other)


def compared(versions: DataFrame, text: str = "text", other: str = "edited") -> DataFrame:
    """Compare each row's two texts with each other and its first text with that of the next row of the same partition.

    The caller puts rows in order, such as the visits to a page by time, and gets them back in that order.  The columns ``text``
    and ``other`` give way to ``fingerprint``, ``other_fingerprint``, ``near_other`` and ``near_next`` (null for the last row of
    a partition).  Every text is hashed once, and no more than two batches of rows are in memory.
    """
    kept = [f for f in versions.schema if f.name not in (text, other)]
    added = ["fingerprint", "other_fingerprint", "near_other", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def finished(following: np.ndarray | None) -> pa.RecordBatch:
            columns, own, edited = held
            near = likenesses(own, np.concatenate([own[1:], own[:1] if following is None else following])).tolist()
            if following is None:
                near[-1] = None
            hexed = [pa.array([row.tobytes().hex() for row in prints], pa.string()) for prints in (own, edited)]
            return pa.RecordBatch.from_arrays([*columns, *hexed, pa.array(likenesses(own, edited)), pa.array(near, pa.float64())], [*[f.name for f in kept], *added])

        for batch in batches:
            if not len(batch):
                continue
            own, edited = (fingerprints(batch[name].to_pylist()) for name in (text, other))
            if held:
                yield finished(own[:1])
            held = ([batch[f.name] for f in kept], own, edited)
        if held:
            yield finished(None)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return versions.mapInArrow(compare, ", ".join([*fields, "fingerprint string, other_fingerprint string, near_other double, near_next double"]))
