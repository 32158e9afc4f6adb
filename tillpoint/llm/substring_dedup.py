"""Removes passages that an earlier document already holds, by level-wise doubling.

Windows of half the wanted length are compared first. Of every full window only the half
window with the smallest hash takes part: equal full windows choose equal halves, so no
repeat is lost and one window in thirteen is compared. Those that no other document has end
there; around the repeated ones the windows of twice the length are compared. Longer repeats
consist of such windows, so doubling stops at the wanted length, or when no candidate is left.

Neighbouring full windows that chose the same half form a stretch. Where an earlier document
has the whole stretch, all its windows are repeats, so only the first document of each stretch
hands in its windows one by one. Copies therefore cost one row per stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.hash_filters import hash_filter, in_filter
from tillpoint.llm.storage import stored
from tillpoint.llm.words import Words, blocks, hash_words, mixed


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, part = 1, values
    while 2 * size <= width:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    return np.minimum(part[:len(values) - width + 1], part[width - size:]) if width > size else part


def _chosen_halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(places of full windows, hash of the half window chosen for each)."""
    places = words.window_places(window)
    if len(places) == 0:
        return places, np.zeros(0, np.uint64)
    half = window // 2
    return places, _sliding_min(words.windows(half), window - half + 1)[places]


@dataclass
class _Stretches:
    """Full windows around repeated halves: their places and hashes, and the stretches they form."""

    places: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def first_in(self, firsts: np.ndarray) -> np.ndarray:
        """Per window, False if an earlier document surely has its whole stretch."""
        return np.repeat(in_filter(firsts, self.keys ^ self.ids.view(np.uint64)), self.counts)


def _stretches(words: Words, doc_ids: np.ndarray, window: int, halves: np.ndarray) -> _Stretches:
    places, chosen = _chosen_halves(words, window)
    if len(places):
        known = in_filter(halves, chosen)
        places, chosen = places[known], chosen[known]
    if len(places) == 0:
        none = np.zeros(0, np.int64)
        return _Stretches(none, none.view(np.uint64), none.view(np.uint64), none, none)
    hashes = words.windows(window)[places]
    texts = words.text_of()[places]
    new = np.ones(len(places), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (places[1:] != places[:-1] + 1) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(new)
    offsets = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
    # At most half a window long, so the first and the last window of a stretch overlap and
    # their hashes stand for every word in it.
    starts = np.flatnonzero(offsets % (window // 2) == 0)
    counts = np.diff(np.append(starts, len(places)))
    keys = mixed(mixed(hashes[starts] + counts.astype(np.uint64)) + hashes[starts + counts - 1])
    return _Stretches(places, hashes, keys, counts, doc_ids[texts[starts]])


def _hashes(documents: DataFrame, choose: Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(hash, doc_id) as `choose` picks them from the words and ids of some documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, ids = choose(hash_words(block.column("text")), block.column("doc_id").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids, pa.int64())], ["hash", "doc_id"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "hash long, doc_id long")


def _halves(window: int):
    """The half windows that take part; neighbours often share theirs."""

    def choose(words: Words, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places, halves = _chosen_halves(words, window)
        ids = doc_ids[words.text_of()[places]]
        new = np.ones(len(places), bool)
        new[1:] = (halves[1:] != halves[:-1]) | (ids[1:] != ids[:-1])
        return halves[new], ids[new]

    return choose


def _repeated(windows: DataFrame) -> DataFrame:
    """(hash, first) of the windows that more than one document has."""
    return (windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last").select("hash", "first"))


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and kept_text, the words kept joined by one space.

    A word goes if a window of `window` words that covers it also starts in a document with a
    smaller doc_id. All windows are judged on the input. Null texts have no words. Rows with
    a null doc_id neither lose words nor take any from others, and rows that share a doc_id
    don't take words from each other.
    """
    share = documents.sparkSession.sparkContext.broadcast
    halves = share(hash_filter(stored(_repeated(_hashes(documents, _halves(window))).select("hash"), "half-windows"), "hash"))

    def stretches(words: Words, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = _stretches(words, doc_ids, window, halves.value)
        return found.keys, found.ids

    holders = _hashes(documents, stretches).groupBy("hash").agg(F.min("doc_id").alias("first"))
    firsts = share(hash_filter(stored(holders.select(F.col("hash").bitwiseXOR(F.col("first")).alias("holder")), "stretches"), "holder"))

    def single(words: Words, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = _stretches(words, doc_ids, window, halves.value)
        first = found.first_in(firsts.value)
        return found.hashes[first], np.repeat(found.ids, found.counts)[first]

    windows = stored(_hashes(documents, single), "windows")
    taken = (windows.join(stored(_repeated(windows), "repeated-windows"), "hash").where("first < doc_id")
             .groupBy("doc_id").agg(F.collect_set("hash").alias("taken")))
    texts = documents.select("doc_id", "text")
    judged = texts.where("doc_id IS NOT NULL").join(taken, "doc_id", "left")
    rest = texts.where("doc_id IS NULL").withColumn("taken", F.lit(None).cast("array<long>"))
    cut = lambda rows, known: rows.mapInArrow(_cut(window, halves, firsts, known), "doc_id long, n_words long, n_removed long, kept_text string")
    return cut(judged, True).unionAll(cut(rest, False))


def _cut(window: int, halves: Broadcast, firsts: Broadcast, known: bool):
    """Leaves out the words of repeated windows; rows whose id is not known keep all words."""

    def gone(words: Words, doc_ids: np.ndarray, taken: pa.Array) -> np.ndarray:
        """Per word, whether a repeated window covers it."""
        found = _stretches(words, doc_ids, window, halves.value)
        repeated = ~found.first_in(firsts.value)
        cuts = np.searchsorted(found.places, words.bounds)
        for k in np.flatnonzero(taken.is_valid().to_numpy(zero_copy_only=False)):
            here = slice(cuts[k], cuts[k + 1])
            repeated[here] |= np.isin(found.hashes[here].view(np.int64), taken[k].values.to_numpy())
        change = np.zeros(len(words.hashes) + 1, np.int64)
        change[found.places[repeated]] += 1
        change[found.places[repeated] + window] -= 1
        return np.cumsum(change[:-1]) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = hash_words(block.column("text"))
            counts = np.diff(words.bounds)
            out = np.zeros(len(words.hashes), bool)
            if known:
                out = gone(words, block.column("doc_id").to_numpy(zero_copy_only=False), block.column("taken"))
            removed = np.diff(np.append(0, np.cumsum(out))[words.bounds])
            kept = []
            for text, a, b in zip(block.column("text").to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True):
                parts = (text or "").encode().split()  # bytes split at ASCII blanks only
                kept.append(b" ".join(compress(parts, ~out[a:b])).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return run
