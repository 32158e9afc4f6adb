"""Benchmark passages in a corpus, found through a positional inverted index.

The index is kept in segments of consecutive documents. A segment lists, for each term, the
positions at which it stands. A phrase is found by intersecting the lists of its terms, each
shifted by the term's place in the phrase, from the corpus's rarest term on; most phrases
drop out at the first. With a tolerance the shifted positions may differ by some words, which
gives proximity matches. Every segment is searched where it lies, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored
from tillpoint.llm.words import NON_ALPHANUMERIC, blocks, hash_words

WINDOW = 10
INDEX_SCHEMA = ("segment long, keys array<long>, n_words array<long>, terms array<long>, counts array<int>, positions binary")
MATCH_SCHEMA = "segment long, place int, key long, n_words long, matches array<struct<start: long, end: long, item: string>>"


@dataclass
class Phrases:
    """Distinct phrases of one length as term hashes, and the items that hold each."""

    terms: np.ndarray
    items: list[list[str]]


def phrases(texts: list[tuple[str, str | None]], window: int = WINDOW) -> list[Phrases]:
    """The windows of some (item id, text) pairs, grouped by length.

    Items with fewer words than a window form one phrase; items without words form none.
    """
    found: dict[int, dict[bytes, set[str]]] = {}
    words = hash_words(pa.array([t for _, t in texts], pa.string()), NON_ALPHANUMERIC, fold_case=True)
    for (item, _), a, b in zip(texts, words.bounds[:-1], words.bounds[1:], strict=True):
        length = min(window, b - a)
        for k in range(a, b - length + 1) if length else ():
            found.setdefault(int(length), {}).setdefault(words.hashes[k:k + length].tobytes(), set()).add(item)
    return [Phrases(np.frombuffer(b"".join(by), np.uint64).reshape(-1, length), [sorted(v) for v in by.values()])
            for length, by in found.items()]


def build_index(documents: DataFrame, key: Column, vocabulary: np.ndarray | None = None, text: str = "text") -> DataFrame:
    """One row per segment of about 8 MB of text, with the postings of its terms.

    A vocabulary (a sorted array of term hashes) restricts the index to terms that searches
    will ask for; phrases within it are still found without loss.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for n, block in enumerate(blocks(batches, "text", size=1 << 23)):
            pieces = [hash_words(b.column("text"), NON_ALPHANUMERIC, fold_case=True) for b in blocks(iter([block]), "text")]
            hashes = np.concatenate([w.hashes for w in pieces])
            places = np.arange(len(hashes), dtype=np.uint32)
            if wanted is not None:
                slot = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
                kept = wanted[slot] == hashes if len(wanted) else np.zeros(len(hashes), bool)
                hashes, places = hashes[kept], places[kept]
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes, return_counts=True)
            lists = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]), pa.array([block.column("key").to_pylist()], pa.list_(pa.int64())),
                 lists(np.concatenate([np.diff(w.bounds) for w in pieces]), pa.int64()), lists(terms.view(np.int64), pa.int64()),
                 lists(counts.astype(np.int32), pa.int32()), pa.array([places[order].tobytes()], pa.binary())],
                ["segment", "keys", "n_words", "terms", "counts", "positions"])

    return documents.select(key.cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, INDEX_SCHEMA)


def _intersect(terms: np.ndarray, order: np.ndarray, lists: dict[int, np.ndarray], tolerance: int) -> np.ndarray:
    """Where a phrase starts: its terms' shifted positions, intersected from the rarest on."""
    starts = None
    for k in order:
        shifted = lists(int(terms[k])).astype(np.int64) - k
        if starts is None:
            starts = shifted
        else:
            near = np.searchsorted(shifted, starts - tolerance)
            starts = starts[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= starts + tolerance)]
        if len(starts) == 0:
            break
    return starts[starts >= 0]


def search(index: DataFrame, wanted: list[Phrases], tolerance: int = 0) -> DataFrame:
    """One row per indexed document with its segment, its place there, and all phrase matches.

    Terms are tried from the rarest in the whole index on. A match spans its phrase's length
    from where the phrase starts; it never crosses from one document into the next.
    """
    vocabulary = np.unique(np.concatenate([p.terms.ravel() for p in wanted] or [np.zeros(0, np.uint64)]))
    asked = index.sparkSession.createDataFrame(pa.table({"term": vocabulary.view(np.int64)}))
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(F.col("t.terms").alias("term"), "t.counts")
    frequency = {r["term"]: r["n"] for r in held.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("counts").alias("n")).collect()}
    counts = np.array([frequency.get(int(t), 0) for t in vocabulary.view(np.int64)])
    plan = []
    for p in wanted:
        places = np.searchsorted(vocabulary, p.terms)
        rarest_first = np.argsort(counts[places], axis=1, kind="stable")
        occurring = np.flatnonzero((counts[places] > 0).all(axis=1))
        plan.append((places[occurring], rarest_first[occurring], [p.items[i] for i in occurring]))
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, plan))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, plan = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                column = lambda name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                terms, ends = column("terms").view(np.uint64), np.cumsum(column("counts"))
                positions = np.frombuffer(batch.column("positions")[row].as_buffer(), np.uint32)
                at = np.minimum(np.searchsorted(terms, vocabulary), max(len(terms) - 1, 0))
                here = terms[at] == vocabulary if len(terms) else np.zeros(len(vocabulary), bool)
                n_words = column("n_words")
                bounds = np.concatenate([[0], np.cumsum(n_words)])
                lists = lambda t: positions[ends[at[t]] - column_counts[at[t]]:ends[at[t]]]
                column_counts = column("counts")
                matches: list[list[dict]] = [[] for _ in n_words]
                for places, orders, items in plan:
                    length = places.shape[1]
                    for k in np.flatnonzero(here[places].all(axis=1)):
                        starts = _intersect(places[k], orders[k], lists, tolerance)
                        docs = np.searchsorted(bounds, starts, side="right") - 1
                        for start, doc in zip(starts, docs, strict=True):
                            if start + length <= bounds[doc + 1]:
                                first = int(start - bounds[doc])
                                matches[doc] += [{"start": first, "end": first + length, "item": i} for i in items[k]]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n_words), batch.column("segment")[row].as_py(), np.int64)), pa.array(np.arange(len(n_words), dtype=np.int32)),
                     batch.column("keys")[row].values, pa.array(n_words), pa.array(matches, kind)],
                    ["segment", "place", "key", "n_words", "matches"])

    return index.mapInArrow(run, MATCH_SCHEMA)


def covered_words(matches: str = "matches") -> Column:
    """Number of words inside any match; overlapping matches count once."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.sort_array(matches), start, lambda done, m: F.struct(
        F.greatest(done["until"], m["end"]).alias("until"),
        (done["total"] + F.greatest(F.lit(0), m["end"] - F.greatest(done["until"], m["start"]))).alias("total")),
        lambda done: done["total"])


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, key: Column, window: int = WINDOW,
                        tolerance: int = 0, items_per_search: int = 20_000) -> DataFrame:
    """Per document row: key, n_words, n_hit and the sorted ids of items found in it.

    Benchmarks of any size are searched in blocks of `items_per_search` items, each held by
    every task in turn. One block needs the postings of its own terms only; for several, all
    terms are indexed once. Null texts have no words and no hits.
    """
    n_blocks = max(1, -(-benchmark.count() // items_per_search))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text",
                             F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block"))
    of_block = lambda number: phrases([(r["item"], r["text"]) for r in items.where(F.col("block") == number).collect()], window)
    if n_blocks == 1:
        wanted = of_block(0)
        vocabulary = np.unique(np.concatenate([p.terms.ravel() for p in wanted] or [np.zeros(0, np.uint64)]))
        found = search(stored(build_index(documents, key, vocabulary), "postings"), wanted, tolerance)
    else:
        index = stored(build_index(documents, key).withColumn("segment", F.monotonically_increasing_id()), "postings")
        found = search(index, of_block(0), tolerance)
        for number in range(1, n_blocks):
            found = found.unionAll(search(index, of_block(number), tolerance))
        found = found.groupBy("segment", "place", "key", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("key", "n_words", covered_words().alias("n_hit"),
                        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("items"))
