"""Compresses vectors to one byte per part, with codebooks found by ball k-means.

Each part of a vector belongs to the ball of its nearest codebook entry. An entry can only be
nearer to some part of a ball if it lies within twice the ball's radius of the ball's own entry;
such entries are the ball's neighbours. A part that is closer to its own entry than half the way
to the nearest neighbour lies in the ball's stable core and stays without a comparison. Around
the core, the half distances to the neighbours divide the ball into rings, and a part is compared
only with the neighbours up to its ring. All distances are whole numbers, so nothing is missed
and ties are settled exactly.

Assignments are stored after each round, so the next one starts from them. Only sums per entry,
which are as many as the codebooks have entries, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored
from tillpoint.llm.vectors import list_column, matrix

_RING_ROWS = 64


@dataclass(frozen=True)
class VectorCodes:
    """`rows`: vec_id, label, codes (one entry index per part), error. `codebooks`: part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries: floats while those are exact, else integers."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20:
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    squares = lambda x: np.einsum("ij,ij->i", x, x)
    return (squares(points)[:, None] - 2 * (points @ entries.T) + squares(entries)).astype(np.int64)


def nearest_entries(points: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each point, ties to the lower entry.

    `ball` is an entry known to be near each point; a good guess saves work, any gives the same result.
    """
    own = points - entries[ball]
    own = np.einsum("ij,ij->i", own, own)
    between = _distances(entries, entries)
    by_distance = np.argsort(between, axis=1, kind="stable")
    steps = np.take_along_axis(between, by_distance, axis=1)
    best, least = ball.copy(), own.copy()
    order = np.lexsort((own, ball))
    cuts = np.flatnonzero(np.concatenate([[True], ball[order][1:] != ball[order][:-1], [True]])) if len(order) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        members = order[a:b]
        k = ball[members[0]]
        # An entry at distance D can be as near as its own at distance r only if D <= 2r.
        reach = np.searchsorted(steps[k], 4 * own[members], side="right")
        twins = int(np.searchsorted(steps[k], 0, side="right"))
        moving = np.flatnonzero(reach > (1 if twins == 1 else 0))
        for i in range(0, len(moving), _RING_ROWS):
            ring = moving[i:i + _RING_ROWS]
            near = np.sort(by_distance[k, :reach[ring[-1]]])
            found = _distances(points[members[ring]], entries[near])
            at = found.argmin(axis=1)
            best[members[ring]], least[members[ring]] = near[at], found[np.arange(len(ring)), at]
    return best, least


def _assign(codebooks: np.ndarray, first: bool):
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = matrix(batch.column("values"), parts * width)
            before = None if first else matrix(batch.column("codes"), parts)
            codes, error = np.empty((len(values), parts), np.int64), np.zeros(len(values), np.int64)
            for p, book in enumerate(codebooks):
                points = values[:, p * width:(p + 1) * width]
                if first:  # start in the best of a few balls
                    few = np.arange(0, entries, 16)
                    ball = few[_distances(points, book[few]).argmin(axis=1)]
                else:
                    ball = before[:, p]
                codes[:, p], distance = nearest_entries(points, book, ball)
                error += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("values"), list_column(codes, pa.int32()), pa.array(error)],
                ["vec_id", "label", "values", "codes", "error"])

    return run


def _entry_sums(parts: int, entries: int, width: int):
    """Per task: how many parts each entry has, and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            values, codes = matrix(batch.column("values"), parts * width), matrix(batch.column("codes"), parts)
            for p in range(parts):
                np.add.at(sums, p * entries + codes[:, p], values[:, p * width:(p + 1) * width])
                counts += np.bincount(p * entries + codes[:, p], minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), list_column(sums[used], pa.int64())], ["entry", "n", "sums"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> VectorCodes:
    """Codes for all rows of `vectors` (vec_id, label, values array<int>, all of one length).

    Values are cut into `parts` equal parts; a remainder at the end is left out. A codebook starts
    as the parts of the `entries` smallest vec_ids, or of all if there are fewer. Each round moves
    every entry to the rounded-down mean of its parts; entries without parts stay. Repeated rows are
    coded alike and count as often as they occur. Rows without a vec_id are coded, but start no entry.
    """
    start = (vectors.where("vec_id IS NOT NULL").select("vec_id", "values").orderBy("vec_id", "values").limit(entries).toArrow())
    width = (len(start.column("values")[0]) // parts) if start.num_rows else 0
    if width == 0:
        empty = F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")
        return VectorCodes(vectors.limit(0).select("vec_id", "label", *empty), np.zeros((parts, 0, 0), np.int64))
    whole = matrix(start.column("values"), len(start.column("values")[0]))[:, :parts * width]
    books = whole.reshape(len(whole), parts, width).transpose(1, 0, 2).copy()
    rows = vectors.select("vec_id", "label", F.slice("values", 1, parts * width).alias("values"))
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, values array<int>, codes array<int>, error long"
    for r in range(rounds + 1):
        rows = stored(rows.mapInArrow(_assign(books, r == 0), schema), "vector-codes")
        if r == rounds:
            break
        task_sums = rows.select("values", "codes").mapInArrow(_entry_sums(*books.shape), "entry long, n long, sums array<long>")
        totals = task_sums.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        found = totals.toArrow()
        books = books.copy()
        books.reshape(-1, width)[found.column("entry").to_numpy()] = (
            matrix(found.column("sums"), width) // found.column("n").to_numpy()[:, None])
    return VectorCodes(rows.select("vec_id", "label", "codes", "error"), books)
