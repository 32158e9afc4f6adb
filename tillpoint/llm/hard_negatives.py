"""Mines hard negatives by inner product, with cover trees over norm-augmented vectors.

One more coordinate gives all candidates of a tree the same norm. The nearest candidates of an
anchor are then those of the largest inner product, and the covering radius of a tree node bounds
the inner products of everything below it. Each level covers the points of the one above with
balls of a smaller radius. A search skips nodes whose bounds lie outside the wanted scores, visits
what is left from the highest bound down, and stops when no bound reaches the worst result held.
Scores are computed from whole numbers, so results are exact and ties go to the smaller vec_id.

Candidates are dealt into blocks, and each block answers all anchors. Blocks grow with the table up
to a fixed size, and large anchor tables are dealt out as well. Work grows with anchors times
candidates, less what the bounds exclude.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored
from tillpoint.llm.vectors import matrix

_BLOCK = 1 << 17
_LEAST_BLOCK = 1 << 12
_ANCHORS = 1 << 16
_TREE = 1 << 11
_LEAF = 16
_SHRINK = 1.3
_STEP = 64
_NONE = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """Nodes by level: centre, covering radius and parent; `leaf_of` names the last node of each point."""

    points: np.ndarray
    norm: float
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        norm = float(squares.max(initial=0))
        points = np.column_stack([vectors, np.sqrt(np.maximum(norm - squares, 0))])
        nodes = [(0, np.arange(len(points)), np.linalg.norm(points - points[0], axis=1).max())]
        levels, parents = [], [0]
        while nodes:
            leaf = [len(members) <= _LEAF or radius == 0 for _, members, radius in nodes]
            held = np.full(len(points), -1)  # the points whose search ends on this level
            for k, (_, members, _) in enumerate(nodes):
                if leaf[k]:
                    held[members] = k
            levels.append((points[[c for c, _, _ in nodes]], np.array([r for *_, r in nodes]), np.array(parents), held))
            below, parents = [], []
            for k, (centre, members, radius) in enumerate(nodes):
                if leaf[k]:
                    continue
                limit, rest = radius / _SHRINK, members
                while len(rest):
                    distance = np.linalg.norm(points[rest] - points[centre], axis=1)
                    near = distance <= limit
                    near[np.flatnonzero(rest == centre)] = True
                    below.append((centre, rest[near], distance[near].max()))
                    parents.append(k)
                    rest = rest[~near]
                    centre = rest[0] if len(rest) else centre
            nodes = below
        return cls(points, norm, levels)

    def bounds(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The highest inner product possible for each anchor and point; minus infinity where a node above it lies outside."""
        squares = np.einsum("ij,ij->i", anchors, anchors)[:, None]
        slack = 1 + 1e-9 * (squares + self.norm)  # rounding never excludes a point
        out = np.full((len(anchors), len(self.points)), -np.inf)
        inside = np.ones((len(anchors), 1), bool)
        for centres, radii, parents, held in self.levels:
            norms = np.einsum("ij,ij->i", centres, centres)
            distance = np.sqrt(np.maximum(squares + norms - 2 * anchors @ centres[:, :-1].T, 0))
            top = (squares + self.norm - np.maximum(distance - radii, 0) ** 2) / 2 + slack
            least = (squares + self.norm - (distance + radii) ** 2) / 2 - slack
            inside = inside[:, parents] & (top >= low[:, None]) & (least <= high[:, None])
            ends = np.flatnonzero(held >= 0)
            out[:, ends] = np.where(inside, top, -np.inf)[:, held[ends]]
        return out


@dataclass
class _Anchors:
    """Anchors with the best candidates found so far."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    limit: np.ndarray | None  # scores of the positives; None while positives are searched
    low: int
    high: int
    scores: np.ndarray
    found: np.ndarray

    def search(self, tree: CoverTree, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        """Merges in what one tree holds."""
        worst = self.scores[:, -1]
        low, high = worst.astype(float), np.full(len(worst), np.inf)
        if self.limit is not None:
            low, high = np.maximum(low, self.low * self.limit / 100), self.high * self.limit / 100
        bounds = tree.bounds(self.values.astype(float), low, high)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(worst))
        for start in range(0, len(ids), _STEP):
            next_bound = bounds[active, order[active, start]]
            active = active[(next_bound > -np.inf) & (next_bound >= self.scores[active, -1])]
            if len(active) == 0:
                return
            near = order[active, start:start + _STEP]
            scores = np.einsum("ijk,ik->ij", values[near], self.values[active])
            same = labels[near] == self.labels[active, None]
            if self.limit is None:
                right = same & (ids[near] != self.ids[active, None])
            else:
                limit = self.limit[active, None]
                right = ~same & (self.low * limit <= 100 * scores) & (100 * scores <= self.high * limit)
            right &= bounds[active[:, None], near] > -np.inf
            scores = np.concatenate([self.scores[active], np.where(right, scores, _NONE)], axis=1)
            found = np.concatenate([self.found[active], ids[near]], axis=1)
            best = np.lexsort((found, -np.maximum(scores, _NONE + 1)), axis=1)[:, :self.scores.shape[1]]
            self.scores[active] = np.take_along_axis(scores, best, axis=1)
            self.found[active] = np.take_along_axis(found, best, axis=1)


def _search_block(width: int, k: int, low: int, high: int, positives: bool):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        column = lambda table, name: table.column(name).to_numpy()
        out = []
        if candidates.num_rows and anchors.num_rows:
            ids, labels, values = column(candidates, "vec_id"), column(candidates, "label"), matrix(candidates.column("values"), width)
            held = []
            for a in range(0, anchors.num_rows, 1024):
                part = anchors.slice(a, 1024)
                n = part.num_rows
                held.append((part, _Anchors(column(part, "anchor_id"), column(part, "anchor_label"), matrix(part.column("anchor_values"), width),
                                            None if positives else column(part, "positive_score"), low, high,
                                            np.full((n, k), _NONE), np.zeros((n, k), np.int64))))
            for c in range(0, len(ids), _TREE):
                tree = CoverTree.build(values[c:c + _TREE].astype(float))
                for _, state in held:
                    state.search(tree, ids[c:c + _TREE], labels[c:c + _TREE], values[c:c + _TREE])
            for part, state in held:
                row, at = np.nonzero(state.scores > _NONE)
                out.append(pa.table({"query": part.column("query").take(pa.array(row)), "found": state.found[row, at], "score": state.scores[row, at]}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("query", "found", "score")})

    return run


def _best(vectors: DataFrame, anchors: DataFrame, width: int, k: int, low: int = 0, high: int = 0) -> DataFrame:
    """(query, found, score, rank) of the `k` best candidates for each row of `anchors`."""
    n, asked = vectors.count(), anchors.count()
    blocks = max(-(-n // _BLOCK), min(64, n // _LEAST_BLOCK), 1)
    shares = max(1, -(-asked // _ANCHORS))
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.select("*", F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"), spread(shares).alias("share"))
    right = anchors.select("*", F.pmod(F.hash("query"), F.lit(shares)).alias("share"), spread(blocks).alias("block"))
    found = (left.groupBy("block", "share").cogroup(right.groupBy("block", "share"))
             .applyInArrow(_search_block(width, k, low, high, "positive_score" not in anchors.columns), "query long, found long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both frames have vec_id, label and values (array<int>, all of one length); anchors are rows of
    `vectors`. An anchor's positives are its `positives` best other rows of the same label. For each
    of them, the result has the `negatives` best rows of other labels with a score from `low` to
    `high` percent of the positive's. Rows without vec_id or label take no part. Of rows that share a
    vec_id, the one with the smallest label and values counts.
    """
    once = lambda df: (df.where("vec_id IS NOT NULL AND label IS NOT NULL").groupBy("vec_id")
                       .agg(F.min(F.struct("label", "values")).alias("v")).select("vec_id", F.col("v.label").cast("long").alias("label"), "v.values"))
    vectors = stored(once(vectors), "candidates")
    queries = stored(once(anchors).select(F.col("vec_id").alias("query"), F.col("vec_id").alias("anchor_id"),
                                          F.col("label").alias("anchor_label"), F.col("values").alias("anchor_values")), "anchors")
    first = vectors.select(F.size("values")).first()
    width = first[0] if first else 0
    near = stored(_best(vectors, queries, width, positives), "positives")
    pairs = stored(near.withColumnRenamed("query", "anchor_id").join(queries.drop("query"), "anchor_id").select(
        F.monotonically_increasing_id().alias("query"), "anchor_id", "anchor_label", "anchor_values",
        F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "anchor-pairs")
    hard = _best(vectors, pairs, width, negatives, low, high)
    return hard.join(pairs.select("query", "anchor_id", "positive_id", "positive_score"), "query").select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
