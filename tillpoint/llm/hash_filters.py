"""Compact sets of hashes that every task can hold, and components of link graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored

_LARGEST = 1 << 28  # bits: 32 MB


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit for each hash, of 16 bits per hash but at most 32 MB.

    It may hold hashes that were not put in (more of them once the limit is reached), never
    miss one, so it can spare work but not decide results. Spark combines the words; only the
    finished bitmap reaches the driver.
    """
    size = 1 << 16
    while size < min(16 * hashes.count(), _LARGEST):
        size *= 2
    place = F.col(column).bitwiseAND(F.lit(size - 1).cast("long"))
    words = (hashes.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(size // 64, dtype=np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for all ids in the links (a, b); a component is its smallest id.

    Each round maps every id to its smallest neighbour and continues with the links between
    the images, of which there are ever fewer. Rounds are stored, nothing is collected.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).unionAll(links.select("b", "a"))
        step = stored(both.groupBy("id").agg(F.least("id", F.min("to")).alias("component")), "component-step")
        if labels is None:
            labels = step
        else:
            after = step.select(F.col("id").alias("component"), F.col("component").alias("after"))
            labels = stored(labels.join(after, "component", "left")
                            .select("id", F.coalesce("after", "component").alias("component")), "components")
        end = lambda side: step.select(F.col("id").alias(side), F.col("component").alias(f"{side}_to"))
        moved = links.join(end("a"), "a").join(end("b"), "b").where("a_to != b_to")
        links = stored(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
