"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for all ids in the links (a, b); a component is named by its smallest id.

    Alternates two steps until no link changes: each id links its larger neighbours to the smallest
    one it knows, then its smaller ones. Links turn into stars around the smallest ids, also along
    chains, in a number of rounds that grows with the logarithm of the chain length. Neighbours are
    never gathered in one place.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        links = near.select("a", F.col("m").alias("b")).unionAll(near.filter("b != m").select(F.col("b").alias("a"), "m")).distinct().checkpoint()
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select("b", F.col("b").alias("c")).distinct())
