"""Decisions that depend on which earlier requests were accepted.

A request may need a key that another record gave up a moment ago, or an administrator that an
earlier request made. Whether it is accepted depends on the requests before it, and theirs on
those before them. Instead of walking the batch, all requests are decided at once on the
assumption that the last answers were right, until nothing changes. The first request never
depends on another, so each round settles at least one more, and the only stable answer is that
of a walk in order. The number of rounds follows the longest chain of changed answers, not the
number of requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_dir


def settle_in_order(requests: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds `reason`, null for accepted requests.

    `decide` gets the requests with `_ok`, the last answer, and returns them with the column
    `_reason` added. It may only look at accepted requests of a lower seq. Rounds are
    checkpointed, so each is computed once.
    """
    checkpoint_dir(requests.sparkSession)
    columns = requests.columns
    current = requests.withColumn("_ok", F.lit(True))
    while True:
        answered = decide(current).select(*columns, "_ok", "_reason").checkpoint()
        if answered.filter(F.col("_ok") != F.col("_reason").isNull()).isEmpty():
            return answered.select(*columns, F.col("_reason").alias("reason"))
        current = answered.select(*columns, F.col("_reason").isNull().alias("_ok"))


def last_accepted(value: Column, group: str, backwards: bool = False) -> Column:
    """`value` of the nearest accepted (`_ok`) row of the group with a lower seq, or a higher one if `backwards`."""
    order = F.col("seq").desc() if backwards else F.col("seq")
    others = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.when(F.col("_ok"), value), ignorenulls=True).over(others)


def with_key_holders(requests: DataFrame, starting: DataFrame, key: str) -> DataFrame:
    """Adds `_taken`: whether another record holds the request's `key` at its turn.

    Both frames have `_target`, the record, and `key`. `starting` has the keys held before the batch.
    An accepted request takes its key and gives up the one that its record had.
    """
    before = starting.select("_target", key, F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("_ok"))
    rows = requests.withColumn("_asks", F.lit(True)).unionByName(before, allowMissingColumns=True)
    # The record's next accepted request ends what this one holds.
    rows = rows.withColumn("_end", last_accepted(F.col("seq"), "_target", backwards=True))
    holder = last_accepted(F.struct(F.col("_target").alias("target"), F.col("_end").alias("end")), key)
    rows = rows.withColumn("_holder", holder).filter("_asks")
    held = (F.col("_holder.target") != F.col("_target")) & (F.col("_holder.end").isNull() | (F.col("_holder.end") > F.col("seq")))
    return rows.withColumn("_taken", F.coalesce(held, F.lit(False))).drop("_asks", "_end", "_holder")
