"""Admission of requests that compete for limited resources, in arrival order.

Requests are walked by ascending `seq`: a request is admitted when, for every resource it
asks for, its demand fits into what earlier admitted requests left over; a refused request
consumes nothing. A single running sum is not enough, because whether an earlier request
consumed anything depends on its own admission. The fixpoint below settles that exactly,
without walking requests one at a time:

1. For each line of an undecided request, sum the demand of earlier lines on the same
   resource twice: `low` over admitted requests only, `high` over admitted and undecided.
2. Refuse the request if some line exceeds `capacity - low` (it cannot fit even if every
   undecided predecessor is refused); admit it if every line fits `capacity - high` (it
   fits even if every undecided predecessor is admitted).
3. Repeat with the settled requests until none is undecided.

The earliest undecided request always settles (its `low` equals its `high`), so every
round makes progress. Refused requests drop out of the running sums, and each round's state is
stored in the shared checkpoint folder so the lineage stays one round deep and a lost
executor only recomputes the current round.

Every few rounds the line set is compressed: a resource with no undecided line left is
dropped, and on the others the admitted demand that precedes the first undecided line is
folded into the remaining capacity. Both are exact, because everything folded comes
before every line still undecided on that resource, so later rounds only touch the
contested tails. Decisions made until then are put aside, and only requests that still have
lines stay in play. Running sums are bucketed by `seq`
(`scans.running_sums`), so a resource that appears in a large share of all requests is
never sorted in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.scans import running_sums
from tillpoint.sources.sinks import stored

ADMITTED, REFUSED, UNDECIDED = "A", "R", "U"
SETTLED = "S"  # admitted, and put aside already


def admit_in_order(spark: SparkSession, demands: DataFrame, capacity: DataFrame,
                   bucket_width: int = 1 << 16, max_rounds: int | None = None) -> DataFrame:
    """Admission decisions for requests competing for resources.

    demands: (request_id, seq, resource, units) with units > 0; several rows for one
    (request, resource) add up. capacity: (resource, capacity); a resource without a row
    has capacity 0. Returns (request_id, seq, admitted) for every request in `demands`.
    `max_rounds` only guards against a broken input (such as repeated seq values); the
    loop itself always ends.
    """
    lines = (demands.groupBy("request_id", "seq", "resource").agg(F.sum("units").cast("long").alias("units"))
             .join(capacity.select("resource", F.col("capacity").cast("long").alias("capacity")), "resource", "left")
             .withColumn("capacity", F.coalesce("capacity", F.lit(0).cast("long"))))
    lines = stored(lines.withColumn("status", F.lit(UNDECIDED)), "admission-lines")
    status = lines.select("request_id", "seq", "status").distinct()
    decisions = []
    rounds = 0
    next_compression = 1
    while not status.filter(F.col("status") == UNDECIDED).isEmpty():
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"admission did not settle within {max_rounds} rounds")
        live = lines.drop("status").join(status.filter(F.col("status") != REFUSED).select("request_id", "status"), "request_id")
        summed = running_sums(live, ["resource"], "seq", {
            "low": F.when(F.col("status") != UNDECIDED, F.col("units")).otherwise(F.lit(0)),
            "high": F.col("units"),
        }, bucket_width)
        undecided = summed.filter(F.col("status") == UNDECIDED)
        votes = undecided.groupBy("request_id").agg(
            F.max(F.col("low") + F.col("units") > F.col("capacity")).alias("_refuse"),
            F.min(F.col("high") + F.col("units") <= F.col("capacity")).alias("_fits"))
        decided = votes.select("request_id", F.when(F.col("_refuse"), F.lit(REFUSED))
                                 .when(F.col("_fits"), F.lit(ADMITTED)).otherwise(F.lit(UNDECIDED)).alias("_new"))
        status = stored(status.join(decided, "request_id", "left")
                        .select("request_id", "seq", F.coalesce("_new", "status").alias("status")), "admission-status")
        if rounds == next_compression:
            decisions.append(status)
            lines = stored(compress_lines(lines, status), "admission-lines")
            status = lines.select("request_id", "seq", "status").distinct()
            next_compression *= 2
    decided = reduce(DataFrame.unionAll, [*decisions, status]).filter(F.col("status").isin(ADMITTED, REFUSED))
    return decided.select("request_id", "seq", (F.col("status") == ADMITTED).alias("admitted"))


def compress_lines(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Drops settled resources and folds admitted demand ahead of each resource's frontier into its capacity."""
    state = lines.drop("status").join(status.filter(F.col("status") != REFUSED).select("request_id", "status"), "request_id")
    frontier = state.filter(F.col("status") == UNDECIDED).groupBy("resource").agg(F.min("seq").alias("_front"))
    contested = state.join(frontier, "resource", "inner")
    folded = (contested.filter((F.col("status") != UNDECIDED) & (F.col("seq") < F.col("_front")))
              .groupBy("resource").agg(F.sum("units").alias("_used")))
    kept = contested.filter(F.col("seq") >= F.col("_front")).join(folded, "resource", "left")
    return kept.select("resource", "request_id", "seq", "units",
                       (F.col("capacity") - F.coalesce("_used", F.lit(0))).cast("long").alias("capacity"),
                       F.when(F.col("status") == UNDECIDED, UNDECIDED).otherwise(SETTLED).alias("status"))
