"""Exact ordered computations within groups that may be very large.

A plain `Window.partitionBy(group)` puts a whole group into one task, which fails when one
key (the walk-in customer, the best-selling product) holds a large share of the rows.
These helpers split each group into ordered buckets first: a per-bucket aggregate (one
row per group and bucket) carries the prefix across buckets, and only rows of one bucket
are ever sorted together. Results are exact, not approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Marks `df` for broadcast when a count shows it has at most `max_rows` rows.

    The count is one cheap aggregate over a dimension-sized frame; above the limit the
    frame is left to the planner's shuffle joins.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def rank_within_groups(df: DataFrame, group: list[str], ts_col: str, tie_col: str,
                       out_col: str = "rank", bucket_seconds: int = 3600) -> DataFrame:
    """Adds 1-based row numbers within each group, newest `ts_col` first, then `tie_col` desc.

    Rows are bucketed by time; the rank is the number of the group's rows in newer buckets
    plus the row number inside the row's own bucket.
    """
    bucket = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(*group, "_bucket").orderBy(F.col(ts_col).desc(), F.col(tie_col).desc())
    ranked = rows.join(offsets, [*group, "_bucket"], "inner")
    return ranked.withColumn(out_col, (F.col("_before") + F.row_number().over(inner)).cast("int")).drop(
        "_bucket", "_before")


def running_values(df: DataFrame, group: list[str], order_col: str, values: dict[str, tuple[Column, str]],
                   inclusive: bool = False, bucket_width: int = 1 << 16) -> DataFrame:
    """Adds running sums or maxima per group in ascending `order_col`.

    `values` maps an output column to (expression, "sum" or "max"). Without `inclusive`
    each output covers the earlier rows only. `order_col` must be a unique long within a
    group (such as an arrival sequence). Rows are bucketed by `order_col // bucket_width`;
    sums are 0 and maxima null when no row qualifies.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    keyed = keyed.withColumns({f"_v_{k}": e for k, (e, _) in values.items()})
    agg = {"sum": F.sum, "max": F.max}
    part = keyed.groupBy(*group, "_bucket").agg(*[agg[h](f"_v_{k}").alias(f"_p_{k}") for k, (_, h) in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(*group, "_bucket",
                          *[agg[h](f"_p_{k}").over(earlier).alias(f"_o_{k}") for k, (_, h) in values.items()])
    last = 0 if inclusive else -1
    within = Window.partitionBy(*group, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, last)
    out = keyed.join(offsets, [*group, "_bucket"], "inner")
    cols = {}
    for k, (_, how) in values.items():
        inner = agg[how](f"_v_{k}").over(within)
        if how == "sum":
            cols[k] = F.coalesce(F.col(f"_o_{k}"), F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            cols[k] = F.greatest(F.col(f"_o_{k}"), inner)
    out = out.withColumns(cols)
    return out.drop("_bucket", *[f"_v_{k}" for k in values], *[f"_o_{k}" for k in values])


def running_sums(df: DataFrame, group: list[str], order_col: str, values: dict[str, Column],
                 bucket_width: int = 1 << 16) -> DataFrame:
    """Adds, per group and in ascending `order_col`, the sum of each value over earlier rows."""
    return running_values(df, group, order_col, {k: (v, "sum") for k, v in values.items()},
                          inclusive=False, bucket_width=bucket_width)
