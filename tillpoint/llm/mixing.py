"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but at most `max_epochs`
times its own size; what a capped source cannot give is shared again by weight among the
others. A source's target becomes whole repetitions of all its documents plus a seeded sample
for the remaining fraction. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored
from tillpoint.operators.scans import broadcast_if_small

BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words between blanks; null and blank texts have none."""
    return F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), BLANKS), lambda w: w != "")).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Deals weights in turn to the sources in code point order, null last.

    `sources` has one row per source, so ranking it in one task is bounded by their number.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Adds `target` to rows of (source, source_size, weight).

    Sources are clamped in the order in which a rising water level reaches their caps; the
    level that remains for the others shares out exactly what the clamped ones leave.
    """
    cap = (F.col("source_size") * max_epochs).alias("cap")
    everyone = Window.partitionBy(F.lit(1))
    order = everyone.orderBy(F.col("cap") / F.col("weight"), "source")
    rows = sources.select("*", cap).withColumn("budget", total)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "left": F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "weights_left": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    })
    rows = rows.withColumn("level", F.when(
        F.col("left") * F.col("weight") < F.col("cap") * F.col("weights_left"), F.col("left") / F.col("weights_left")))
    # The first source below its cap sets the level; nulls mark the clamped ones before it.
    level = F.first("level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).drop(
        "cap", "budget", "left", "weights_left", "level")


def _cuts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the seeded order of each source's documents reaches the fraction to sample.

    Sums per range of the order locate the range with the cut, and only that range's rows,
    about 1/65536 of a source, are ordered.
    """
    null_safe = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranges = sizes.groupBy("source", F.shiftright("draw", 48).alias("range")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    edges = ranges.alias("g").join(F.broadcast(plan.alias("p")) if plan.count() <= 10_000 else plan.alias("p"),
                                   F.col("g.source").eqNullSafe(F.col("p.source")))
    edges = edges.where("before < rest AND rest <= before + words").select("g.source", "range", "before", "rest")
    inside = sizes.alias("s").join(
        broadcast_if_small(edges).alias("e"),
        F.col("s.source").eqNullSafe(F.col("e.source")) & (F.shiftright("s.draw", 48) == F.col("e.range")))
    docs = inside.groupBy("s.source", "draw", "before", "rest").agg(F.sum("size").alias("words"))
    ordered = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(ordered), F.lit(0)))
    docs = docs.where("start < rest AND rest <= start + words")
    return docs.select("source", F.col("draw").alias("cut"), ((F.col("rest") - F.col("start")) / F.col("words")).alias("share"))


def mix_sources(documents: DataFrame, weights: DataFrame | tuple[float, ...], share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0, text: str = "text", source: str = "source") -> DataFrame:
    """Adds size, source_size, target and taken (all in words) to every document.

    `weights` has one row (source, weight) per source, or is a tuple dealt in turn to the
    sources in order; `share` is the mix's size relative to the corpus. `taken` counts the
    words that the mix takes of a document, repetitions included: whole repetitions, once
    more if the seeded sample holds the document, and a part of the one where the sample
    ends. Equal rows are treated alike, a null source is a source, and documents without
    words are taken zero times. Columns of the input named like an added one are replaced.
    """
    added = ("size", "source_size", "target", "taken", "whole", "extra")
    others = [c for c in documents.columns if c not in added]
    key = [F.col(c) for c in ("doc_id", text) if c in documents.columns]
    rows = documents.select(F.struct(*others).alias("row"), F.col(source).alias("source"), word_count(text).alias("size"),
                            F.abs(F.shiftright(F.xxhash64(F.lit(seed), *key), 1)).alias("draw"))
    sizes = stored(rows.select("source", "size", "draw"), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = (cycled_weights(sources, weights) if isinstance(weights, tuple) else
                sources.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")))
                .drop("_s"))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1))) * share
    plan = water_fill(weighted, total, max_epochs)
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = stored(plan.withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")), "mix-plan")
    cuts = _cuts(sizes, plan)
    plan = stored(plan.join(cuts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "whole", "cut", "share"), "mix-cuts")
    taken = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")), "left")
    extra = (F.when(F.col("draw") < F.col("cut"), F.col("size"))
             .when(F.col("draw") == F.col("cut"), F.round(F.col("size") * F.col("share")).cast("long")).otherwise(F.lit(0)))
    taken = taken.withColumn("extra", extra)
    return taken.select("row.*", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                        F.coalesce("target", F.lit(0.0)).alias("target"),
                        F.coalesce(F.col("whole") * F.col("size") + F.col("extra"), F.lit(0)).cast("long").alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per whole repetition; a document taken in part appears if at least half is."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    return (mixed.where(times > 0).withColumn("repetition", F.explode(F.sequence(F.lit(1), times)))
            .drop("repetition", "size", "source_size", "target", "taken"))
