"""Mixes sources to target weights along a curriculum.

Every source has a weight schedule over the course of training.  Its integral is
the source's cumulative demand for words; inverting it gives the moment at which
each document of the source is due, and sorting by that moment gives the order of
training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.operators.ordering import with_position

MAX_REPEATS = 3
# Documents of a source are strung together in this many runs, by hash.
RUNS_PER_SOURCE = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size, one row per source.  Weights repeat in
    code point order of the sources, null last.  Targets share the sum of all
    sizes by weight, but stop at ``max_repeats`` times the source's size; what is
    left over is shared among the others by weight until none is above.

    Filling stops at a common level: target = min(cap, weight x level).  Sources
    reach their cap in the order of cap / weight, so running sums in that order
    give the level.  One row per source goes through the window.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.withColumn("rank", rank)
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            # Levels fall from the first source on whose cap is not reached; that one counts.
            .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level")))
                        .over(everything))
            .select("source", "rank", "source_size",
                    F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def due(share: Column, ramp: Column) -> Column:
    """Moment of training, 0 to 1, by which a source has given ``share`` of its words.

    The schedule's weight changes evenly from ``1 - ramp`` to ``1 + ramp`` times
    its mean, so demand is (1 - ramp) t + ramp t^2, inverted here.
    """
    a = 1 - ramp
    return 2 * share / (a + F.sqrt(a * a + 4 * ramp * share))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
        ramps: tuple[float, ...] = (-0.5, 0.0, 0.5), max_repeats: int = MAX_REPEATS,
        text: str = "text") -> DataFrame:
    """Plan which documents the mix takes, how often and when.

    Adds size (words), source_size, target, taken (words, repeats counted) and
    positions (the moment of each copy, from 0 to 1; empty if not taken) to the
    columns of ``docs``; columns with these names are replaced.  ``weights`` and
    ``ramps`` repeat over the sources.  A null text has size 0, and a null
    source is a source of its own.

    The documents of a source stand in an order set by a hash of doc_id and text,
    and the source is passed through as often as its target needs: a document
    is taken each time its middle comes before the target.  Reruns thus agree, no
    document is taken more than ``max_repeats`` times, and a source misses its
    target by half a document at most.  Running sums go over hash runs of a
    source, then within each run, so a large source spreads over many tasks.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    order = F.xxhash64("doc_id", text)
    sized = (docs.drop(*added)
             .withColumn("size", F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0))
                         .cast("long"))
             .withColumn("_order", order)
             .withColumn("_run", F.pmod(order, F.lit(RUNS_PER_SOURCE))))
    runs = sized.groupBy("source", "_run").agg(F.sum("size").alias("run_size"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("run_size").alias("source_size")),
                             weights, max_repeats)
    nth = F.col("rank") % len(ramps) + 1
    starts = (runs.withColumn("_before", F.sum("run_size").over(
                  Window.partitionBy("source").orderBy("_run")) - F.col("run_size"))
              .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .select(F.col("source").alias("_source"), F.col("_run").alias("_run_id"), "_before",
                      "source_size", "target",
                      F.element_at(F.array(*[F.lit(float(r)) for r in ramps]), nth.cast("int"))
                      .alias("_ramp")))
    within = (Window.partitionBy("source", "_run").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    begin = F.col("_before") + F.col("_within")
    passes = F.ceil((F.col("target") - begin - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(passes, F.lit(0))).otherwise(0).cast("int")
    moments = F.transform(
        F.when(F.col("_copies") > 0, F.sequence(F.lit(0), F.col("_copies") - 1))
        .otherwise(F.array().cast("array<int>")),
        lambda k: due((begin + k * F.col("source_size")) / F.col("target"), F.col("_ramp")))
    return (sized.withColumn("_within", F.sum("size").over(within) - F.col("size"))
            .join(starts, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("_run") == F.col("_run_id")))
            .withColumn("_copies", copies)
            .withColumn("taken", F.col("size") * F.col("_copies"))
            .withColumn("positions", moments)
            .drop("_order", "_run", "_source", "_run_id", "_before", "_within", "_ramp", "_copies"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, sorted by its ``position`` in training."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .repartitionByRange("position", "doc_id")
            .sortWithinPartitions("position", "doc_id"))


def with_places(mixed: DataFrame) -> DataFrame:
    """Adds ``places``: where each copy of a document stands in the order of training, from 1.

    All copies are sorted by their position, as in ``training_order``.  Documents that
    are not taken stay, without places.
    """
    copies = (mixed.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_position", F.explode_outer("positions")))
    ordered = with_position(copies, [F.asc_nulls_last("_position"), F.asc("doc_id")], "_place")
    place = F.when(F.col("_position").isNotNull(), F.col("_place"))
    return (ordered.groupBy("_row")
            .agg(*[F.first(c).alias(c) for c in mixed.columns],
                 F.array_sort(F.collect_list(place)).alias("places"))
            .drop("_row"))
