"""Mix the sources of a corpus to target shares, along a schedule that changes during training.

Every source has a weight and a tilt: how much its share of the current
tokens rises or falls from the start of training to its end. The integral of
that schedule says how many of the source's words have been asked for by each
point of training. Inverting it gives every document the point at which its
words are due, and sorting all documents by that point gives the order of
training. Sources asked for more than they hold start over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.lineage import cut


@dataclass(frozen=True)
class Schedule:
    """A source's weight, and its tilt from -1 (only asked for at first) over 0 (evenly) to 1 (more and more)."""

    weight: float
    tilt: float = 0.0


# Given to the sources in order, over and over: bulk first, small sources late.
SCHEDULES = (Schedule(5, -0.4), Schedule(2, 0.2), Schedule(1, 0.6))
MOST_PASSES = 3
ROWS_PER_STRETCH = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, schedules: tuple[Schedule, ...] = SCHEDULES, most_passes: int = MOST_PASSES) -> DataFrame:
    """(source, source_size) with ``target``, the words to take from each source, and its ``tilt``.

    Sources get their schedule in the order of their names' code points, null
    last. The targets share all words by weight, but none passes
    ``most_passes`` times its source; the others share what it leaves. With
    the sources sorted by the share at which they are full, one running sum
    finds the level at which the rest are served.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(schedules)
    pick = lambda values: F.element_at(F.array(*[F.lit(float(x)) for x in values]), place + 1)
    placed = totals.select("*", pick(s.weight for s in schedules).alias("weight"), pick(s.tilt for s in schedules).alias("tilt"))
    most = F.col("source_size") * most_passes
    earlier = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = placed.withColumn("level", left / weights).withColumn("full", most <= F.col("level") * F.col("weight"))
    # The first source that is not full has the highest level of those that are not.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), most.cast("double")).otherwise(level * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"), "tilt")


def due(share: Column, tilt: Column) -> Column:
    """When a share (0 to 1) of a source's words has been asked for, as a point of training from 0 to 1.

    The source's rate at point t is 1 + tilt * (2t - 1), so by then it has
    given t + tilt * (t^2 - t) of its words; this is the inverse.
    """
    rest = 1 - tilt
    return F.when(share <= 0, 0.0).otherwise(2 * share / (rest + F.sqrt(rest * rest + 4 * tilt * share)))


def mix_sources(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", schedules: tuple[Schedule, ...] = SCHEDULES, most_passes: int = MOST_PASSES
) -> DataFrame:
    """The training order: (id, source, size, source_size, target, taken, copy, words, position), sorted by position.

    One row for each time a document is used, ``copy`` counting from 0, with
    the ``words`` used then; the last document of a source may be used in
    part, so that a source gives its target to the word. ``taken`` adds up a
    document's uses. A document that is not used, or has no words (also null),
    has one row, with ``words`` 0 and no position; these come last. A source's
    documents follow each other in an order drawn by their ids and texts, the
    same in every run. Nulls are a source, and an id, of their own.
    """
    counted = docs.select(
        F.col(id).cast("long").alias(id),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id, text).alias("lot"),
    )
    counted = cut(counted)
    totals = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals.drop("rows"), schedules, most_passes)
    stretches = totals.select(F.col("source").alias("of"), F.ceil(F.col("rows") / ROWS_PER_STRETCH).alias("stretches"))
    targets = cut(targets.join(stretches, F.col("source").eqNullSafe(F.col("of"))).withColumn("of", F.col("source")).drop("source"))

    # Words before a document in its source: those of earlier stretches of lots, and those before it in its own.
    placed = counted.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("stretch", F.floor((F.shiftrightunsigned("lot", 33) / F.lit(float(1 << 31))) * F.col("stretches")))
    sums = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("stretch")) - F.col("words")
    sums = sums.select(F.col("source").alias("of"), F.col("stretch").alias("at"), before.alias("before"))
    placed = placed.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
    inside = Window.partitionBy("source", "stretch").orderBy("lot", id, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.col("before") + F.sum("size").over(inside) - F.col("size"))

    asked = F.round("target").cast("long")
    used = lambda copy: F.greatest(F.least(F.col("size"), asked - F.col("start") - copy * F.col("source_size")), F.lit(0)).cast("long")
    uses = F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda copy: F.struct(copy.alias("copy"), used(copy).alias("words")))
    taken = F.aggregate(uses, F.lit(0).cast("long"), lambda total, use: total + use["words"])
    rows = placed.withColumn("taken", taken).withColumn("use", F.explode(F.filter(uses, lambda use: (use["copy"] == 0) | (use["words"] > 0))))
    share = (F.col("start") + F.col("use.copy") * F.col("source_size")) / F.col("target")
    position = F.when(F.col("use.words") > 0, due(share, F.col("tilt")))
    out = rows.select(id, "source", "size", "source_size", "target", "taken", "use.*", position.alias("position"))
    return out.orderBy(F.col("position").asc_nulls_last(), "source", id, "copy")
