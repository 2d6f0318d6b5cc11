"""Mixing sources to target weights.

Every document gets a hash-random key. Documents are sorted by it within
their source, and running sums of their sizes show where the source's budget
ends. A source whose budget exceeds its size is repeated, epoch by epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.prefix_sums import with_sum_before
from starmart.llm.storage import stored

#: The table of sources is broadcast up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 32 << 20


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    pieces = F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+")
    # Only the first and the last piece can be empty.
    return (F.size(pieces) - (F.element_at(pieces, 1) == "").cast("int") - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], percent: float, most_epochs: int) -> DataFrame:
    """Budget of each source; ``sizes`` has one row per source: source, source_size.

    Sources share ``percent`` of all sizes by weight. No target exceeds
    ``most_epochs`` times its source; what that leaves over goes to the others
    by weight. This fills all sources to one level (target per weight): with
    sources sorted by the level at which they are full, the level is the
    highest that any cut between full and open sources gives.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * most_epochs).cast("double")
    placed = sizes.select("source", "source_size", place.alias("place"), weight.alias("weight"), most.alias("most"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "place")
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * (percent / 100)
    levels = placed.withColumn("level", (total - full) / left)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "place", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), percent: float = 100, most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    Sources in the order of their names, null last, get the weights in turn,
    which repeat. Returns one row per row of ``docs``: doc_id, source, size
    (words), source_size, target (the source's budget) and taken. Whole epochs
    take every document; in the last one, documents come in an order that
    depends on ``seed`` and doc_id alone, and the one at the cut gives only its
    first words, so a source's taken words add up to its rounded target.
    Documents without words are kept with 0 taken.
    """
    source = F.col("source").cast("string").alias("source")
    sized = stored(docs.select(F.col("doc_id").cast("long"), source, word_count(F.col("text")).alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, percent, most_epochs)
    targets = stored(targets.withColumnRenamed("source", "__source"), "targets")
    small = (targets.agg(F.sum(F.coalesce(F.octet_length("__source"), F.lit(0)) + 48)).first()[0] or 0) <= BROADCAST_BYTES
    placed = sized.join(F.broadcast(targets) if small else targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    keyed = placed.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    summed = with_sum_before(keyed, "before", "size", [F.col("key"), F.col("doc_id"), F.col("size")], group="place")
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.greatest("source_size", F.lit(1)))
    last = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last - F.col("before")))
    return summed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` for each epoch that takes it, with ``epoch`` and ``words`` (how many of its first words)."""
    shares = mix.where("taken > 0").select("doc_id", F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    each = F.transform(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("__taken") / F.col("__size")) - 1), lambda k: F.least(F.col("__size"), F.col("__taken") - k * F.col("__size")))
    return docs.join(shares, "doc_id").select(*[docs[c] for c in docs.columns], F.posexplode(each).alias("epoch", "words"))
