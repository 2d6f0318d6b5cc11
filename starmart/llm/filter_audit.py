"""What each corpus filter removes, in every order of applying the filters.

Documents that fail the same filters behave alike, so they are first counted
in cells of a bit mask. Each cell then folds across the array of all orders,
and the folds of a part's cells are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3) -> dict[str, Column]:
    """Failure of each filter that looks at ``text`` alone: short, repetitive, shouting, markup-like."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < least_words,
        "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "C": 100 * capitals > capital_percent * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Number of documents by part, failed filters, and labels: part, failed, good, toxic, n.

    ``failed`` has bit k for the k-th of ``filters`` and the next bit for
    texts that a document with a smaller doc_id has. Texts are compared by
    SHA-256. Counting copies before they meet keeps common texts cheap.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    facts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    joined = facts.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    copies = joined.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    by_id = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    originals = copies.withColumn("original", (F.row_number().over(by_id) == 1).cast("int"))
    counts = originals.groupBy("part", "failed", "good", "toxic").agg(F.sum("original").alias("new"), F.sum(F.col("n") - F.col("original")).alias("again"))
    repeat = 1 << len(filters)
    both = F.array(F.struct("failed", F.col("new").alias("n")), F.struct((F.col("failed") + repeat).alias("failed"), F.col("again").alias("n")))
    return counts.select("part", "good", "toxic", F.inline(both)).where("n > 0")


def _fold(cell: Column, orders: Column) -> Column:
    """Counts of one cell at every step of every order, as one array."""
    failed, n = cell["failed"], cell["n"]
    none = F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        fails, gone = failed.bitwiseAND(bit) != 0, state["gone"]
        here = fails & ~gone
        when = {"kept": ~fails & ~gone, "removed": here, "redundant": fails & gone, "unique_fails": failed == bit, "good_lost": here & (cell["good"] == 1), "toxic_lost": here & (cell["toxic"] == 1)}
        counts = F.struct(*[F.when(when[c], n).otherwise(none).alias(c) for c in COUNTS])
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    empty = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(False).alias("gone"), empty.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``cells`` comes from ``failure_cells``; a part has at most 2^(filters + 2)
    of them, so its fold is small however many documents it has. There are
    n! orders for n letters. See ``filter_interactions`` for the columns.
    """
    names = ["".join(order) for order in permutations(letters)]
    orders = F.array(*[F.array(*[F.lit(1 << letters.index(x)) for x in name]) for name in names])
    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS])
    start = F.array_repeat(zero, len(names) * len(letters))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, _fold(cell, orders), lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))

    folded = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("cells"))
    rows = folded.select("part", F.posexplode(F.aggregate("cells", start, add)).alias("at", "counts"))
    order = F.element_at(F.array(*map(F.lit, names)), (F.floor(F.col("at") / len(letters)) + 1).cast("int"))
    rows = rows.select("part", order.alias("filter_order"), (F.col("at") % len(letters) + 1).cast("int").alias("step"), "counts.*")
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """Audit the filters over all documents, by language, in every order.

    ``docs`` needs doc_id, text and lang, ``labels`` needs doc_id, quality and
    toxic; other columns are ignored. ``filters`` maps a letter to a failure
    condition on ``text`` (default: ``text_filters``), and the letter ``copies``
    stands for texts that a smaller doc_id already has. Null texts are empty,
    a null lang is the part ''. Documents without labels are neither good nor
    toxic. Of rows equal in text and doc_id, one counts as the original.
    An empty table gives no rows.

    Returns one row per part, filter_order and step (from 1), counting the
    part's documents: kept (after this step), removed (by it), redundant
    (failing its filter, but removed earlier), unique_fails (failing its filter
    only), good_lost and toxic_lost (removed here, with that label), and
    shapley (removed by its filter, summed over all orders).
    """
    filters = filters or text_filters()
    return audit_orders(failure_cells(docs, labels, filters), "".join(filters) + copies)
