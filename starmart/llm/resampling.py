"""Drawing the documents that read most like a target collection.

Runs of words are counted in hash buckets, once over all documents and once
over the target texts. A bucket's gain is the logarithm of how much more of the
target's runs fall into it; a document's weight is the mean gain of its runs.
Adding Gumbel noise to the weights and taking the highest draws without
replacement, each document with a chance that grows with its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chunks import slices
from starmart.llm.prefix_sums import with_sum_before
from starmart.llm.storage import stored

#: What lies between words: every ASCII character but digits and small letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(CRC-32 of each run of 1 to ``longest`` words, its text's position, words of each text).

    A run's words are joined by one space. Words are numbered by a dictionary,
    so that checksums are taken once per distinct run.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAP)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    owner = owner.filter(full).to_numpy()
    number = coded.indices.to_numpy().astype(np.int64)
    spelt = coded.dictionary.cast(pa.binary()).to_pylist()
    run, sums = number, np.fromiter(map(zlib.crc32, spelt), np.int64, len(spelt))
    found, owners = [sums[run]], [owner]
    for width in range(1, longest):
        run, last = run[:-1], number[width:]
        inside = owner[: len(last)] == owner[width:]
        pairs, at = np.unique(run[inside] * max(1, len(spelt)) + last[inside], return_inverse=True)
        before, word = np.divmod(pairs, max(1, len(spelt)))
        sums = np.fromiter((zlib.crc32(b" " + spelt[w], int(s)) for s, w in zip(sums[before], word)), np.int64, len(pairs))
        run = np.zeros(len(last), np.int64)
        run[inside] = at
        found.append(sums[at])
        owners.append(owner[: len(last)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all rows' ``text`` fall into each bucket; the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(word_runs(part.column("text"), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    each = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in each.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the target's share to the documents' share, each count raised by 1."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_own / ((own + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight (mean gain, rounded down; 0 without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket = pa.array(shared.value)
        for batch in batches:
            for part in slices(batch):
                sums, owner, words = word_runs(part.column("text"), longest)
                order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
                found = pc.take(by_bucket, pa.array(sums[order] % len(by_bucket))).to_numpy()
                runs = np.bincount(owner, minlength=part.num_rows)
                total = np.zeros(part.num_rows, np.int64)
                total[runs > 0] = np.add.reduceat(found, (np.cumsum(runs) - runs)[runs > 0]) if len(found) else 0
                columns = [part.column("doc_id"), pa.array(words), pa.array(runs), pa.array(total // np.maximum(runs, 1))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Score every document against the target's texts and draw ``percent`` of those long enough.

    ``docs`` needs doc_id and text, ``target`` needs text; other columns are
    ignored. Only A-Z are lower-cased; words are runs of digits, letters and
    non-ASCII characters. Null and empty texts have no words and weight 0.
    Returns one row per row of ``docs``: doc_id, n_words, n_features, weight,
    score (weight plus noise that depends on ``seed`` and doc_id alone) and rank
    (from 1 among the drawn, else null). Ties in score go to the smaller
    doc_id, a missing one last; rows that repeat a doc_id are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = stored(scored, "importance").withColumn("__one", F.lit(1))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = with_sum_before(eligible, "before", "__one", [F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).drop("before", "__one").unionByName(rest.drop("__one"))


def drawn_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``importance_sample`` drew."""
    return docs.join(sample.where("rank is not null").select("doc_id"), "doc_id", "left_semi")
