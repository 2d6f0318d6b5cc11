"""Packing documents into training sequences without crossing documents.

A document's length is written as a sum of powers of two: whole sequences of
the longest length first, then one piece for each binary digit of the rest.
Every piece is a full sequence of its own length, so nothing is padded, and
sequences of one length form one bucket, from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chunks import binary_pieces, library_encoder, slices, with_end_id
from starmart.llm.storage import new_folder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(totals: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(lengths of all pieces, pieces per document) for documents of ``totals`` ids."""
    powers = 2 ** np.arange(longest.bit_length() - 1, -1, -1)
    times = np.empty((len(totals), len(powers)), np.int64)
    times[:, 0] = totals // longest
    times[:, 1:] = (totals[:, None] % longest) // powers[1:] % 2
    return np.repeat(np.tile(powers, len(totals)), times.ravel()), times.sum(axis=1)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    ``docs`` needs doc_id and text; other columns are ignored. A document's
    ids are its text's token ids and ``end_id``, so an empty or null text
    gives one sequence of one id. Repeated rows are packed once each, and a
    null doc_id stays null. ``longest`` must be a power of two.

    Returns one row per sequence: doc_id, start (ids of the document before
    it), length, ids (little-endian 32-bit integers), doc_tokens,
    sequence_id (unique) and offset (0: a sequence holds one piece).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                ids, totals = with_end_id(*encoder.encode(part.column("text")), end_id)
                lengths, pieces = piece_lengths(totals, longest)
                document = np.repeat(np.arange(len(totals)), pieces)
                before = np.cumsum(lengths) - lengths
                start = before - (np.cumsum(totals) - totals)[document]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(document)), pa.array(start), pa.array(lengths), binary_pieces(ids, lengths), pa.array(totals[document])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, SCHEMA)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str | None = None) -> DataFrame:
    """Write sequences with one folder per length and return the written rows.

    A loader reads one bucket with a filter on ``length``; every sequence in
    it has that length. Without ``path`` they go to the shared folder.
    """
    path = path or new_folder(sequences.sparkSession, "sequences")
    sequences.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(*sequences.columns)
