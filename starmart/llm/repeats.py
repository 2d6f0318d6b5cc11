"""Removing passages that an earlier document already has.

This is the difference-cover way of comparing suffixes, cut off at the length
that counts as a repeat. Positions whose remainder modulo PERIOD lies in COVER
are sampled. Any two positions have a distance below PERIOD that leads both to
sampled ones, so two equal passages always hold equal sampled suffixes:

1. Sampled suffixes get names (hashes of their first bytes). The names are
   sorted, and equal neighbours show which ones another document has.
2. Only positions that such a sample follows can be repeats. Those
   remaining suffixes get names for the full length, which are sorted and
   compared in the same way.

Documents lie in blocks in the order of their ids. What travels is each
block's sorted names, written as differences, and one bit for each on the way
back; texts stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from starmart.llm.chunks import slices
from starmart.llm.storage import free_shuffle_files, new_folder, stored

#: A perfect difference set: its differences give every remainder modulo PERIOD.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
#: Text searched at once, which takes up to 80 times as much memory, and text whose names are compared at once.
BLOCK_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20
SEGMENT = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Sampled names only sort out what can't repeat, so fewer bits will do: so many, and more for large inputs.
SAMPLE_BITS, SPARE_BITS = 40, 8


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


class Block:
    """Documents in one byte string, with names of the strings at its positions."""

    def __init__(self, text: bytes, sizes: np.ndarray) -> None:
        self.text = np.frombuffer(text, np.uint8)
        self.sizes = sizes
        self.ends = np.cumsum(sizes)

    def starts(self, width: int) -> np.ndarray:
        """Whether a string of ``width`` bytes starts at a position and stays in its document."""
        out = np.ones(len(self.text), bool)
        short = np.minimum(self.sizes, width - 1)
        out[_runs(self.ends - short, short)] = False
        return out

    def names(self, wanted: np.ndarray, width: int, bits: int = 64) -> np.ndarray:
        """Hash of the ``width`` bytes at every position that ``wanted`` marks."""
        power, inverse = _powers(BASE, SEGMENT + width), _powers(pow(BASE, -1, 2**64), SEGMENT)
        out = []
        for begin in range(0, len(self.text), SEGMENT):
            at = np.flatnonzero(wanted[begin : begin + SEGMENT])
            if len(at):
                part = self.text[begin : begin + SEGMENT + width]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[part] * power[: len(part)], dtype=np.uint64)])
                name = (sums[at + width] - sums[at]) * inverse[at]
                name = (name ^ (name >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                out.append((name ^ (name >> np.uint64(29))) >> np.uint64(64 - bits))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right").astype(np.int32)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def _whole_characters(text: np.ndarray, gone: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``gone``, with all bytes of every UTF-8 character that has one there."""
    opens = (text & 0xC0) != 0x80
    opens[begins] = True
    return np.logical_or.reduceat(gone, np.flatnonzero(opens))[np.cumsum(opens) - 1]


def pack_names(names: np.ndarray) -> bytes:
    """Sorted names as differences, their bytes sorted by place: high places are zeros and compress away."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_names(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _bounds(names: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """Where each bucket's names begin and end among sorted names."""
    limits = np.array([(k << bits) // buckets for k in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(names, limits), [len(names)]])


def stable_order(names: np.ndarray) -> np.ndarray:
    """Places of the names in sorted order, equal names by place.

    Each number sorted holds a name's high bits and its place, which is several
    times faster than sorting places. Names alike in those bits are rare.
    """
    if not len(names):
        return np.zeros(0, np.int64)
    packed = names - names.min()
    if packed.any():
        packed <<= np.uint64(64 - int(packed.max()).bit_length())
    places = np.uint64((1 << len(names).bit_length()) - 1)
    packed &= ~places
    packed |= np.arange(len(names), dtype=np.uint64)
    packed.sort()
    order = (packed & places).astype(np.int64)
    packed &= ~places
    ordered = names[order]
    for mixed in np.unique(packed[1:][ordered[1:] < ordered[:-1]]):
        run = slice(*(int(np.searchsorted(packed, mixed, side)) for side in ("left", "right")))
        order[run] = order[run][np.argsort(ordered[run], kind="stable")]
    return order


class Names:
    """A block's names in sorted order, and which positions an earlier document repeats."""

    def __init__(self, names: np.ndarray, documents: np.ndarray) -> None:
        self._order = stable_order(names)
        ordered = names[self._order]
        first = np.ones(len(names), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        self.distinct = ordered[first]
        del ordered
        self._run = np.cumsum(first)
        self._run -= 1
        owner = documents[self._order]
        self._later = owner > owner[first][self._run]

    def _by_position(self, ordered: np.ndarray) -> np.ndarray:
        out = np.empty(len(self._order), bool)
        out[self._order] = ordered
        return out

    def earlier(self, elsewhere: np.ndarray) -> np.ndarray:
        """For each position: its string starts in an earlier document. ``elsewhere``: in earlier blocks, by distinct name."""
        return self._by_position(self._later | elsewhere[self._run])

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """For each position: its string starts in another document. ``elsewhere``: in other blocks, by distinct name."""
        out = elsewhere.copy()
        out[self._run[self._later]] = True
        return self._by_position(out[self._run])


def _compare_blocks(table: pa.Table, answer: Callable[[Names, np.ndarray], np.ndarray]) -> pa.Table:
    """For each block's names in one bucket, a bit that says whether other blocks have them."""
    table = table.sort_by("block")
    parts = [unpack_names(x.as_py()) for x in table.column("names")]
    sizes = np.array(list(map(len, parts)))
    names, owner = np.concatenate(parts), np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
    bits = answer(Names(names, owner), np.zeros(len(names), bool))
    seen = [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "seen": pa.array(seen, pa.binary())})


def _answers(names: Names, buckets: int, bits: int, seen: dict[int, bytes]) -> np.ndarray:
    bounds = _bounds(names.distinct, buckets, bits)
    out = np.zeros(len(names.distinct), bool)
    for k, data in seen.items():
        begin, end = bounds[k], bounds[k + 1]
        out[begin:end] = np.unpackbits(np.frombuffer(data, np.uint8), count=end - begin)
    return out


class _Search:
    """The two rounds of names for one block."""

    def __init__(self, row: dict, length: int, buckets: int, bits: int) -> None:
        self.block = Block(row["text"], np.array(row["sizes"], np.int64))
        self.length, self.buckets, self.bits, self.short = length, buckets, bits, length - PERIOD + 1

    def samples(self) -> tuple[np.ndarray, Names]:
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        wanted = self.block.starts(self.short) & np.resize(cover, len(self.block.text))
        at = np.flatnonzero(wanted)
        return at, Names(self.block.names(wanted, self.short, self.bits), self.block.documents(at))

    def remaining(self, seen: dict[int, bytes]) -> tuple[np.ndarray, Names]:
        """Positions less than PERIOD before a repeated sample, with names of the full length."""
        at, names = self.samples()
        hit = at[names.shared(_answers(names, self.buckets, self.bits, seen))]
        del at, names
        edges = np.zeros(len(self.block.text) + 1, np.int32)
        np.add.at(edges, np.maximum(0, hit - PERIOD + 1), 1)
        np.add.at(edges, hit + 1, -1)
        wanted = (np.cumsum(edges[:-1]) > 0) & self.block.starts(self.length)
        del hit, edges
        at = np.flatnonzero(wanted)
        return at, Names(self.block.names(wanted, self.length), self.block.documents(at))

    def repeated(self, first: dict[int, bytes], second: dict[int, bytes]) -> np.ndarray:
        """Whether each byte is covered by a repeat."""
        at, names = self.remaining(first)
        hit = at[names.earlier(_answers(names, self.buckets, 64, second))]
        edges = np.zeros(len(self.block.text) + 1, np.int32)
        edges[hit] += 1
        edges[hit + self.length] -= 1
        return np.cumsum(edges[:-1]) > 0


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in id order, in blocks: block, doc_ids, sizes, rest, text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, rest, size, kind = [], [], [], 0, pa.null()

        def block() -> pa.RecordBatch:
            columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int64())), pa.array([rest], pa.list_(kind)), pa.array([b"".join(texts)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "sizes", "rest", "text"])

        for batch in batches:
            kind = batch.schema.field("rest").type
            for part in slices(batch, most=BLOCK_BYTES):
                for doc_id, text, other in zip(*(c.to_pylist() for c in part.columns)):
                    if ids and size + len(text) > BLOCK_BYTES:
                        yield block()
                        number, ids, texts, rest, size = number + 1, [], [], [], 0
                    ids.append(doc_id)
                    texts.append(text)
                    rest.append(other)
                    size += len(text)
        if ids:
            yield block()

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    ordered = docs.select(F.col("doc_id").cast("long"), text, "rest").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    longs = ArrayType(LongType())
    schema = StructType().add("block", LongType()).add("doc_ids", longs).add("sizes", longs).add("rest", ArrayType(ordered.schema["rest"].dataType)).add("text", BinaryType())
    return ordered.mapInArrow(gather, schema)


def remove_repeats(docs: DataFrame, length: int = 50, rest: Column | None = None, whole: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in an earlier document.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are
    UTF-8 bytes, and null is empty. Documents are ordered by doc_id, those
    without one first; rows that repeat a doc_id count as documents of their
    own, ordered by text. Strings are judged on the input, may overlap and
    never cross documents. ``length`` must be at least 2 * 21.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept (the remaining bytes, binary) and ``rest``,
    a column of ``docs`` to carry along unchanged (default: null). With ``whole``,
    a character that loses some of its bytes is removed as a whole.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    spark = docs.sparkSession
    # Bucketed by block: the answers come to the texts, which are shuffled only once.
    table = f"text_blocks_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = docs.select("doc_id", "text", (F.lit(None).cast("string") if rest is None else rest).alias("rest"))
    _blocks(carried).write.option("path", new_folder(spark, "blocks")).bucketBy(tasks, "block").sortBy("block").saveAsTable(table)
    free_shuffle_files(spark)
    blocks = spark.table(table)
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, sample_bits = size // BUCKET_BYTES + 1, min(64, max(SAMPLE_BITS, size.bit_length() + SPARE_BITS))

    def names_of(rows: DataFrame, find: Callable[[_Search, dict], Names], bits: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    names = find(_Search(row, length, buckets, sample_bits), row).distinct
                    bounds = _bounds(names, buckets, bits)
                    full = np.flatnonzero(np.diff(bounds)).tolist()
                    packed = [pack_names(names[bounds[b] : bounds[b + 1]]) for b in full]
                    yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(full), pa.int64()), pa.array(full, pa.int32()), pa.array(packed, pa.binary())], names=["block", "bucket", "names"])

        return rows.mapInArrow(run, "block long, bucket int, names binary")

    def answered(names: DataFrame, answer: Callable, label: str) -> DataFrame:
        seen = names.groupBy("bucket").applyInArrow(lambda table: _compare_blocks(table, answer), "block long, bucket int, seen binary")
        return stored(seen.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "seen"))).alias(label)), label)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                search = _Search(row, length, buckets, sample_bits)
                gone = search.repeated(dict(row["first"] or ()), dict(row["second"] or ()))
                sizes, ends = search.block.sizes, search.block.ends
                begins = ends - sizes
                if whole and gone.any():
                    gone = _whole_characters(search.block.text, gone, begins[sizes > 0])
                removed = np.concatenate([[0], np.cumsum(gone)])
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[begins[sizes > 0]] = gone[begins[sizes > 0]]
                spans = np.concatenate([[0], np.cumsum(opens)])
                left = np.concatenate([[0], ends - removed[ends]]).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(left), pa.py_buffer(search.block.text[~gone])])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(removed[ends] - removed[begins]), pa.array(spans[ends] - spans[begins]), kept, pa.array(row["rest"], batch.schema.field("rest").type.value_type)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"])

    first = answered(names_of(blocks, lambda s, row: s.samples()[1], sample_bits), Names.shared, "first")
    free_shuffle_files(spark)
    with_first = blocks.join(first, "block", "left")
    second = answered(names_of(with_first, lambda s, row: s.remaining(dict(row["first"] or ()))[1], 64), Names.earlier, "second")
    result = StructType()
    for name in ("doc_id", "n_bytes", "n_removed", "n_spans"):
        result.add(name, LongType())
    result.add("kept", BinaryType()).add("rest", carried.schema["rest"].dataType)
    return with_first.join(second, "block", "left").mapInArrow(cut, result)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, with repeats removed from ``text``.

    A character that loses some of its bytes goes as a whole. An ``n_chars``
    column is counted anew. Other columns stay as they are.
    """
    others = [f for f in docs.schema.fields if f.name not in ("doc_id", "text", "n_chars")]
    carried = F.struct(*[F.col(f.name) for f in others]) if others else None
    found = remove_repeats(docs, length, carried, whole=True)
    found = found.select("doc_id", F.col("kept").cast("string").alias("text"), "rest")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[(columns[c] if c in columns else F.col("rest").getField(c)).alias(c) for c in docs.columns])
