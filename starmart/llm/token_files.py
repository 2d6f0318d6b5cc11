"""Token files: one zstandard frame per document and a seek table at the end.

A file is a row of independent frames, each the ids of one document as
little-endian 32-bit integers. Two skippable frames follow: the documents'
ids, and the seek table of the zstandard seekable format (compressed size,
size and checksum of each frame). So any zstandard tool can unpack a file,
and a reader that wants a few documents decompresses only their frames.

Files are in ascending doc_id order. A manifest with one row per file says
which files belong to the table: a task that is run again writes another
file, and the one that no manifest row names is never read.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.chunks import binary_pieces, library_encoder, slices, with_end_id
from starmart.llm.storage import new_folder, stored

SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "u1")])
MANIFEST = "file string, part int, first_id long, last_id long, documents long, tokens long, bytes long"


def _checksum(data) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    def __init__(self, out) -> None:
        self._out, self._zstd = out, zstandard.ZstdCompressor(level=1)
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []
        self.tokens = self.bytes = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._zstd.compress(ids)
        self._entries.append((len(frame), len(ids), _checksum(ids)))
        self._documents.append((doc_id or 0, doc_id is None))
        self.tokens += len(ids) // 4
        self._write(frame)

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self.bytes += len(data)

    def close(self) -> None:
        documents = np.array(self._documents, DOCUMENT).tobytes()
        entries = np.array(self._entries, ENTRY).tobytes() + struct.pack("<IBI", len(self._entries), CHECKSUMS, SEEKABLE)
        for magic, body in ((SKIPPABLE_DOCUMENTS, documents), (SKIPPABLE_SEEK_TABLE, entries)):
            self._write(struct.pack("<II", magic, len(body)) + body)


class TokenFile:
    """Random access to one file, through an open binary file object."""

    def __init__(self, source) -> None:
        self._source, self._zstd = source, zstandard.ZstdDecompressor()
        size = source.seek(0, 2)
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or not flags & CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = size - 9 - n * ENTRY.itemsize
        self._entries = np.frombuffer(self._at(table, n * ENTRY.itemsize), ENTRY)
        known = np.frombuffer(self._at(table - 8 - n * DOCUMENT.itemsize, n * DOCUMENT.itemsize), DOCUMENT)
        self.doc_ids = [None if null else int(i) for i, null in known.tolist()]
        self._ends = np.cumsum(self._entries["packed"], dtype=np.int64)

    def _at(self, position: int, size: int) -> bytes:
        self._source.seek(position)
        return self._source.read(size)

    def __len__(self) -> int:
        return len(self._entries)

    def counts(self) -> np.ndarray:
        """Ids of each document, without decompressing any."""
        return self._entries["size"].astype(np.int64) // 4

    def document(self, k: int) -> bytes:
        """Ids of the k-th document; decompresses its frame only."""
        packed, size, checksum = self._entries[k].tolist()
        ids = self._zstd.decompress(self._at(int(self._ends[k]) - packed, packed), max_output_size=size) if size else b""
        if len(ids) != size or _checksum(ids) != checksum:
            raise ValueError(f"frame {k} is damaged")
        return ids


def _open(folder: str):
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. A null or
    empty text has the end id alone. Rows without a doc_id come first, and
    rows that repeat a doc_id follow each other, ordered by text. ``folder``
    is a URI or path that every executor can write to (default: the shared
    folder). Returns the manifest, with ``start``: the ids in files before.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, first, last, n = library_encoder(tokenizer_json), None, None, None, 0
        system, root = _open(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for rows in slices(batch):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(posixpath.join(root, name), compression=None)
                    writer = TokenFileWriter(out)
                ids, counts = with_end_id(*encoder.encode(rows.column("text")), end_id)
                data, ends = np.ascontiguousarray(ids, "<u4").tobytes(), np.cumsum(counts * 4).tolist()
                doc_ids = rows.column("doc_id").to_pylist()
                for doc_id, begin, end in zip(doc_ids, [0, *ends], ends):
                    writer.add(doc_id, data[begin:end])
                first, last, n = (first if n else doc_ids[0]), doc_ids[-1], n + len(doc_ids)
        if out is not None:
            writer.close()
            out.close()
            row = {"file": name, "part": part, "first_id": first, "last_id": last, "documents": n, "tokens": writer.tokens, "bytes": writer.bytes}
            types = [pa.string(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, MANIFEST), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select(F.lit(folder).alias("folder"), "*", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """Documents of the manifest's files: doc_id, start, ids (binary).

    ``start`` counts the ids of all documents before it. With ``wanted``,
    a list of doc_ids, only their files are opened and only their frames
    decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = None if wanted is None else set(wanted)
        for batch in batches:
            for row in batch.to_pylist():
                system, root = _open(row["folder"])
                with system.open_input_file(posixpath.join(root, row["file"])) as source:
                    file = TokenFile(source)
                    counts = file.counts()
                    starts = row["start"] + np.cumsum(counts) - counts
                    take = np.array([k for k, i in enumerate(file.doc_ids) if chosen is None or i in chosen], np.int64)
                    for part in np.split(take, np.flatnonzero(np.diff(np.cumsum(counts[take]) // (4 << 20))) + 1):
                        ids = np.frombuffer(b"".join(file.document(int(k)) for k in part), "<u4")
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([file.doc_ids[k] for k in part], pa.int64()), pa.array(starts[part]), binary_pieces(ids, counts[part])],
                            names=["doc_id", "start", "ids"],
                        )

    def holds(i: int) -> Column:
        return F.lit(i).between(F.col("first_id"), F.col("last_id")) | F.col("first_id").isNull()

    if wanted is not None:
        files = F.lit(False)
        for i in wanted:
            files = files | holds(i)
        manifest = manifest.where(files)
    # One row per file: each file is read by a task of its own.
    spread = manifest.repartition(max(1, manifest.count()), "file") if wanted is None else manifest
    return spread.select("folder", "file", "start").mapInArrow(read, "doc_id long, start long, ids binary")
