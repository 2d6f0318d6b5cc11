"""Work done once per distinct chunk of text instead of once per occurrence.

A chunk is what lies between ASCII white space. Texts repeat a small
vocabulary, so tasks split and number chunks in Arrow, and run the slow
per-chunk step (tokenizing, scoring) only for chunks they have not met yet.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task works on at a time; each step over it takes several times as much memory.
SLICE_BYTES = 4 << 20
#: Distinct chunks a task remembers; beyond it, it starts afresh.
MOST_CHUNKS = 600_000


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every (start, length), one run after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(total, dtype=np.int32 if total < 2**31 else np.int64)
    return positions


class ChunkIndex:
    """Numbers distinct chunks; ``learn(new_chunks)`` is called for unseen ones.

    ``reset()`` tells the owner to forget what it learnt, once ``most`` chunks are known.
    """

    def __init__(self, learn: Callable[[list[str]], None], reset: Callable[[], None], most: int = MOST_CHUNKS) -> None:
        self._known: dict[str, int] = {}
        self._most = most
        self._learn, self._reset = learn, reset

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of each chunk, offsets of each text's chunks); null is empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        flat = split.flatten()
        full = pc.binary_length(flat).to_numpy() > 0
        if not full.all():  # Arrow gives an empty chunk before leading and after trailing white space
            offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
            flat = flat.filter(pa.array(full))
        coded = flat.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._known) > self._most:
            self._known.clear()
            self._reset()
        new = [w for w in words if w not in self._known]
        if new:
            self._learn(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        known = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        return known[coded.indices.to_numpy()], offsets


class Growing:
    """A numpy array that grows at its end."""

    def __init__(self, dtype) -> None:
        self._data, self.size = np.zeros(1 << 16, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        need = self.size + len(values)
        if need > len(self._data):
            self._data = np.concatenate([self._data, np.zeros(max(need - len(self._data), len(self._data)), self._data.dtype)])
        self._data[self.size : need] = values
        self.size = need

    def clear(self) -> None:
        self.size = 0

    @property
    def values(self) -> np.ndarray:
        return self._data[: self.size]


class ChunkEncoder:
    """Token ids of texts, from ``encode(chunks) -> (ids, ids per chunk)``."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode = encode
        self._ids, self._starts, self._counts = Growing(np.uint32), Growing(np.int64), Growing(np.int64)
        self._index = ChunkIndex(self._learn, self._forget)

    def _forget(self) -> None:
        for part in (self._ids, self._starts, self._counts):
            part.clear()

    def _learn(self, chunks: list[str]) -> None:
        ids, counts = self._encode(chunks)
        self._starts.extend(self._ids.size + np.cumsum(counts) - counts)
        self._counts.extend(counts)
        self._ids.extend(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, ids per text)."""
        chunks, offsets = self._index.numbers(texts)
        counts = self._counts.values[chunks]
        ids = self._ids.values[ragged(self._starts.values[chunks], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, before[offsets[1:]] - before[offsets[:-1]]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content; tasks get this text, not the local path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class LibraryEncoder:
    """Ids as the tokenizers library gives them, without added special tokens.

    A tokenizer that drops white space gives a text the ids of its chunks in
    a row, so each distinct chunk is encoded once. Others (probed with a
    short text) encode every text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = self._tokenizer.get_added_tokens_decoder()
        self._mark = next(((i, t.content) for i, t in special.items() if t.special and not t.lstrip and not t.rstrip and not t.single_word), None)
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        by_chunk = one(" ab\n\tc, ab \r") == one("ab") + one("c,") + one("ab")
        self._chunks = ChunkEncoder(self._encode_chunks) if by_chunk else None

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.array([i for ids in found for i in ids], np.uint32)
        return flat, np.array([len(ids) for ids in found], np.int64)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chunks joined by a special token cost one library call for many of them."""
        ids, counts = [], []
        for k in range(0, len(chunks), 20_000):
            part = chunks[k : k + 20_000]
            if self._mark and not any(self._mark[1] in c for c in part):
                found = np.array(self._tokenizer.encode_batch_fast([self._mark[1].join(part)], add_special_tokens=False)[0].ids, np.uint32)
                marks = found == self._mark[0]
                ends = np.concatenate([np.flatnonzero(marks), [len(found)]])
                found, n = found[~marks], np.diff(ends, prepend=-1) - 1
            else:
                found, n = self._encode_each(part)
            ids.append(found)
            counts.append(n)
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, ids per text); a null text has none."""
        if self._chunks:
            return self._chunks.encode(texts)
        return self._encode_each(pc.fill_null(texts, "").to_pylist())


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder for all tasks of a Python worker: they share the chunks it has met."""
    return LibraryEncoder(tokenizer_json)


def with_end_id(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    counts = counts + 1
    ends = np.cumsum(counts) - 1
    out = np.full(int(counts.sum()), end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = ids
    return out, counts


def binary_pieces(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow binary array over ``ids`` as little-endian 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
