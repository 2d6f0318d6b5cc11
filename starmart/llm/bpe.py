"""Byte-pair encoding by backtracking over longest matches, and decoding.

A sequence of tokens is what byte-pair merging gives exactly when every two
neighbours are compatible: merging their joined text gives back the two.
So the encoder finds all token matches of a text in one Aho-Corasick pass,
walks from the end taking the longest token that is compatible with its
neighbour, and steps back where none is. Each position is given up at most
once, so the time is linear in the text's length.

Decoding looks every id up in one byte string through a table of offsets.
"""

from __future__ import annotations

import itertools
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.chunks import ChunkEncoder, ragged, slices

#: Added to the code of a word's last byte: with an end-of-word suffix, it is another symbol.
LAST = 256
#: Distinct words and pairs of tokens that a task remembers; beyond it, it starts afresh.
MOST_WORDS, MOST_PAIRS = 400_000, 400_000
#: Chunks that one call of the tokenizers library splits.
CHUNKS_AT_ONCE = 500
#: Text encoded at a time; each step over it takes several times as much memory.
ENCODED_BYTES = 4 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeModel:
    """Vocabulary, merge order and text rules of a tokenizer file.

    Supports byte-level BPE with an end-of-word suffix; anything else is refused.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        rules = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        if model["type"] != "BPE" or not suffix or rules[-1]["type"] != "ByteLevel":
            raise ValueError("not a word-level byte-pair tokenizer")
        # Normalizing and word splitting follow the library's own character tables.
        rules = Tokenizer.from_str(tokenizer_json)
        self._normalizer, self._splitter = rules.normalizer, rules.pre_tokenizer
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.vocabulary: dict[str, int] = model["vocab"]

        letters = byte_letters()
        self._bytes = str.maketrans({letter: chr(b) for letter, b in letters.items()})

        def symbols(token: str) -> str:
            last = token.endswith(suffix)
            codes = [letters[c] for c in (token[: -len(suffix)] if last else token)]
            return "".join(map(chr, codes[:-1] + [codes[-1] + LAST * last]))

        self.text_of = {i: symbols(t) for t, i in self.vocabulary.items()}
        self.id_of = {s: i for i, s in self.text_of.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._rank = {(symbols(a), symbols(b)): k for k, (a, b) in enumerate(pairs)}
        self._matches = ahocorasick.Automaton()
        for s, i in self.id_of.items():
            self._matches.add_word(s, i)
        self._matches.make_automaton()
        self._length = {i: len(s) for i, s in self.text_of.items()}
        self._shorter: dict[int, int | None] = {}
        self._compatible: dict[tuple[int, int | None], bool] = {}
        self._remembered: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging: join the pair of lowest rank until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, k = min((self._rank.get(pair, len(self._rank)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, token: int, right: int | None) -> bool:
        """Whether merging leaves ``token`` and its right neighbour (or the token alone) as they are."""
        fits = self._compatible.get((token, right))
        if fits is None:
            parts = [self.text_of[t] for t in (token, right) if t is not None]
            fits = self._compatible[token, right] = self.merged("".join(parts)) == parts
        return fits

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that ends ``token``."""
        if token not in self._shorter:
            text = self.text_of[token]
            self._shorter[token] = next((self.id_of[text[k:]] for k in range(1, len(text)) if text[k:] in self.id_of), None)
        return self._shorter[token]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as symbols."""
        # Of the matches with one end, the longest comes first; reversed, it is the one that stays.
        longest = dict(reversed(list(self._matches.iter(word))))
        length, compatible = self._length, self._compatible
        given_up: set[int] = set()
        found: list[int] = []
        at, token, right = len(word), longest.get(len(word) - 1), None
        while at:
            while token is not None and (at - length[token] in given_up or not (compatible.get((token, right)) or self._fits(token, right))):
                token = self._next_shorter(token)
            if token is None:
                given_up.add(at)
                token = found.pop()
                at += length[token]
                token = self._next_shorter(token)
                right = found[-1] if found else None
            else:
                found.append(token)
                right = token
                at -= length[token]
                token = longest.get(at - 1)
        return found[::-1]

    def _words(self, chunks: list[str]) -> list[list[str]]:
        """The words of each chunk, in the letters that stand for bytes; one library call splits all chunks."""
        normal = [self._normalizer.normalize_str(c) for c in chunks] if self._normalizer else chunks
        ends = list(itertools.accumulate(len(c) + 1 for c in normal))
        words: list[list[str]] = [[] for _ in chunks]
        k = 0
        for word, (begin, _) in self._splitter.pre_tokenize_str("\n".join(normal)):
            while begin >= ends[k]:
                k += 1
            words[k].append(word)
        return words

    def _ids(self, words: list[str]) -> list[int]:
        """Token ids of words that follow each other."""
        ids: list[int] = []
        for word in words:
            found = self._remembered.get(word)
            if found is None:
                symbols = word.translate(self._bytes)
                found = self._remembered[word] = self.encode_word(symbols[:-1] + chr(ord(symbols[-1]) + LAST))
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        ids: list[int] = []
        begin = 0
        for special in [*self._added.finditer(text), None]:
            ids += self._ids(self._words([text[begin : special.start() if special else len(text)]])[0])
            if special:
                ids.append(self.added[special[0]])
                begin = special.end()
        return ids

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all chunks in a row, ids per chunk); chunks are what stands between white space."""
        ids, counts = array("I"), array("q")
        for begin in range(0, len(chunks), CHUNKS_AT_ONCE):
            if len(self._remembered) > MOST_WORDS:
                self._remembered.clear()
            if len(self._compatible) > MOST_PAIRS:
                self._compatible.clear()
            part = chunks[begin : begin + CHUNKS_AT_ONCE]
            special = self._added.search("\n".join(part))
            for found in map(self.encode, part) if special else map(self._ids, self._words(part)):
                ids.extend(found)
                counts.append(len(found))
        return np.array(ids, np.uint32), np.array(counts, np.int64)


@lru_cache(maxsize=1)
def bpe_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker: they share the chunks it has met."""
    return ChunkEncoder(BpeModel(tokenizer_json).encode_chunks)


class Decoder:
    """Text of token ids: the tokens as the vocabulary writes them, with a space between.

    ``starts`` and ``sizes`` give each id's place in one byte string.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        if spec.get("decoder"):
            raise ValueError("only tokenizers without a decoder step")
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        table = [(tokens[i] + " ").encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._sizes = np.array(list(map(len, table)), np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """One text for each of ``counts`` runs of ids; ids outside the vocabulary are left out."""
        sizes = np.where(ids < len(self._sizes), self._sizes[np.minimum(ids, len(self._sizes) - 1)], 0)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        text = self._bytes[ragged(self._starts[np.minimum(ids, len(self._sizes) - 1)], sizes)]
        inside = np.ones(len(text), bool)
        full = ends[1:] > ends[:-1]
        inside[ends[1:][full] - 1] = False  # the space after a text's last token
        offsets = ends - np.concatenate([[0], np.cumsum(full)])
        return pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text[inside])])


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    encoder = bpe_encoder(tokenizer_json)
    for batch in batches:
        for part in slices(batch, most=ENCODED_BYTES):
            ids, counts = encoder.encode(part.column("text"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(tokenizer_json)
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            ids = part.column("ids")
            counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            text = decoder.decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "text"])


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int).

    ``docs`` needs doc_id and text; other columns are ignored. A null or
    empty text has no ids; repeated rows give repeated rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _encoded(batches, tokenizer_json), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``text``, the decoded ids, to rows of doc_id and ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, tokenizer_json), "doc_id long, ids array<int>, text string")


def round_trip_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``decode_documents`` of ``encode_documents``, in one Python worker per task instead of two."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _decoded(_encoded(batches, tokenizer_json), tokenizer_json), "doc_id long, ids array<int>, text string")
