"""Language identification with bit-sliced Bloom filters of letter trigrams.

All languages share one table whose cells hold a bit for each language, so
looking a trigram up once returns every language that uses it. A text's hits
are counted per language, corrected for the filters' false positives, and
the language with most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chunks import slices
from starmart.llm.samples import labelled_sample

UNKNOWN = "und"
#: Odd multipliers of the trigram hash and of the filter's three hash functions.
LETTER_FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
HASH_FACTORS = tuple(np.uint64(x) for x in (0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def trigrams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each lower-case letter trigram, its text's position).

    A word is padded with a boundary on both sides; no trigram spans words.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    joined = "\n".join([*texts.to_pylist(), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 1)
    is_letter = letters[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.concatenate([[0], np.where(is_letter, codes, 0)[keep]]).astype(np.uint64)
    owner = owner[keep]
    if len(codes) < 3:
        return np.zeros(0, np.uint64), owner[:0]
    grams = codes[:-2] * LETTER_FACTORS[0] + codes[1:-1] * LETTER_FACTORS[1] + codes[2:] * LETTER_FACTORS[2]
    inside = codes[1:-1] != 0
    return (grams ^ (grams >> np.uint64(29)))[inside], owner[:-1][inside]


@dataclass(frozen=True)
class LanguageFilters:
    """``cells[k // width, h]`` has bit k % width set if language k's filter has h; ``width`` is a cell's bits."""

    languages: list[str]
    cells: np.ndarray

    @staticmethod
    def positions(grams: np.ndarray, cells: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (cells.bit_length() - 1))
        return [(grams * f) >> shift for f in HASH_FACTORS]

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray], cells: int) -> LanguageFilters:
        width = next((bits for bits in (8, 16, 32) if len(languages) <= bits), 64)
        table = np.zeros((max(1, -(-len(languages) // width)), cells), f"u{width // 8}")
        for k, own in enumerate(grams):
            for at in cls.positions(own, cells):
                table[k // width, at] |= table.dtype.type(1 << k % width)
        return cls(languages, table)

    def hits(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Trigrams of each text that each language has, less the expected false positives."""
        first, *others = self.positions(grams, self.cells.shape[1])
        total = np.bincount(owner, minlength=texts)
        out = np.zeros((texts, len(self.languages)))
        width = 8 * self.cells.itemsize
        for row, cells in enumerate(self.cells):
            found = cells[first]
            for at in others:
                found = found & cells[at]
            for k in range(row * width, min(len(self.languages), (row + 1) * width)):
                bit = cells.dtype.type(1 << k % width)
                n = np.bincount(owner[(found & bit) != 0], minlength=texts)
                out[:, k] = np.maximum(0, n - total * self.wrong[k]) / max(1e-9, 1 - self.wrong[k])
        return out

    @cached_property
    def wrong(self) -> list[float]:
        """Chance that a language's filter has a trigram that was never put in."""
        width = 8 * self.cells.itemsize
        full = [np.count_nonzero(self.cells[k // width] & self.cells.dtype.type(1 << k % width)) for k in range(len(self.languages))]
        return [(n / self.cells.shape[1]) ** len(HASH_FACTORS) for n in full]


def train(labelled: DataFrame, per_language: int = 2000, cells: int = 1 << 22, share: float = 0.3) -> LanguageFilters:
    """Learn the filters from doc_id, text and lang.

    Uses at most ``per_language`` documents of each language. A trigram enters
    a language's filter if it occurs there more than twice, and at least
    ``share`` times as often as in the language that uses it most. Rows with
    a null lang are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for part in slices(batch):
                grams, owner = trigrams(part.column("text"), letters)
                langs = part.column("lang").dictionary_encode()
                of = langs.indices.to_numpy()[owner]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    own, n = np.unique(grams[of == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    labels = labelled.select("doc_id", F.col("lang").cast("string"))
    sample = labelled_sample(labelled, labels, "lang", per_language).select("text", "lang")
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.where("n > 2").toPandas()
    languages = sorted(found["lang"].unique())
    found["rate"] = found["n"] / found.groupby("lang")["n"].transform("sum")
    found = found[found["rate"] >= share * found.groupby("gram")["rate"].transform("max")]
    grams = [found.loc[found["lang"] == x, "gram"].to_numpy(np.int64).view(np.uint64) for x in languages]
    return LanguageFilters.build(languages, grams, cells)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score.

    ``docs`` needs doc_id and text; other columns are ignored. A text that
    is null or has no letter gets ``und`` and score 0. ``score`` is the
    winner's part of its own and the runner-up's hits; a tie goes to the
    first language in alphabetical order. Repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = _letters(), shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                grams, owner = trigrams(part.column("text"), letters)
                hits = known.hits(grams, owner, part.num_rows)
                hits = np.hstack([hits, np.zeros((part.num_rows, 1))])
                has_letter = np.bincount(owner, minlength=part.num_rows) > 0
                best = np.where(has_letter & (len(known.languages) > 0), hits.argmax(axis=1), len(known.languages))
                top = np.sort(hits, axis=1)[:, -2:] if hits.shape[1] > 1 else np.zeros((part.num_rows, 2))
                score = np.where(has_letter, top[:, 1] / np.maximum(top.sum(axis=1), 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")
