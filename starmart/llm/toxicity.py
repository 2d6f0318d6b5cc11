"""Toxicity scores from a subsequence string kernel.

Two words are similar if they share many three-letter subsequences, where
letters further apart count less. An insult with gaps or inserted characters
therefore stays close to the plain one. A support vector machine over this
kernel, restricted to the span of a few landmark words (Nyström), learns from
sentences of labelled documents, each seen through its most insulting word. A
document's score follows its most insulting sentence.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.chunks import ChunkIndex, Growing, slices
from starmart.llm.samples import labelled_sample
from starmart.llm.storage import stored

LETTERS, WIDTH, STEP, DECAY = 64, 16, 8, 0.7
THRESHOLD = 0.7
LOWEST = -10.0
BLOCK_ROWS = 2048
#: Distinct words a task remembers; Python workers keep much of that memory after the task.
MOST_WORDS = 200_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter class of each code point: 0 for no letter, 1-26 for a-z, the rest spread over 27-63."""
    out = np.array([27 + c % 37 if chr(c).isalpha() else 0 for c in range(0x110000)], np.int32)
    for k, (low, high) in enumerate(zip(string.ascii_lowercase, string.ascii_uppercase)):
        out[[ord(low), ord(high)]] = k + 1
    return out


def windows(words: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows of ``WIDTH`` letter classes padded with 0, the word of each row).

    Only letters count. A longer word gives several rows that overlap.
    """
    codes = classes[np.frombuffer("\n".join([*map(str.lower, words), ""]).encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.frombuffer("\n".join([*map(str.lower, words), ""]).encode("utf-32-le", "surrogatepass"), "<u4") == 10
    owner = np.cumsum(ends) - ends
    letters, owner = codes[codes > 0], owner[codes > 0]
    sizes = np.bincount(owner, minlength=len(words))
    begins = np.cumsum(sizes) - sizes
    rows = 1 + np.maximum(0, -(-(sizes - WIDTH) // STEP))
    word = np.repeat(np.arange(len(words)), rows)
    first = (np.arange(len(word)) - np.repeat(np.cumsum(rows) - rows, rows)) * STEP
    at = first[:, None] + np.arange(WIDTH)
    inside = at < sizes[word][:, None]
    letters = np.append(letters, 0)
    return np.where(inside, letters[np.where(inside, begins[word][:, None] + at, -1)], 0), word


def norms(rows: np.ndarray) -> np.ndarray:
    """Square root of each row's kernel value with itself."""
    n, used = len(rows), int((rows > 0).sum(axis=1).max(initial=0))
    same = [[(rows[:, i] == rows[:, j]) & (rows[:, i] > 0) for j in range(used)] for i in range(used)]
    tails = np.ones((used + 1, used + 1, n), np.float32)
    total = np.zeros(n, np.float32)
    for _ in range(3):
        total = np.zeros(n, np.float32)
        longer = np.zeros_like(tails)
        for i in range(used):
            run = np.zeros(n, np.float32)
            for j in range(used):
                hit = DECAY * DECAY * np.where(same[i][j], tails[i, j], 0)
                total += hit
                run = DECAY * run + hit
                longer[i + 1, j + 1] = DECAY * longer[i, j + 1] + run
        tails = longer
    return np.sqrt(total)


def subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """(number of the three letters in each row, weight) for every choice of three places."""
    used = int((rows > 0).sum(axis=1).max(initial=0))
    for i in range(used):
        for j in range(i + 1, used):
            two = rows[:, i] * LETTERS * LETTERS + rows[:, j] * LETTERS
            for k in range(j + 1, used):
                yield np.where(rows[:, k] > 0, two + rows[:, k], 0), DECAY ** (k - i + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of three-letter subsequences, and the margin that means toxic."""

    weights: np.ndarray
    bias: float
    threshold: float = 0.0
    slope: float = 4.0

    def margins(self, words: list[str], classes: np.ndarray) -> np.ndarray:
        """Signed distance of each word from the boundary; positive means insulting."""
        rows, word = windows(words, classes)
        out = np.full(len(words), -np.inf, np.float32)
        order = np.argsort((rows > 0).sum(axis=1), kind="stable")
        for part in np.array_split(order, max(1, len(order) // 4096)):
            some = rows[part]
            raw = np.zeros(len(some), np.float32)
            for at, weight in subsequences(some):
                raw += np.float32(weight) * self.weights[at]
            np.maximum.at(out, word[part], raw / np.maximum(norms(some), 1e-6) + self.bias)
        return out

    def score(self, margin: np.ndarray) -> np.ndarray:
        """0 to 1, and ``THRESHOLD`` at the boundary."""
        z = np.clip(self.slope * (margin - self.threshold), -30, 30) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-z))


#: Calls nothing toxic.
NEVER = ToxicityModel(np.zeros(LETTERS**3, np.float32), -1.0)


def _features(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(subsequence numbers, weights, norms) of rows, for kernel values with a few landmarks."""
    found = list(subsequences(rows))
    return np.array([at for at, _ in found]), np.array([w for _, w in found], np.float32), np.maximum(norms(rows), 1e-6)


def fit_machine(insults: list[str], clean: list[str], landmarks: list[str], classes: np.ndarray, cost: float = 10.0) -> ToxicityModel:
    """Squared-hinge support vector machine in the landmarks' span."""
    marks = windows(landmarks, classes)[0]
    bad = windows(insults, classes)[0]
    rows = np.vstack([bad, windows(clean, classes)[0]])
    y = np.repeat([1.0, -1.0], [len(bad), len(rows) - len(bad)])
    mark_at, mark_weight, mark_size = _features(marks)
    # Only the subsequences that landmarks have get a column; column 0 stands for all others.
    used = np.setdiff1d(mark_at, [0])
    column = np.zeros(LETTERS**3, np.int32)
    column[used] = np.arange(1, len(used) + 1)
    dense = np.zeros((len(marks), len(used) + 1), np.float32)
    for m in range(len(marks)):
        dense[m] = np.bincount(column[mark_at[:, m]], mark_weight, len(used) + 1) / mark_size[m]
    dense[:, 0] = 0
    k_marks = np.array([mark_weight @ own[column[mark_at]] / mark_size for own in dense]).T
    k_rows = np.empty((len(rows), len(marks)))
    for begin in range(0, len(rows), BLOCK_ROWS):
        at, weight, size = _features(rows[begin : begin + BLOCK_ROWS])
        at = column[at]
        for m, own in enumerate(dense):
            k_rows[begin : begin + BLOCK_ROWS, m] = weight @ own[at] / size
    values, vectors = np.linalg.eigh((k_marks + k_marks.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-4))
    z = np.hstack([k_rows @ root, np.ones((len(rows), 1))])
    balance = cost * np.where(y > 0, (y < 0).sum() / max(1, (y > 0).sum()), 1.0)
    w = np.zeros(z.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6

    def loss(v: np.ndarray) -> float:
        return float(v @ ridge @ v + balance @ np.maximum(0, 1 - y * (z @ v)) ** 2)

    for _ in range(60):  # Newton steps, halved until the loss falls
        active = y * (z @ w) < 1
        za = z[active] * balance[active][:, None]
        step = np.linalg.solve(ridge + z[active].T @ za, za.T @ y[active]) - w
        size_of_step = 1.0
        while size_of_step > 1e-6 and loss(w + size_of_step * step) > loss(w):
            size_of_step /= 2
        w = w + size_of_step * step
        if size_of_step * np.abs(step).max() < 1e-6:
            break
    weights = np.zeros(LETTERS**3, np.float32)
    weights[used] = ((root @ w[:-1]) @ dense)[1:]
    return ToxicityModel(weights, float(w[-1]))


def _word_counts(sample: DataFrame) -> DataFrame:
    """Number of toxic and of clean documents with each word.

    Documents that share the smallest or largest of two hashes of their
    three-word sequences, directly or through others, count once: copies of
    one text don't pass for evidence.
    """
    words = F.split(F.lower(F.regexp_replace("text", r"[^\p{L}\s]", "")), r"\s+")
    texts = sample.select("doc_id", "toxic", words.alias("words"))
    marks, ends = texts, []
    for seed in (0, 1):
        triples = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - 2)), lambda k, seed=seed: F.xxhash64(F.slice("words", k, 3), F.lit(seed)))
        marks = marks.withColumn("triples", triples).withColumn(f"low{seed}", F.array_min("triples")).withColumn(f"high{seed}", F.array_max("triples")).drop("triples")
        ends += [f"low{seed}", f"high{seed}"]
    # Only the marks are grouped; the words follow once.
    groups = marks.select("doc_id", "toxic", *ends, F.col("low0").alias("group"))
    for end in ends[1:] + ends:
        groups = groups.withColumn("group", F.min("group").over(Window.partitionBy("toxic", end)))
    apart = texts.join(groups.select("doc_id", "toxic", "group"), ["doc_id", "toxic"]).groupBy("toxic", "group").agg(F.min("words").alias("words"))
    each = apart.select("toxic", F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") > 2)
    return each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def telling_words(counts: pd.DataFrame) -> list[str]:
    """Words whose toxic documents can't be chance, most frequent first.

    At least 19 in 20 documents with the word are toxic, and if labels were
    dealt at random, fewer than one word in a hundred such lists would pass.
    """
    by_chance = counts["toxic"].sum() / max(1, counts["toxic"].sum() + counts["clean"].sum())
    least = np.log(100 * max(1, len(counts))) / -np.log(min(0.99, max(0.01, by_chance)))
    found = counts[(counts["toxic"] >= least) & (counts["toxic"] >= 19 * counts["clean"])]
    return found.sort_values(["toxic", "word"], ascending=[False, True])["word"].tolist()


def _in_one_task(rows: DataFrame, fit: Callable[[pd.DataFrame], ToxicityModel]) -> ToxicityModel:
    """Fit a machine to all ``rows`` in a task of its own, which spares the driver; ``rows`` come from a bounded sample."""
    columns = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(pd.concat([b.to_pandas() for b in batches] or [pd.DataFrame(columns=columns)]))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], names=["weights", "bias"])

    found = rows.coalesce(1).mapInArrow(run, "weights binary, bias double").head()
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.bias) if found else NEVER


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000, landmarks: int = 240, frequent: int = 3000) -> ToxicityModel:
    """Learn from doc_id and text of ``docs``, and doc_id and toxic (0 or 1) of ``labels``; null labels are ignored.

    Uses at most ``per_label`` documents of each label. Words that occur almost
    only in toxic documents, against the ``frequent`` most common clean words,
    give a first machine, which rates all sentences. The final machine learns
    from toxic sentences that outrate every clean one, through their most
    insulting words if two toxic texts have these, and from all words near the
    boundary in clean sentences.
    Without documents of both labels, nothing is toxic. The same rows always
    give the same machine.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int")), "toxic", per_label)
    counts = stored(_word_counts(sample), "words")
    half = landmarks // 2

    def split(words: pd.DataFrame) -> tuple[list[str], list[str]]:
        clean = words[words["clean"] > 0].sort_values(["clean", "word"], ascending=[False, True])
        return telling_words(words), clean["word"].tolist()[:frequent]

    def first(words: pd.DataFrame) -> ToxicityModel:
        insults, clean = split(words)
        return fit_machine(insults, clean, insults[:half] + clean[:half], _classes()) if insults and clean else NEVER

    start = _in_one_task(counts, first)
    if not start.weights.any():
        return NEVER
    tops = sentence_words(sample, start).groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"), F.max("margin").alias("margin"))

    def final(found: pd.DataFrame) -> ToxicityModel:
        words, found = found[found["margin"].isna()], found[found["margin"].notna()].sort_values(["margin", "word"], ascending=[False, True])
        insults, clean = split(words)
        apart = {*words[(words["toxic"] > 1) & (words["clean"] == 0)]["word"]}
        above = found[(found["clean"].cumsum() == 0) & (found["margin"] > 0)]["word"]
        bad = sorted({*insults, *(w for w in above if "".join(filter(str.isalpha, w)).lower() in apart)})
        near = found[(found["clean"] > 0) & ~found["word"].isin(bad)]["word"].tolist()
        return fit_machine(bad, near + clean[: frequent // 3], insults[:half] + (near + clean)[:half], _classes())

    model = _in_one_task(tops.unionByName(counts.withColumn("margin", F.lit(None).cast("double"))), final)
    found = document_margins(sample.select(F.col("toxic").cast("long").alias("doc_id"), "text"), model).toPandas()
    return calibrated(model, found["margin"].to_numpy(), found["doc_id"].to_numpy() == 1)


def calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the threshold in the middle of the widest gap between the cuts that err least."""
    order = np.argsort(margins, kind="stable")
    m, t = np.maximum(margins[order], -10), toxic[order]
    missed = np.concatenate([[0], np.cumsum(t)])
    wrong = np.concatenate([[(~t).sum()], (~t).sum() - np.cumsum(~t)])
    error = missed + wrong
    ends = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    gap = np.where(error == error.min(), np.diff(ends), -1)
    k = int(gap.argmax())
    return ToxicityModel(model.weights, model.bias, float(ends[k] + ends[k + 1]) / 2, 4 / max(0.2, float(gap[k])))


class DocumentScorer:
    """Margins of whole texts, remembering words across batches."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model, self._classes = model, _classes()
        self._margins, self._letters = Growing(np.float32), Growing(np.int32)
        self._words: list[str] = []
        self._index = ChunkIndex(self._learn, self._forget, MOST_WORDS)

    def _learn(self, words: list[str]) -> None:
        self._margins.extend(np.maximum(self._model.margins(words, self._classes), LOWEST))
        self._letters.extend(np.array([ord(w) if len(w) == 1 else 0 for w in words], np.int32))
        self._words.extend(words)

    def _forget(self) -> None:
        self._words.clear()
        self._margins.clear()
        self._letters.clear()

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Margin of each text's most insulting word; ``LOWEST`` without letters.

        Runs of four or more single letters (an insult spelt with spaces)
        also count as one word.
        """
        chunks, offsets = self._index.numbers(texts)
        most = np.full(len(texts), LOWEST, np.float64)
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            most[full] = np.maximum.reduceat(self._margins.values[chunks], offsets[full])
        letters = self._letters.values[chunks]
        # No run crosses texts: each text's chunks are followed by a gap.
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        spelt = np.zeros(len(chunks) + len(texts) + 1, np.int32)
        spelt[np.arange(len(chunks)) + owner + 1] = letters
        edges = np.flatnonzero(np.diff(spelt > 0)) + 1
        runs = [(b, e) for b, e in edges.reshape(-1, 2).tolist() if e - b > 3]
        if runs:
            words = ["".join(map(chr, spelt[b:e])) for b, e in runs]
            gaps = offsets[1:] + np.arange(len(texts)) + 1
            np.maximum.at(most, np.searchsorted(gaps, [b for b, _ in runs]), self._model.margins(words, self._classes))
        return most


    def telling_words(self, sentences: pa.Array, clean: np.ndarray, least: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(word, margin, position) of each sentence's most insulting word, and of every other from ``least`` on in ``clean`` ones."""
        chunks, offsets = self._index.numbers(sentences)
        margins, owner = self._margins.values[chunks], np.repeat(np.arange(len(sentences)), np.diff(offsets))
        order = np.lexsort((margins, owner))
        tells = clean[owner] & (margins >= least)
        tells[order[np.flatnonzero(np.diff(owner[order], append=len(sentences)))]] = True
        return [self._words[c] for c in chunks[tells]], margins[tells].astype(np.float64), owner[tells]


def sentence_words(sample: DataFrame, model: ToxicityModel, least: float = -1.0) -> DataFrame:
    """toxic, word and margin: what each sentence says about insults, with its document's label.

    One insult makes a sentence toxic, so such a sentence gives its most
    insulting word. A clean one has none: it gives all its words from the
    margin ``least`` on.
    """
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = DocumentScorer(shared.value)
        for batch in batches:
            for part in slices(batch):
                sentences = pc.split_pattern_regex(pc.fill_null(part.column("text"), ""), r"[.!?]+\s+|\n+")
                labels = part.column("toxic").to_numpy()[pc.list_parent_indices(sentences).to_numpy()]
                words, margins, owner = scorer.telling_words(pc.list_flatten(sentences), labels == 0, least)
                yield pa.RecordBatch.from_arrays([pa.array(labels[owner]), pa.array(words, pa.string()), pa.array(margins)], names=["toxic", "word", "margin"])

    return sample.select("toxic", "text").mapInArrow(run, "toxic int, word string, margin double")


def document_margins(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and margin of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = DocumentScorer(shared.value)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer.margins(part.column("text")))], names=["doc_id", "margin"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, margin double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not predicted toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = DocumentScorer(shared.value)
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(scorer.margins(part.column("text")) < shared.value.threshold))

    return docs.mapInArrow(run, docs.schema)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), predicted (1 from ``THRESHOLD``).

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts get a low score. Repeated rows give repeated rows.
    """
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), model.slope * (F.col("margin") - model.threshold)))
    score = 1 / (1 + F.exp(-(z + float(np.log(THRESHOLD / (1 - THRESHOLD))))))
    scored = document_margins(docs, model).select("doc_id", score.alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
