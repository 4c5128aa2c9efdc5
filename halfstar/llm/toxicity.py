"""Scores texts for toxicity with a recurrent network over words and characters.

Each word enters with what its whole form and its letter sequences of four lengths
say about toxicity: how much more often they occur in toxic texts than chance
would have it. So a word never seen before is judged by its parts. A bidirectional
gated recurrent network with attention pooling reads overlapping windows of words
from the first to the last, and the document's score follows from all its windows.

Training takes a bounded sample of labelled rows. Evidence for a training text
comes from the other texts only, so the network learns how far to trust it.
Scoring is one pass over the table; each text is scored by itself.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import labelled_sample, read_parquet, text_or_empty
from halfstar.llm.recurrent import RecurrentNetwork

FIT_ROWS = 8_000
WINDOW, STRIDE = 32, 16
BUCKETS = 1 << 18
LENGTHS = (3, 4, 5, 6)
N_INPUTS = 2 + len(LENGTHS)
FOLDS = 4
THRESHOLD = 0.3
# Words and windows handled at once; bounds memory.
SLICE_WORDS = 200_000
SLICE_WINDOWS = 2_048

_LETTERS = bytes(32 if chr(b) in string.punctuation + string.whitespace else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def word_parts(words: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Buckets of whole words, and for each length the buckets of all letter
    sequences with the number of the word they belong to. Words are framed by a
    blank, so a sequence can tell a beginning."""
    buffer = np.frombuffer(b" " + b" ".join(words) + b" " * max(LENGTHS), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    # ends[i]: place of the blank after the word that owns place i
    ends = np.cumsum(sizes)[owner]
    rolling, parts = np.zeros(len(owner), np.uint64), []
    places = np.arange(len(owner))
    for k in range(max(LENGTHS)):
        rolling = rolling * np.uint64(1_000_003) + buffer[k:k + len(owner)] + np.uint64(1)
        if k + 1 in LENGTHS:
            inside = np.flatnonzero(places + k <= ends)
            mixed = (rolling[inside] + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            parts.append(((mixed >> np.uint64(46)).astype(np.int64), owner[inside]))
    # a word's own bucket: a sum over its letters weighted by their place
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    letters = (buffer[1:len(owner) + 1] + np.uint64(7)) * (np.uint64(2 * 1) * (places - begins[owner]).astype(np.uint64) + np.uint64(1))
    letters = (letters * np.uint64(0x9E3779B97F4A7C15)) ^ ((letters + np.uint64(3)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(17))
    whole = np.add.reduceat(letters, begins) if len(words) else np.zeros(0, np.uint64)
    return (whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64), parts


@dataclass
class Evidence:
    """Per bucket, how far its share of toxic texts is above chance, in steps of
    the spread to expect; squeezed into -1 to 1. Row 0: words, row 1: sequences."""

    table: np.ndarray

    @classmethod
    def from_counts(cls, toxic: np.ndarray, all_: np.ndarray, rate: float) -> Evidence:
        expected = all_ * rate
        return cls(np.tanh((toxic - expected) / np.sqrt(expected + 1) / 4).astype(np.float32))

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Network inputs of each word; a last row of zeros stands for no word."""
        out = np.zeros((len(words) + 1, N_INPUTS), np.float32)
        if words:
            whole, parts = word_parts(words)
            out[:-1, 0] = self.table[0][whole]
            for k, (buckets, owner) in enumerate(parts):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                out[owner[first], 1 + k] = np.maximum.reduceat(self.table[1][buckets], first) if len(first) else 0
            out[:-1, -1] = 1
        return out


def windows(n_words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text."""
    return np.arange(0, max(n_words - WINDOW, 0) + STRIDE, STRIDE) if n_words > WINDOW else np.zeros(1, np.int64)


def window_inputs(texts: list[list[bytes]], evidence: Evidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word table, word numbers by window and step, text of each window)."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    flat = np.fromiter((numbers[w] for t in texts for w in t), np.int64, sum(map(len, texts)))
    table = evidence.inputs(list(numbers))
    flat = np.concatenate((flat, [len(numbers)]))
    at, places, owner = 0, [], []
    for k, t in enumerate(texts):
        first = windows(len(t))
        place = first[:, None] + np.arange(WINDOW)
        places.append(np.where(place < len(t), place + at, len(flat) - 1))
        owner.append(np.full(len(first), k))
        at += len(t)
    return table, flat[np.concatenate(places)], np.concatenate(owner)


def pooled(logits: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """What a document's windows say together: the two highest logits, their sum of
    positive evidence, and the number of windows."""
    first = np.searchsorted(owner, np.arange(n))
    order = np.lexsort((-logits, owner))
    ranked = logits[order]
    count = np.diff(np.append(first, len(owner)))
    top, second = ranked[first], ranked[first + (count > 1)]
    total = np.add.reduceat(np.logaddexp(0, logits), first)
    return np.column_stack((top, second, np.log1p(total), np.log(count)))


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: RecurrentNetwork
    weights: np.ndarray

    def _logits(self, table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        out = np.empty(len(numbers), np.float32)
        for at in range(0, len(numbers), SLICE_WINDOWS):
            part = numbers[at:at + SLICE_WINDOWS].T
            mask = part != len(table) - 1
            mask[0] = True
            out[at:at + SLICE_WINDOWS] = self.network.logits(table[part], mask)
        return out

    def features(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        """``pooled`` of each text. Only the words of one slice are held at a time."""
        out, block, size = [np.zeros((0, 4))], [], 0

        def close() -> None:
            table, numbers, owner = window_inputs(block, self.evidence)
            out.append(pooled(self._logits(table, numbers), owner, len(block)))
        for t in texts:
            block.append(t)
            size += len(t)
            if size >= SLICE_WORDS:
                close()
                block, size = [], 0
        if block:
            close()
        return np.concatenate(out)

    def score(self, texts: list[str]) -> np.ndarray:
        found = self.features(words_of(t) for t in texts)
        return 1 / (1 + np.exp(-np.clip(found @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and intercept of a logistic regression, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) + ridge * np.append(w[:-1], 0)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag([ridge] * (len(w) - 1) + [1e-3]), grad)
    return w


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fits evidence, network and document weights on labelled texts."""
    shared: dict[bytes, bytes] = {}  # one object for each different word
    words = [[shared.setdefault(w, w) for w in words_of(t)] for t in texts]
    labels = labels.astype(np.float32)
    fold = np.arange(len(words)) % FOLDS
    counts = np.zeros((FOLDS, 2, 2, BUCKETS), np.float32)  # fold, label, kind, bucket
    for k, text in enumerate(words):
        if text:
            whole, parts = word_parts(list(set(text)))
            counts[fold[k], int(labels[k]), 0, np.unique(whole)] += 1
            counts[fold[k], int(labels[k]), 1, np.unique(np.concatenate([b for b, _ in parts]))] += 1
    rate = float(labels.mean()) if len(labels) else 0.0
    evidence_of = lambda c: Evidence.from_counts(c[1], c.sum(axis=0), rate)
    model = ToxicityModel(evidence_of(counts.sum(axis=0)), RecurrentNetwork(N_INPUTS), np.zeros(5))
    if not 0 < labels.sum() < len(labels):
        model.weights[-1] = np.log((rate + 1e-3) / (1 - rate + 1e-3))
        return model
    # the windows with the most evidence carry a text's label
    chosen, masks, of = [], [], []
    inside = [evidence_of(counts.sum(axis=0) - counts[f]) for f in range(FOLDS)]
    for f in range(FOLDS):
        for k in np.flatnonzero(fold == f).tolist():
            table, numbers, _ = window_inputs([words[k]], inside[f])
            strength = table[:, :-1].sum(axis=1)
            top = np.argsort(-np.sort(strength[numbers], axis=1)[:, -3:].sum(axis=1), kind="stable")[:2]
            chosen.append(table[numbers[top]])
            masks.append(numbers[top] != len(table) - 1)
            of += [labels[k]] * len(top)
    x, mask = np.concatenate(chosen).transpose(1, 0, 2).copy(), np.concatenate(masks).T.copy()
    mask[0] = True
    model.network.fit(x, mask, np.array(of, np.float32))
    found, y = [], []
    for f in range(FOLDS):
        rows = np.flatnonzero(fold == f)
        found.append(ToxicityModel(inside[f], model.network, model.weights).features([words[k] for k in rows]))
        y.append(labels[rows])
    found, y = np.concatenate(found), np.concatenate(y)
    model.weights = _logistic(found, y)
    # move the best cut to THRESHOLD
    value = found @ model.weights[:-1] + model.weights[-1]
    order = np.argsort(-value, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    at = int(np.argmax(f1))
    cut = (value[order[at]] + value[order[min(at + 1, len(y) - 1)]]) / 2
    model.weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - cut
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> ToxicityModel:
    """Trains on at most ``most`` labelled rows, the same ones on each run."""
    rows = labelled_sample(docs, labels, "toxic", most).select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, 0 to 1; higher is more likely toxic.

    Null and empty texts are scored as one window without words. A column of that
    name is replaced. Repeated rows get equal scores.
    """
    key = "_toxicity_text"
    carried = [c for c in docs.columns if c.lower() != "toxicity"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = model.score(b.column(b.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(scores, pa.float64())], [*carried, "toxicity"])
    source = docs.select(*carried, text_or_empty().alias(key))
    schema = docs.select(*carried, F.lit(0.0).alias("toxicity")).schema
    return source.mapInArrow(add, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, fit_toxicity(docs, labels)).where(F.col("toxicity") < threshold).select("row.*")


def held_out() -> Column:
    """A fixed quarter of the documents, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from a model that never saw a held-out one."""
    docs, labels = read_parquet(spark, data_dir, "documents"), read_parquet(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
