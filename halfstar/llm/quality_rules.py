"""Quality rules and an isolation forest over their statistics.

Each text yields a few statistics: words, symbols, repeated lines, repeated
passages and so on. Two fixed rules reject texts that are too short or mostly
repetition. An isolation forest judges the rest: random splits of the statistics
separate unusual texts after few steps, so a short mean path marks an anomaly. The
path length below which a text is rejected comes from labelled rows.

The forest and its threshold are fitted on all labelled rows. Their statistics are
rounded, so many rows are equal, and one pass over the texts counts them into a
table of different points; trees are grown on those counts. In a second pass every
text is judged by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import BLANKS, read_parquet, text_or_empty

N_TREES = 200
TREE_DEPTH = 10
STEADY = 200
STEPS = np.array([1, 0.05, 0.05, 0.05])

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?;:()[]{}=/\\@^~_`\"'"
LINE_BLANKS = BLANKS.replace("\n", "").encode()

POINT = ["word_length", "symbols", "capitals", "marks"]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def statistics(text: str) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    count = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in data.split(b"\n") if x.strip(LINE_BLANKS)]
    return (len(words), len(text) - count(BLANKS.encode()), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), count(CAPITALS), count(MARKS), len(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five found more than once in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = covered = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            total += at + WINDOW - max(at, covered)
            covered = at + WINDOW
    return total


def features(stats: np.ndarray) -> np.ndarray:
    """Word length and the shares of symbols, capitals and marks. Repetition is
    left to the fixed rules. ``STEADY`` characters are added to each text's
    length, so that a few marks in a short text do not look unusual, and values
    are rounded to ``STEPS``, so that no split tells ordinary texts apart."""
    words, chars, symbols, _, _, capitals, marks, _ = stats.astype(np.float64).T
    steady = chars + STEADY
    shares = np.column_stack((steady / (words + STEADY / 5), symbols / steady, capitals / steady, marks / steady))
    return np.round(shares / STEPS)


def base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEATED_PERCENT * stats[:, 0])


def mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean number of splits that isolate one of ``n`` random points."""
    n = np.asarray(n, np.float64)
    safe = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(safe - 1) + np.euler_gamma) - 2 * (safe - 1) / safe, (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Trees as flat arrays: ``child`` holds the left child, the right one
    follows it; leaves point to themselves and carry their path length."""

    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path: np.ndarray
    roots: np.ndarray
    depth: int
    scale: float
    threshold: float = np.inf

    @classmethod
    def fit(cls, points: np.ndarray, rows: np.ndarray, seed: int = 7, n_trees: int = N_TREES,
            most_depth: int = TREE_DEPTH) -> IsolationForest:
        """Grown on ``points``, each standing for so many ``rows``."""
        rng = np.random.default_rng(seed)
        column, cut, child, path, roots = [], [], [], [], []

        def node() -> int:
            for a in (column, cut, child, path):
                a.append(0)
            child[-1] = len(child) - 1
            return len(child) - 1

        def grow(at: int, part: np.ndarray, n: np.ndarray, depth: int) -> None:
            low, high = part.min(axis=0), part.max(axis=0)
            open_ = np.flatnonzero(high > low)
            if depth == most_depth or not len(open_):
                path[at], cut[at] = depth + float(mean_path(n.sum())), np.inf
                return
            column[at] = int(rng.choice(open_))
            cut[at] = rng.uniform(low[column[at]], high[column[at]])
            left = part[:, column[at]] <= cut[at]
            child[at] = node()
            node()
            grow(child[at], part[left], n[left], depth + 1)
            grow(child[at] + 1, part[~left], n[~left], depth + 1)

        for _ in range(n_trees if len(points) else 0):
            roots.append(node())
            grow(roots[-1], points, rows, 0)
        return cls(np.array(column, np.int32), np.array(cut), np.array(child, np.int32), np.array(path),
                   np.array(roots, np.int32), most_depth, max(float(mean_path(rows.sum())), 1.0))

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly score, 0 to 1: higher for shorter mean paths."""
        if not len(self.roots):
            return np.zeros(len(points))
        total = np.zeros(len(points))
        row = np.arange(len(points))
        for root in self.roots.tolist():
            at = np.full(len(points), root)
            for _ in range(self.depth):
                right = points[row, self.column[at]] > self.cut[at]
                at = self.child[at] + right
            total += self.path[at]
        return 2.0 ** (-total / len(self.roots) / self.scale)


def best_threshold(scores: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The score that best tells labelled rows apart: the share of good rows
    kept plus the share of poor rows rejected is highest there. ``good`` and
    ``poor`` are numbers of rows per score."""
    if not good.any() or not poor.any():
        return np.inf
    order = np.argsort(scores, kind="stable")
    ranked = scores[order]
    gain = np.cumsum(good[order]) / good.sum() - np.cumsum(poor[order]) / poor.sum()
    gain[:-1][ranked[1:] == ranked[:-1]] = -1
    at = int(np.argmax(gain))
    return float((ranked[at] + ranked[at + 1]) / 2) if at + 1 < len(ranked) else np.inf


def text_statistics(docs: DataFrame, forest: IsolationForest | None = None) -> DataFrame:
    """(doc_id, statistics, base_failed, score, kept) per row of ``docs``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = np.array([statistics(t) for t in b.column(1).to_pylist()], np.int64).reshape(-1, len(STATISTICS))
            failed = base_failed(stats)
            score = forest.score(features(stats)) if forest else np.zeros(len(stats))
            kept = ~failed & (score <= forest.threshold if forest else True)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c) for c in stats.T], pa.array(failed), pa.array(score), pa.array(kept)],
                ["doc_id", *STATISTICS, "base_failed", "score", "kept"])
    schema = ("doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
              + ", base_failed boolean, score double, kept boolean")
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(add, schema)


def labelled_points(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(the columns of ``POINT``, good, poor): the different points among all labelled
    rows that pass the fixed rules, and how many good and poor rows lie on each."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = np.column_stack([c.to_numpy() for c in b.columns[1:]]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([b.column(0), *[pa.array(c) for c in features(stats).T]], ["doc_id", *POINT])
    points = (text_statistics(docs).where(~F.col("base_failed")).select("doc_id", *STATISTICS)
              .mapInArrow(place, "doc_id long, " + ", ".join(f"{c} double" for c in POINT)))
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).where("label IS NOT NULL")
    return (points.join(known, "doc_id").groupBy(*POINT)
            .agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") != 1).alias("poor")))


def fit_quality(docs: DataFrame, labels: DataFrame) -> IsolationForest:
    """Fits the forest and its threshold on all labelled rows that pass the fixed
    rules. Without labels of both kinds nothing is rejected."""
    found = labelled_points(docs, labels).toPandas().sort_values(POINT)
    points, good, poor = found[POINT].to_numpy(), found["good"].to_numpy(), found["poor"].to_numpy()
    forest = IsolationForest.fit(points, good + poor)
    forest.threshold = best_threshold(forest.score(points), good, poor)
    return forest


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per row of ``docs``. Null texts count as empty and
    fail; rows are judged one by one, so repeated rows get equal verdicts."""
    return text_statistics(docs, fit_quality(docs, labels))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its statistics and whether it is kept."""
    return judge_quality(read_parquet(spark, data_dir, "documents"), read_parquet(spark, data_dir, "labels"))
