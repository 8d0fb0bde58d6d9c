"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few numbers: how much of it is capitals,
symbols, digits or repeated words and lines, how long its words are, and so on.
The model gives each feature a table of values, one for each interval of the
feature, and each of a few pairs of features a two-way table. A score is the
sum of the values looked up, put through the logistic function, so every part
of it can be read off.

The tables are learned by cyclic boosting. Each round fits a shallow tree on one
feature after another to what is left to explain, and adds a small part of it to
that feature's table. Then the pairs that explain most of the rest get theirs in
the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.llm.samples import bounded_sample

FEATURES = (
    "log_bytes",
    "capitals",
    "digits",
    "symbols",
    "full_stops_and_commas",
    "white_space",
    "beyond_ascii",
    "word_bytes",
    "longest_word",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "symbol_endings",
    "capital_words",
    "line_words",
    "repeated_lines",
)
#: Intervals of a feature in its own table, and in the tables of pairs.
BINS, PAIR_BINS = 48, 8
#: Labelled documents to learn from, at most. They are chosen by a hash of their id.
TRAINING_ROWS = 20_000

_CAPITALS = np.arange(ord("A"), ord("Z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_SPACE = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_STOPS = np.frombuffer(b".,;:?()-'\"", np.uint8)
_SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS])
_SYMBOL_ENDS = tuple(bytes([c]) for c in _SYMBOLS)


def features(text: bytes) -> list[float]:
    """The numbers that describe a whole UTF-8 text, in the order of FEATURES."""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n = max(1, len(words))
    tally = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    n_lines = max(1, len(lines))
    return [
        float(np.log1p(len(text))),
        counts[_CAPITALS].sum() / size,
        counts[_DIGITS].sum() / size,
        counts[_SYMBOLS].sum() / size,
        counts[_STOPS].sum() / size,
        counts[_SPACE].sum() / size,
        counts[128:].sum() / size,
        sum(map(len, words)) / n,
        float(np.log1p(max(map(len, words), default=0))),
        len(tally) / n**0.8,
        max(tally.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(w.endswith(_SYMBOL_ENDS) for w in tally) / max(1, len(tally)),
        sum(map(bytes.isupper, tally)) / max(1, len(tally)),
        len(words) / n_lines,
        1 - len(set(lines)) / n_lines,
    ]


def _feature_rows(texts: list[bytes]) -> np.ndarray:
    return np.array([features(t) for t in texts], np.float64).reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    """Lookup tables whose sum is the log-odds of a positive label."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a positive label for each row of features."""
        total = np.full(len(rows), self.base)
        for column, edges, table in zip(rows.T, self.edges, self.tables, strict=False):
            total += table[np.searchsorted(edges, column, "right")]
        for left, right, table in self.pairs:
            a = np.searchsorted(self.pair_edges[left], rows[:, left], "right")
            total += table[a, np.searchsorted(self.pair_edges[right], rows[:, right], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _split(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Values of a tree of some depth over the bins of a feature, by Newton steps."""
    whole = gradient.sum() / (weight.sum() + ridge)
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), whole)
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + ridge) + (gradient.sum() - g) ** 2 / (weight.sum() - w + ridge)
    cut = int(np.argmax(gain)) + 1
    sides = (slice(None, cut), slice(cut, None))
    return np.concatenate([_split(gradient[s], weight[s], depth - 1, ridge) for s in sides])


def _split_pair(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Values of a tree that cuts each of two features once, and what it explains."""
    best, values = -1.0, np.zeros_like(gradient)
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    for i in range(gradient.shape[0] - 1):
        for j in range(gradient.shape[1] - 1):
            gs = np.array([g[i, j], g[i, -1] - g[i, j], g[-1, j] - g[i, j], g[-1, -1] - g[i, -1] - g[-1, j] + g[i, j]])
            ws = np.array([w[i, j], w[i, -1] - w[i, j], w[-1, j] - w[i, j], w[-1, -1] - w[i, -1] - w[-1, j] + w[i, j]])
            if (gain := float((gs**2 / (ws + ridge)).sum())) > best:
                best, leaf = gain, gs / (ws + ridge)
                values = np.empty_like(gradient)
                values[: i + 1, : j + 1], values[: i + 1, j + 1 :] = leaf[0], leaf[1]
                values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf[2], leaf[3]
    return values, best


def fit(
    rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_count: int = 4, rate: float = 0.1, ridge: float = 5.0
) -> AdditiveModel:
    """Learn the tables from rows of features and labels of 0 or 1.

    Without both kinds of label there is nothing to tell apart, and every score
    is the share of positive labels, or 1 without any labels.
    """
    share = labels.mean() if len(labels) else 1.0
    model = AdditiveModel(base=float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    if share in (0.0, 1.0):
        return model

    def cuts(column: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="nearest"))

    model.edges = [cuts(c, BINS) for c in rows.T]
    model.pair_edges = [cuts(c, PAIR_BINS) for c in rows.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, rows.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.base)

    def slopes(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, at in zip(model.tables, bins, strict=True):
            gradient, weight = (np.bincount(at, s, len(table)) for s in slopes(total))
            step = rate * _split(gradient, weight, 2, ridge)
            table += step
            total += step[at]

    def grid(left: int, right: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.pair_edges[left]) + 1, len(model.pair_edges[right]) + 1)
        a, b = (np.searchsorted(model.pair_edges[i], rows[:, i], "right") for i in (left, right))
        return a * shape[1] + b, shape

    def pair_tree(at: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, float]:
        sums = (np.bincount(at, s, shape[0] * shape[1]).reshape(shape) for s in slopes(total))
        return _split_pair(*sums, ridge)

    count = rows.shape[1]
    candidates = [(i, j) for i in range(count) for j in range(i + 1, count)]
    gains = [pair_tree(*grid(i, j))[1] for i, j in candidates]
    for k in np.argsort(gains)[::-1][:pair_count]:
        at, shape = grid(*candidates[k])
        model.pairs.append((*candidates[k], np.zeros(shape)))
    grids = [grid(i, j) for i, j, _ in model.pairs]
    for _ in range(rounds // 4):
        for (_, _, table), (at, shape) in zip(model.pairs, grids, strict=True):
            step = rate * pair_tree(at, shape)[0]
            table += step
            total += step.ravel()[at]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from labelled documents, ``most_rows`` of them at most.

    ``labels`` holds ``doc_id`` and the label column. Rows with a null in either
    teach nothing; an id with several labels counts as the highest.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("_label"))
    sample = F.broadcast(bounded_sample(known, "doc_id", most_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(_feature_rows(utf8(batch["text"])).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["_label"], rows], ["_label", "features"])

    found = (
        docs.select("doc_id", "text").join(sample, "doc_id").select("_label", "text")
        .mapInArrow(describe, "_label double, features array<double>").toPandas()
    )
    # Rows come in any order; sums over a fixed order make the model the same each time.
    rows = np.array(found["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(np.c_[rows, found["_label"]].T)
    return fit(rows[order], found["_label"].to_numpy(np.float64)[order])


def with_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score): the probability of good quality of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(shared.value.score(_feature_rows(utf8(batch["text"]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], score], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(_feature_rows(utf8(batch["text"])))
            yield batch.filter(pc.greater_equal(pa.array(score), threshold))

    return docs.mapInArrow(run, docs.schema)
