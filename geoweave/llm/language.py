"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords, which are the runs of 3
and 4 bytes inside its words, word ends included. Subwords share a fixed number
of embeddings by hashing. A linear softmax over the average gives the languages'
probabilities. Embeddings and softmax are learned together by stochastic
gradient descent. The languages are those of the training texts.

Scores are calibrated on training texts that were kept apart: a temperature
makes them match the accuracy, and below ``reject_below`` a prediction is too
uncertain to rely on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.llm.samples import sample_of_each

BUCKETS = 1 << 15
DIMENSIONS = 16
#: Labelled documents to learn from, in equal parts for each language...
TRAINING_ROWS = 2000
#: ...but no fewer than this for each, if there are many languages.
LANGUAGE_ROWS = 25
#: Values looked up at a time, which bounds memory. A longer text is taken in parts.
PART_VALUES = 1 << 21
UNDETERMINED = "und"

#: Letters in lower case; whatever is no letter becomes a space. Bytes beyond ASCII belong to letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def _subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3 and of the 4 bytes that start at each byte; BUCKETS where that is no subword."""
    # Spaces at the end, so that every byte starts something.
    data = np.frombuffer(text.translate(_LETTERS) + b"   ", np.uint8).astype(np.uint32)
    inner = data != 32
    three = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
    four = three | data[3:] << np.uint32(24)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    found = []
    for grams, odd, word in ((three, 2654435761, inner[1:-2]), (four, 2246822519, inner[1:-2] & inner[2:-1])):
        bucket = (grams * np.uint32(odd)) >> shift
        found.append(np.where(word, bucket, np.uint32(BUCKETS)))
    return found[0], found[1]


def _parts(texts: list[bytes], part_bytes: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Texts put together to parts of about ``part_bytes``: number of each text's bytes in it, part.

    Each text stands between spaces of its own, so no subword reaches from one into another.
    """
    sizes, parts, size = np.zeros(len(texts), np.int64), [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), part_bytes):
            piece = text[at : at + part_bytes]
            parts.append(b" " + piece + b" ")
            sizes[i] += len(piece) + 2
            size += len(piece) + 2
            if size >= part_bytes:
                yield sizes, b"".join(parts)
                sizes, parts, size = np.zeros(len(texts), np.int64), [], 0
    if parts:
        yield sizes, b"".join(parts)


def _sums(texts: list[bytes], values: np.ndarray) -> np.ndarray:
    """Per text, the sum of the rows of ``values`` over its subwords. The row after the last bucket is 0."""
    total = np.zeros((len(texts), values.shape[1]))
    for sizes, part in _parts(texts, PART_VALUES // values.shape[1]):
        present = np.flatnonzero(sizes)
        starts = np.r_[0, np.cumsum(sizes[present])[:-1]]
        for bucket in _subwords(part):
            total[present] += np.add.reduceat(values[bucket], starts, axis=0)
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def __post_init__(self) -> None:
        # The average and the softmax are both linear, so each subword's share in every
        # language's logit is known beforehand; a last column counts the subwords.
        known = np.c_[self.embeddings @ self.softmax, np.ones(BUCKETS)]
        self._shares = np.r_[known, np.zeros((1, known.shape[1]))].astype(np.float32)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """A row per text with the calibrated probability of each language."""
        sums = _sums(texts, self._shares)
        return _softmax(sums[:, :-1] / np.maximum(sums[:, -1:], 1) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(
    texts: list[bytes], languages: list[str], epochs: int = 12, rate: float = 4.0, precision: float = 0.99, seed: int = 1
) -> LanguageModel:
    """Learn from labelled texts. Every fifth is kept apart to calibrate scores and the rejection.

    ``reject_below`` is the lowest score from which on at least ``precision`` of
    the predictions for the texts kept apart are right.
    """
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = np.zeros((DIMENSIONS, len(names)))
    target = np.array([names.index(x) for x in languages], np.int64)
    averages = []
    for text in texts:
        count = np.zeros(BUCKETS + 1)
        for _, part in _parts([text], PART_VALUES):
            for found in _subwords(part):
                count += np.bincount(found, minlength=BUCKETS + 1)
        bucket = np.flatnonzero(count[:-1])
        averages.append((bucket, count[bucket] / max(1, count[:-1].sum())))
    apart = np.arange(len(texts)) % 5 == 4
    learned = np.flatnonzero(~apart)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(learned):
            bucket, weight = averages[i]
            hidden = weight @ embeddings[bucket]
            error = _softmax((hidden @ softmax)[None])[0]
            error[target[i]] -= 1
            back = softmax @ error
            softmax -= step * np.outer(hidden, error)
            embeddings[bucket] -= step * np.outer(weight, back)
    model = LanguageModel(names, embeddings, softmax)
    if not apart.any() or len(names) < 2:
        return model
    held, truth = [texts[i] for i in np.flatnonzero(apart)], target[apart]
    logits = np.log(np.maximum(model.probabilities(held), 1e-300))
    chosen = np.arange(len(truth)), truth
    losses = {t: -np.log(_softmax(logits / t)[chosen] + 1e-12).mean() for t in 2.0 ** np.arange(-4, 4.5, 0.5)}
    model.temperature = min(losses, key=losses.get)
    scores = _softmax(logits / model.temperature)
    order = np.argsort(-scores.max(axis=1))
    right = (scores.argmax(axis=1) == truth)[order]
    enough = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
    model.reject_below = float(scores.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def train(docs: DataFrame, label: str = "lang", most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the documents that have a text and a label: ``most_rows``, or LANGUAGE_ROWS of each language if that is more."""
    known = docs.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("string").alias("_label"), F.col("text").cast("binary").alias("text"))
    rows = [(r._label, bytes(r.text)) for r in sample_of_each(known, "doc_id", "_label", most_rows, LANGUAGE_ROWS).toLocalIterator()]
    # Rows come in any order; a fixed one makes the model the same each time.
    rows.sort(key=lambda r: (zlib.crc32(r[1]), r))
    return fit([text for _, text in rows], [label for label, _ in rows])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every whole text.

    ``score`` is the probability of the predicted language; ``rejected`` marks
    predictions below the model's ``reject_below``. A text that is null or has no
    letter is ``und`` with score 0, as is everything for a model that has learned
    no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            chances = model.probabilities(utf8(batch["text"]))
            language = pa.array(model.languages, pa.string()).take(pa.array(chances.argmax(axis=1)))
            columns = [batch["doc_id"], batch["lettered"], language, pa.array(chances.max(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lettered", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not model.languages:
        found = source.select("doc_id", F.lit(False).alias("lettered"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = source.mapInArrow(run, f"doc_id {kind}, lettered boolean, lang_pred string, score double")
    score = F.when(F.col("lettered"), F.col("score")).otherwise(0.0)
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        score.alias("score"),
        (score < model.reject_below).alias("rejected"),
    )
