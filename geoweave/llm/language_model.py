"""Score texts with a word-pair language model held in log-frequency Bloom filters.

A word w after a word v has the probability (n(v, w) + PRIOR * p(w)) / (n(v) + PRIOR).
n are counts over the whole training corpus, and p is what is expected without
knowing v. A common word's p is its part of all tokens. What all other words make
up together, p shares out evenly among them and words never seen.

The counts of pairs are quantised. A Bloom filter holds each pair once for every
level its count reaches, so probing level after level until one is missing gives
the count back. A false hit can only raise a count by a level.

The model grows with the corpus, so it is dealt to parts by the hash of its keys.
A part holds the filter of its pairs and the exact counts of its words, and is as
large in a large corpus as in a small one. Texts are scored in stretches. The keys
of a stretch visit the parts as rows of packed numbers, and only sums for each text
come back. The common words are broadcast; there can be no more than COMMON of them.

Tokens are words between ASCII white space, with A-Z lower-cased, and one end of
text. The end also stands before the first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.storage import store

#: A word is common if it makes up at least this fraction of all tokens.
COMMON = 1_000_000
#: Weight of what is expected of a word anywhere, in occurrences of the word before.
PRIOR = 200.0
#: Tokens taken at a time, to the end of the last text.
STRETCH_TOKENS = 300_000
#: Bytes of training text for each part of the model.
PART_BYTES = 1 << 24
#: The end of a text; no word has this form.
END = b"\n"
#: Counts up to here are exact; above, each level is higher by the factor STEP.
EXACT, STEP = 8, 1.1
#: Bits of the filter for each pair and level, and how many of them are set.
FILTER_BITS, HASHES = 16, 5
#: Bits of a pair's key within its part.
KEY_BITS = np.uint64(40)


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def levels(counts: np.ndarray) -> np.ndarray:
    above = EXACT + np.rint(np.log(np.maximum(counts, EXACT) / EXACT) / np.log(STEP))
    return np.where(counts <= EXACT, counts, above).astype(np.int64)


def counts_of(levels: np.ndarray) -> np.ndarray:
    return np.where(levels <= EXACT, levels, EXACT * STEP ** np.maximum(levels - EXACT, 0.0))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


class CountFilter:
    """Quantised counts of keys in a Bloom filter of 64-bit blocks."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        reached = levels(counts)
        held = cls(np.zeros(1 + int(reached.sum()) * FILTER_BITS // 64, np.uint64))
        for level in range(1, int(reached.max(initial=0)) + 1):
            keys, reached = keys[reached >= level], reached[reached >= level]
            np.bitwise_or.at(held.blocks, *held._places(keys, level))
        return held

    def _places(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key at a level, and its bits there."""
        mixed = _mixed(keys + np.uint64(level << 48))
        bits = np.zeros(len(keys), np.uint64)
        for i in range(HASHES):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return (mixed >> np.uint64(32)) * np.uint64(len(self.blocks)) >> np.uint64(32), bits

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each key, 0 for those not held."""
        reached, open_, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(open_):
            block, bits = self._places(keys[open_], level)
            open_ = open_[self.blocks[block] & bits == bits]
            reached[open_] = level
            level += 1
        return counts_of(reached)


def _packed(values: np.ndarray, size: int | None = None) -> bytes:
    """The first bytes of all values, then the second ones..., which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T[:size].tobytes()


def _unpacked(data: bytes, kind: type, size: int | None = None) -> np.ndarray:
    size = size or np.dtype(kind).itemsize
    rows = np.frombuffer(data, np.uint8).reshape(size, -1).T
    whole = np.zeros((len(rows), np.dtype(kind).itemsize), np.uint8)
    whole[:, :size] = rows
    return whole.view(kind).ravel()


PAIR_BYTES = int(KEY_BITS) // 8


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> KEY_BITS) * np.uint64(parts) >> np.uint64(64) - KEY_BITS


def _stretches(texts: list[bytes], most_tokens: int = STRETCH_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in a row: their numbers of tokens; the keys of their words; and which word is where.

    An end stands before the first text.
    """
    found, sizes = [END], []
    for i, text in enumerate(texts):
        new = tokens(text)
        found += new
        sizes.append(len(new))
        if len(found) > most_tokens or i == len(texts) - 1:
            number = dict(zip(dict.fromkeys(found), count(), strict=False))
            keys = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            yield np.array(sizes), keys, np.fromiter(map(number.__getitem__, found), np.int64, len(found))
            found, sizes = [END], []


def _pair_keys(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key for each token but the first, with the one before it."""
    return _mixed(_mixed(words)[places[:-1]] + words[places[1:]])


def _split(part: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The stretches of equal values in ascending ``part``."""
    edges = np.searchsorted(part, np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), slice(edges[i], edges[i + 1])


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their ``times``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(times[order].astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)


def _batch(rows: list[tuple], schema: dict[str, str], kinds: dict | None = None) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()} | (kinds or {})
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, schema.values(), strict=True)], list(schema))


def _ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in schema.items())


def train(docs: DataFrame, parts: int) -> DataFrame:
    """The model of all texts of ``docs``, in up to ``parts`` parts.

    Each has its ``part`` number, the keys ``words`` and counts ``times`` of its words,
    how many of these there are (``n_words``) and occur (``n_tokens``), and the ``filter``
    of its pairs. Null texts count as empty.
    """
    counted = {"part": "bigint", "words": "binary", "times": "binary", "pairs": "binary", "pair_times": "binary"}
    model = {"part": "bigint", "words": "binary", "times": "binary", "n_words": "bigint", "n_tokens": "bigint", "filter": "binary"}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, places in _stretches(utf8(batch["text"])):
                pairs, pair_times = np.unique(_pair_keys(words, places), return_counts=True)
                words, times = _merged(words, np.bincount(places[1:], minlength=len(words)))
                rows = {}
                for i, at in _split(_part(words[times > 0], parts), parts):
                    rows[i] = [_packed(words[times > 0][at]), _packed(times[times > 0][at].astype(np.uint32)), b"", b""]
                # Within a part, keys follow in the order of their low bits, at small distances.
                part = _part(pairs, parts)
                low = pairs & (np.uint64(1) << KEY_BITS) - np.uint64(1)
                order = np.argsort(part << KEY_BITS | low)
                for i, at in _split(part[order], parts):
                    steps = np.diff(low[order[at]], prepend=np.uint64(0))
                    rows.setdefault(i, [b""] * 4)[2:] = [_packed(steps, PAIR_BYTES), _packed(pair_times[order[at]].astype(np.uint32))]
                yield _batch([(i, *row) for i, row in rows.items()], counted)

    def merge(rows: pa.Table) -> pa.Table:
        def all_of(name: str, kind: type) -> np.ndarray:
            return np.concatenate([_unpacked(v, kind) for v in rows[name].to_pylist()])

        words, times = _merged(all_of("words", np.uint64), all_of("times", np.uint32))
        keys = np.concatenate([np.cumsum(_unpacked(v, np.uint64, PAIR_BYTES), dtype=np.uint64) for v in rows["pairs"].to_pylist()])
        pairs = CountFilter.of(*_merged(keys, all_of("pair_times", np.uint32)))
        row = (rows["part"][0].as_py(), _packed(words), _packed(times), len(words), int(times.sum()), pairs.blocks.tobytes())
        return pa.Table.from_batches([_batch([row], model)])

    return docs.select("text").mapInArrow(tally, _ddl(counted)).groupBy("part").applyInArrow(merge, _ddl(model))


class Expectation:
    """What is expected of words anywhere: the common ones, and all others alike."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(keys)
        self.keys, self.total = keys[order], total
        #: The scale of single words' probabilities, each with half an occurrence more than it has.
        self.scale = total + 0.5 * (distinct + 1)
        others = (total - counts.sum() + 0.5) / (distinct - len(keys) + 1)
        # Words that are not common find the last place.
        self.counts = np.append(counts[order], 0)
        self.parts = np.append(counts[order], others) / (total + 0.5)

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in ``counts`` and ``parts``."""
        at = np.searchsorted(self.keys, words)
        return np.where(np.append(self.keys, np.uint64(0))[at] == words, at, len(self.keys)) if len(self.keys) else np.zeros_like(at)


def expectation(model: DataFrame, common: int) -> Expectation:
    """Find the common words of a stored model, of which there are at most ``common``."""
    total, distinct = model.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, times in zip(*(batch[c].to_pylist() for c in ("words", "times")), strict=True):
                words, times = _unpacked(words, np.int64), _unpacked(times, np.int64)
                kept = times * common >= total
                yield pa.RecordBatch.from_arrays([pa.array(words[kept]), pa.array(times[kept])], ["word", "n"])

    found = model.select("words", "times").mapInArrow(most_frequent, "word bigint, n bigint").toPandas()
    return Expectation(found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64), total, distinct)


def score_texts(
    docs: DataFrame, training: DataFrame, common: int = COMMON, part_bytes: int = PART_BYTES, stretch_tokens: int = STRETCH_TOKENS
) -> DataFrame:
    """Score every whole text of ``docs`` with a model of all texts of ``training``.

    ``doc_id``; ``n_tokens``; ``n_known``, its tokens that occur in the training
    texts; ``train_tokens``, the number of tokens there; ``base_score``, the log10
    probability by single words, each with half an occurrence more than it has;
    ``score``, the log10 probability by the model. Null texts count as empty and
    consist of their end. Rows come out as often as they come in.

    ``part_bytes`` and ``stretch_tokens`` bound memory and don't change results;
    ``common`` is described with COMMON.
    """
    size = training.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = 1 + size // part_bytes
    model = store(train(training, parts), "language-model")
    known = expectation(model, common)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # For each part that a stretch asks: its pairs and rare words, and the texts they are in.
    asked = {"part": "bigint", "stretch": "bigint", "pairs": "binary", "expected": "binary", "pair_texts": "binary"}
    asked |= {"words": "binary", "times": "binary", "word_texts": "binary"}
    # Goes along with one of these rows.
    own = {"doc_ids": f"array<{kind}>", "sums": "binary"}
    answered = {"stretch": "bigint", "texts": "binary", "found": "binary", **own}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, known = TaskContext.get().partitionId() << 40, shared.value
        for batch in batches:
            done = 0
            ids = {own["doc_ids"]: pa.list_(batch["doc_id"].type)}
            for sizes, words, places in _stretches(utf8(batch["text"]), stretch_tokens):
                at = known.find(words)
                text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                token, starts = places[1:], np.cumsum(sizes) - sizes
                # A word's count also tells how often it was the word before.
                before = places[:-1]
                count, rare = known.counts[at], at == len(known.keys)
                each = [
                    ~rare[token],
                    np.where(rare, 0, np.log10((count + 0.5) / known.scale))[token],
                    np.log10(PRIOR * known.parts[at])[token] - np.where(rare, 0, np.log10(count + PRIOR))[before],
                ]
                sums = np.array([sizes, *(np.add.reduceat(v.astype(np.float64), starts) for v in each)])

                pairs = _pair_keys(words, places)
                part = _part(pairs, parts)
                order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
                expected = np.log2(PRIOR * known.parts[at]).astype(np.float16)[token]
                rows = {}
                for i, cut in _split(part[order], parts):
                    chosen = order[cut]
                    rows[i] = [_packed(pairs[chosen], PAIR_BYTES), _packed(expected[chosen]), _packed(text[chosen]), b"", b"", b""]

                # Rare words count as such, and as the word before. The end of a text stands in both places.
                chosen = np.flatnonzero(rare[token])
                one, times = np.unique(text[chosen].astype(np.int64) * len(words) + token[chosen], return_counts=True)
                one_text, one_word = (one // len(words)).astype(np.int32), words[one % len(words)]
                part = _part(one_word, parts)
                order = np.argsort(part, kind="stable")
                for i, cut in _split(part[order], parts):
                    chosen = order[cut]
                    rows.setdefault(i, [b""] * 6)[3:] = [_packed(one_word[chosen]), _packed(times[chosen].astype(np.uint32)), _packed(one_text[chosen])]
                carried = [batch["doc_id"][done : done + len(sizes)].to_pylist(), _packed(sums.ravel())]
                done += len(sizes)
                yield _batch([(i, stretch, *row, *([None] * 2 if n else carried)) for n, (i, row) in enumerate(rows.items())], asked | own, ids)
                stretch += 1

    def answer(part: pa.Table, rows: pa.Table) -> pa.Table:
        held = part.to_pylist()[0] if len(part) else {"words": b"", "times": b"", "filter": bytes(8)}
        words, times = _unpacked(held["words"], np.uint64), np.append(_unpacked(held["times"], np.int64), 0)
        pairs = CountFilter(np.frombuffer(held["filter"], np.uint64))
        found = []
        for row in rows.select(list(asked)[2:]).to_pylist():
            gain = np.log10(1 + pairs.counts(_unpacked(row["pairs"], np.uint64, PAIR_BYTES)) / np.exp2(_unpacked(row["expected"], np.float16).astype(np.float64)))
            sought = _unpacked(row["words"], np.uint64)
            at = np.searchsorted(words, sought)
            n = times[np.where(np.append(words, np.uint64(0))[at] == sought, at, len(words))]
            weight = _unpacked(row["times"], np.uint32)
            pair_texts, word_texts = (_unpacked(row[c], np.int32) for c in ("pair_texts", "word_texts"))
            texts = np.union1d(pair_texts, word_texts)
            pair_at, word_at = (np.searchsorted(texts, t) for t in (pair_texts, word_texts))
            sums = [
                np.bincount(word_at, weight * (n > 0), len(texts)),
                np.bincount(word_at, weight * np.log10((n + 0.5) / scale), len(texts)),
                np.bincount(pair_at, gain, len(texts)) - np.bincount(word_at, weight * np.log10(n + PRIOR), len(texts)),
            ]
            found.append((_packed(texts.astype(np.int32)), _packed(np.concatenate(sums))))
        texts, sums = zip(*found, strict=True) if found else ([], [])
        columns = [rows["stretch"], pa.array(texts, pa.binary()), pa.array(sums, pa.binary()), *(rows[c] for c in own)]
        return pa.table(dict(zip(answered, columns, strict=True)))

    def add_up(rows: pa.Table) -> pa.Table:
        (carried,) = (i for i, ids in enumerate(rows["doc_ids"].is_valid().to_pylist()) if ids)
        ids = rows["doc_ids"][carried].values
        total = _unpacked(rows["sums"][carried].as_py(), np.float64).reshape(4, len(ids)).copy()
        for texts, found in zip(rows["texts"].to_pylist(), rows["found"].to_pylist(), strict=True):
            texts = _unpacked(texts, np.int32)
            total[1:, texts] += _unpacked(found, np.float64).reshape(3, len(texts))
        counted = [pa.array(np.rint(c).astype(np.int64)) for c in total[:2]]
        return pa.table({"doc_id": ids, "n_tokens": counted[0], "n_known": counted[1], "base_score": total[2], "score": total[3]})

    scale = known.scale
    questions = docs.select("doc_id", "text").mapInArrow(ask, _ddl(asked | own))
    answers = model.groupBy("part").cogroup(questions.groupBy("part")).applyInArrow(answer, _ddl(answered))
    scored = answers.groupBy("stretch").applyInArrow(add_up, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(known.total)).cast("bigint").alias("train_tokens"), "base_score", "score")
