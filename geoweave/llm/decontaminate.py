"""Find documents that repeat passages of a benchmark, with suffix arrays.

The documents of each Arrow batch form a shard. The shard's suffix array lists
the word positions in the order of the words that follow them, so all places
where a passage occurs stand together and two binary searches find them. Every
suffix of every benchmark item is searched in every shard; neighbouring finds
on one diagonal join into the longest verbatim match.

A suffix that meets a word no benchmark item has, before the shortest passage
sought could end, can't hold a passage and is left out of the array. That is
exact and leaves out most of an ordinary corpus.

Words are sequences of letters and digits: A-Z are lower-cased, and every
character beyond ASCII counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.storage import store

#: Words of the benchmark that are broadcast at a time. A larger benchmark takes several passes.
BLOCK_WORDS = 250_000
#: Words of documents that one suffix array covers, to the end of the last document.
SHARD_WORDS = 2_000_000

#: ASCII upper case to lower case; other ASCII characters than letters and digits to a space.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Word numbers take 21 bits, so that one long holds three and orders like their sequence.
_BITS, _PACKED = 21, 3

MATCHES = "array<struct<item_id:string,item_word:bigint,doc_word:bigint,n_words:bigint>>"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]
    )
)


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_FOLD).split()


def _packed(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Per start, the next ``length`` word numbers as rows of longs that order alike.

    What follows a 0, the mark of an unknown word or an end, counts as 0 too.
    """
    ids = np.concatenate([ids, np.zeros(length + _PACKED, np.int64)])
    rows = np.zeros((-(-length // _PACKED), len(starts)), np.int64)
    open_ = np.ones(len(starts), bool)
    for i in range(length):
        word = ids[starts + i]
        open_ &= word > 0
        rows[i // _PACKED] |= np.where(open_, word, 0) << (_BITS * (_PACKED - 1 - i % _PACKED))
    return rows


def _bisect(rows: np.ndarray, keys: np.ndarray, right: bool) -> np.ndarray:
    """np.searchsorted over columns of ``rows``, which compare from the first row down."""
    low = np.zeros(keys.shape[1], np.int64)
    high = np.full(keys.shape[1], rows.shape[1])
    while (searching := low < high).any():
        middle = np.minimum((low + high) // 2, rows.shape[1] - 1)
        before = np.full(len(low), right)
        for row, key in zip(rows[::-1], keys[::-1], strict=True):
            value = row[middle]
            before = (value < key) | (value == key) & before
        low = np.where(searching & before, middle + 1, low)
        high = np.where(searching & ~before, middle, high)
    return low


class Passages:
    """Suffixes of benchmark items, cut to the length of a passage, ready to be searched."""

    def __init__(self, items: Iterable[tuple[str, int, list[bytes]]], window: int):
        """``items``: id, place of the first word in the item, words."""
        self.window = window
        self.numbers: dict[bytes, int] = {}
        flat, ids, first, starts, lengths = [], [], [], [], []
        for item_id, place, text in items:
            length = min(window, len(text))
            count = len(text) - length + 1
            ids += [item_id] * count
            first += range(place, place + count)
            starts += range(len(flat), len(flat) + count)
            lengths += [length] * count
            flat += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text] + [0]
        self.ids = pa.array(ids, pa.string())
        self.first, self.lengths = np.array(first, np.int64), np.array(lengths, np.int64)
        self.low = _packed(np.array(flat, np.int64), np.array(starts, np.int64), window)
        self.high = self.low.copy()
        for i in range(window):
            rest = np.where(self.lengths <= i, (1 << _BITS) - 1, 0)
            self.high[i // _PACKED] |= rest << (_BITS * (_PACKED - 1 - i % _PACKED))

    def search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest matches in a shard of word numbers: suffix, place in the shard, words."""
        if not len(self.lengths):
            return (np.zeros(0, np.int64),) * 3
        places = np.arange(len(shard))
        stop = np.minimum.accumulate(np.where(shard == 0, places, len(shard))[::-1])[::-1]
        suffixes = np.flatnonzero(stop - places >= self.lengths.min())
        rows = _packed(shard, suffixes, self.window)
        order = np.lexsort(rows[::-1])
        suffixes, rows = suffixes[order], rows[:, order]
        low, high = _bisect(rows, self.low, False), _bisect(rows, self.high, True)
        found = np.repeat(np.arange(len(low)), high - low)
        at = suffixes[np.arange(len(found)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        # Finds one word apart in both texts belong to one longer match.
        order = np.lexsort([at, at - found])
        found, at = found[order], at[order]
        new = np.r_[True, (np.diff(found) != 1) | (np.diff(at) != 1) | (np.diff(self.first[found]) != 1)][: len(at)]
        begin = np.flatnonzero(new)
        end = np.r_[begin[1:], len(at)][: len(begin)] - 1
        return found[begin], at[begin], at[end] - at[begin] + self.lengths[found[end]]


def passages(benchmark: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[Passages]:
    """The benchmark's passages in blocks of bounded size. Items without words have none."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        text = words(bytes(text or b""))
        for at in range(0, max(len(text) - window + 1, min(len(text), 1)), block_words):
            part = text[at : at + block_words + window - 1]
            if block and size + len(part) > block_words:
                yield Passages(block, window)
                block, size = [], 0
            block.append((item_id, at, part))
            size += len(part)
    yield Passages(block, window)


def _shards(texts: list[bytes], numbers: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word numbers of some documents, each ended by a 0: first document, ends, numbers."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        found = list(map(numbers.get, words(text), repeat(0)))
        parts.append(np.array([*found, 0], np.int64))
        size += len(found) + 1
        if size >= SHARD_WORDS or i == len(texts) - 1:
            yield first, np.cumsum([len(p) for p in parts]), np.concatenate(parts)
            first, parts, size = i + 1, [], 0


def _matches(texts: list[bytes], sought: Passages) -> tuple[np.ndarray, pa.ListArray]:
    """Number of words and list of matches for each text."""
    sizes, docs, columns = [], [], []
    for first, ends, shard in _shards(texts, sought.numbers):
        suffix, at, length = sought.search(shard)
        doc = np.searchsorted(ends, at, "right")
        order = np.lexsort([at, doc])
        suffix, at, length, doc = suffix[order], at[order], length[order], doc[order]
        starts = np.r_[0, ends[:-1]]
        sizes.append(ends - starts - 1)
        docs.append(doc + first)
        columns.append((suffix, sought.first[suffix], at - starts[doc], length))
    if not texts:
        return np.zeros(0, np.int64), pa.array([], _MATCHES_TYPE)
    suffix, item_word, doc_word, length = (np.concatenate(c) for c in zip(*columns, strict=True))
    values = pa.StructArray.from_arrays(
        [sought.ids.take(pa.array(suffix)), pa.array(item_word), pa.array(doc_word), pa.array(length)],
        fields=list(_MATCHES_TYPE.value_type),
    )
    offsets = np.searchsorted(np.concatenate(docs), np.arange(len(texts) + 1)).astype(np.int32)
    return np.concatenate(sizes), pa.ListArray.from_arrays(pa.array(offsets), values)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """(doc_id, n_words, matches): every longest verbatim match of each document.

    A match has at least ``window`` words; an item of fewer words is matched
    whole. ``matches`` holds the item's id as text, the match's first word in
    the item and in the document, counted from 0, and its number of words. It is
    empty for clean documents. Null texts have no words. Rows come out as they
    come in, repeated ones too; only ``doc_id`` and ``text`` are read.
    """
    blocks = passages(benchmark, window, block_words)
    found, columns = docs.select("doc_id", "text"), []
    while (block := next(blocks, None)) is not None:
        if columns:
            # One block at a time is in the workers' memory.
            found = store(found, "matches")
        columns.append(f"matches_{len(columns)}")
        found = _add_matches(found, block, columns[-1])
    return found.select("doc_id", "n_words", F.concat(*columns).alias("matches"))


def _add_matches(docs: DataFrame, sought: Passages, name: str) -> DataFrame:
    """``docs`` with ``n_words`` and a column of the matches with these passages."""
    shared = docs.sparkSession.sparkContext.broadcast(sought)
    kept = [c for c in docs.columns if c != "n_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, matches = _matches(utf8(batch["text"]), shared.value)
            columns = [*(batch[c] for c in kept), pa.array(n_words), matches]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(run, ", ".join([*fields, "n_words bigint", f"{name} {MATCHES}"]))


def hit_words(matches: str = "matches") -> F.Column:
    """Number of a document's words that lie in at least one match."""
    spans = F.array_sort(
        F.transform(matches, lambda m: F.struct(m.doc_word.alias("low"), (m.doc_word + m.n_words).alias("high")))
    )
    none = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reach"))
    return F.aggregate(
        spans,
        none,
        lambda seen, span: F.struct(
            (seen.words + F.greatest(F.lit(0), span.high - F.greatest(seen.reach, span.low))).alias("words"),
            F.greatest(seen.reach, span.high).alias("reach"),
        ),
        lambda seen: seen.words,
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The documents that share no passage of ``window`` words with the benchmark.

    All columns and rows of the others come out unchanged, without a shuffle.
    """
    for sought in passages(benchmark, window, block_words):
        docs = _without(docs, sought)
    return docs


def _without(docs: DataFrame, sought: Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(sought)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matches = _matches(utf8(batch["text"]), shared.value)
            yield batch.filter(pc.equal(pc.list_value_length(matches), 0))

    return docs.mapInArrow(run, docs.schema)
