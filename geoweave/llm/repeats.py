"""Remove passages that occur earlier in the corpus.

Texts are cut to units, units are normalised (A-Z lower-cased, white space
ignored) and hashed, and equal digests are grouped over the whole corpus. The
first document with a unit keeps it; all others lose it, with a note of where it
stood.

Whole lines as units would miss a passage that was pasted into the middle of a
line. So a unit is a block of UNIT_WORDS words, and the words themselves decide
where blocks begin: at the smallest digest among each STRIDE neighbours. Equal
passages therefore have equal blocks wherever they stand, and every passage of
at least UNIT_WORDS + STRIDE - 1 words has one. The first and last block of every
text and of every line are units too, so copies of these go to the last word. A
line or text that is shorter than a block is a unit as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.storage import store

UNIT_WORDS = 32
STRIDE = 8
SPANS = "array<struct<start:bigint,end:bigint>>"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    factors = np.full((2, size), [[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
    factors[:, :1] = 1
    up, down = np.cumprod(factors, axis=1)
    return up, down


def _running_sums(text: bytes) -> np.ndarray:
    """Sums over the text's first words, 0 words included, from which ``_digests`` are taken."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    up, _ = _powers(1 << len(words).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(words)], dtype=np.uint64)])


def _digests(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of the words from ``starts`` to before ``ends``: polynomials of the words' hashes."""
    _, down = _powers(1 << (len(sums) - 1).bit_length())
    digests = (sums[ends] - sums[starts]) * down[starts]
    digests ^= digests >> np.uint64(32)
    return digests * np.uint64(0xD6E8FEB86659FD93)


def _chosen(digests: np.ndarray, stride: int) -> np.ndarray:
    """Where units begin: at what is smallest in some run of ``stride`` neighbours."""
    stride = min(stride, len(digests))
    if stride < 2:
        return np.arange(len(digests))

    def running(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        width = 1
        while width < stride:
            step = min(width, stride - width)
            values = pick(values[:-step], values[step:])
            width += step
        return values

    edge = np.zeros(stride - 1, np.uint64)
    lowest = np.concatenate([edge, running(digests, np.minimum), edge])
    return np.flatnonzero(running(lowest, np.maximum) == digests)


def _text_units(text: bytes, unit_words: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of each unit; equal units are in the order of the text."""
    sums = _running_sums(text)
    count = len(sums) - 1
    sizes = np.array([len(line.split()) for line in text.split(b"\n")])
    ends = np.cumsum(sizes)
    short = (sizes > 0) & (sizes < unit_words)
    starts, lengths = (ends - sizes)[short], sizes[short]
    if count < unit_words and len(starts) > 1:
        starts, lengths = np.append(starts, 0), np.append(lengths, count)
    if count >= unit_words:
        blocks = np.arange(count - unit_words + 1)
        long = sizes >= unit_words
        chosen = _chosen(_digests(sums, blocks, blocks + unit_words), stride)
        at = np.unique(np.concatenate([chosen, (ends - sizes)[long], ends[long] - unit_words, blocks[[0, -1]]]))
        starts, lengths = np.concatenate([at, starts]), np.concatenate([np.full(len(at), unit_words), lengths])
    return starts, lengths, _digests(sums, starts, starts + lengths)


def _units(docs: DataFrame, unit_words: int, stride: int) -> DataFrame:
    """(digest, doc_id, word, size, again): ``again`` marks units that the document has had before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(utf8(batch["text"])):
                at, sizes, digests = _text_units(text, unit_words, stride)
                _, first, same = np.unique(digests, return_index=True, return_inverse=True)
                again = at >= at[first][same] + sizes
                found.append((digests.view(np.int64), np.full(len(at), row), at, sizes, again))
            if not found:
                continue
            digest, row, *others = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [pa.array(digest), batch["doc_id"].take(pa.array(row)), *map(pa.array, others)]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "word", "size", "again"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return known.mapInArrow(run, f"digest bigint, doc_id {kind}, word bigint, size bigint, again boolean")


def _cut(text: bytes, words: np.ndarray, sizes: np.ndarray, digests: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without the units of ``sizes`` words that begin at ``words``, and the characters taken out."""
    order = np.argsort(words)
    words, ends, digests = words[order], (words + sizes)[order], digests[order].view(np.uint64)
    sums = _running_sums(text)
    # Rows that share an id may hold different texts; a unit is cut only where it stands.
    there = ends < len(sums)
    there[there] = _digests(sums, words[there], ends[there]) == digests[there]
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, spans, at, chars = [], [], 0, 0
    for word, last in zip(words[there], ends[there], strict=True):
        start, end = starts[word], starts[last]
        if end <= at:
            continue
        if spans and start <= at:
            start = at
        else:
            kept.append(text[at:start])
            chars += len(kept[-1].decode())
            spans.append({"start": chars, "end": chars})
        chars += len(text[start:end].decode())
        spans[-1]["end"] = chars
        at = end
    return b"".join([*kept, text[at:]]), spans


def _free_name(name: str, taken: list[str]) -> str:
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def remove_repeats(
    docs: DataFrame, spans_column: str | None = "removed", unit_words: int = UNIT_WORDS, stride: int = STRIDE
) -> DataFrame:
    """``docs`` with every passage left only in the document of the smallest ``doc_id`` that has it.

    Passages of at least ``unit_words + stride - 1`` words are found wherever they
    stand, also when a document repeats itself; up to ``stride - 1`` words at
    either end may stay. Repeated lines and texts go as a whole, however short. ``spans_column`` lists what was removed, as start and end
    in characters of the original text; a column of that name is replaced, and
    with None there is none. All other columns and all rows stay, also when
    nothing is left of a text. Rows of one ``doc_id`` count as one document. Those
    without one are left as they are, as are null texts.
    """
    units = _units(docs, unit_words, stride)
    several = (
        units.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    # Stored, so that the join deals both sides out anew and can split a very common unit.
    firsts = store(several.select("digest", "first"), "repeated-units")
    repeated = units.join(firsts, "digest").where((F.col("doc_id") != F.col("first")) | F.col("again"))
    columns = [c for c in docs.columns if c != spans_column]
    lists_of = {n: _free_name(f"_{n}", docs.columns) for n in ("word", "size", "digest")}
    # A list is no longer than its document.
    lists = repeated.groupBy("doc_id").agg(F.collect_list(F.struct(*lists_of)).alias("units")).select(
        "doc_id", *(F.col(f"units.{n}").alias(name) for n, name in lists_of.items())
    )
    marked = docs.select(*columns).join(lists, "doc_id", "left").select(*columns, *lists_of.values())
    out = [*columns, *([spans_column] if spans_column else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch["text"].cast(pa.binary()).to_pylist(), [[] for _ in range(len(batch))]
            for i in np.flatnonzero(batch[lists_of["word"]].is_valid().to_numpy(zero_copy_only=False)):
                if texts[i] is not None:
                    units = [np.array(batch[c][int(i)].as_py(), np.int64) for c in lists_of.values()]
                    texts[i], spans[i] = _cut(texts[i], *units)
            changed = {"text": pa.array(texts, pa.binary()).cast(batch["text"].type)}
            if spans_column:
                changed[spans_column] = pa.array(spans, spans_type)
            yield pa.RecordBatch.from_arrays([changed[c] if c in changed else batch[c] for c in out], out)

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema]
    return marked.mapInArrow(run, ", ".join([*fields, *([f"`{spans_column}` {SPANS}"] if spans_column else [])]))
