"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint takes each of its 64 bits by majority over the hashes
of its word shingles, so texts that share most shingles differ in few bits.
Fingerprints at most ``max_bits`` apart are linked, and linked documents form
one group.

Links are found in BK-trees: a child hangs under its parent at their Hamming
distance, and a search at distance d from a node follows only the edges from
d - max_bits to d + max_bits. One tree over a whole corpus would not fit a
worker, so fingerprints are dealt to shard trees. Two fingerprints within
``max_bits`` of each other agree in at least one of ``max_bits + 1`` stretches
of bits; each stretch with its value names a shard, and a fingerprint is stored
and searched only there. No link is lost. Shards that many fingerprints share
are dealt again by the stretches of the remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow import utf8
from geoweave.operators.components import connected_components
from geoweave.storage import store

BITS = 64
#: Fingerprints in a shard beyond which it is dealt again by further bits.
SHARD_LIMIT = 4096
#: Tree nodes that one step of a search may visit, which bounds its memory.
VISITS = 2_000_000
#: Fingerprints put into trees at a time.
FOREST = 200_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text, as an unsigned 64-bit number.

    A-Z are lower-cased and words are what stands between ASCII white space. A
    text of fewer words than a shingle has one shingle, its whole sequence; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    shingles = shingles or [b" ".join(words)]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), 8192):
        part = shingles[at : at + 8192]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(shingles), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, version, bits): each document's fingerprint as a signed long. Null texts have no words.

    ``version`` tells different texts apart that were delivered under one ``doc_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in utf8(batch["text"])]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], bits], ["doc_id", "version", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version")).mapInArrow(run, f"doc_id {kind}, version bigint, bits bigint")


def _stretches(low: int, high: int, count: int) -> list[tuple[int, int]]:
    """Bit positions low..high cut into ``count`` stretches of about equal length."""
    edges = [low + (high - low) * i // count for i in range(count + 1)]
    return list(zip(edges, edges[1:], strict=False))


def _value(stretch: tuple[int, int], start: int = 0) -> F.Column:
    """Bits of the fingerprint in a stretch, counted from ``start`` upward and around."""
    low, high = stretch
    turned = F.col("bits")
    if start:
        turned = F.shiftrightunsigned("bits", start).bitwiseOR(F.shiftleft("bits", BITS - start))
    return F.shiftrightunsigned(turned, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def _sharded(distinct: DataFrame, max_bits: int, shard_limit: int) -> DataFrame:
    """(shard, bits, node): every fingerprint once for each shard it belongs to."""
    parts = max(max_bits + 1, 4)
    stretches = _stretches(0, BITS, parts)
    first = [F.struct(F.lit(i).alias("part"), _value(s).alias("value")) for i, s in enumerate(stretches)]
    dealt = distinct.select("bits", "node", F.inline(F.array(*first)))
    # A stretch has at most 16 bits, so however large the corpus there are at most 4 * 2^16 such rows.
    crowded = (
        dealt.groupBy("part", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > shard_limit)
        .select("part", "value", F.lit(True).alias("_crowded"))
    )
    further = F.array(F.lit(0).cast("bigint"))
    for i, (low, high) in enumerate(stretches):
        # The other bits follow this stretch, around the end of the fingerprint.
        rest = _stretches(0, BITS - (high - low), parts)
        values = F.array(*[F.xxhash64(F.lit(j), _value(s, high % BITS)) for j, s in enumerate(rest)])
        further = F.when(F.col("_crowded") & (F.col("part") == i), values).otherwise(further)
    return (
        dealt.join(F.broadcast(crowded), ["part", "value"], "left")
        .select("part", "value", "bits", "node", F.explode(further).alias("_further"))
        .select(F.xxhash64("part", "value", "_further").alias("shard"), "bits", "node")
    )


class Forest:
    """BK-trees over fingerprints, one for each run of equal ``shard`` values.

    All trees grow and are searched together, a level at a time. An edge is the
    number 65 * parent + distance; ``edges`` holds them in ascending order and
    ``children`` the node at the end of each.
    """

    def __init__(self, shard: np.ndarray, bits: np.ndarray):
        self.bits = bits
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        sizes = np.diff(np.r_[starts, len(shard)])
        self.root = np.repeat(starts, sizes)
        self.size = np.repeat(sizes, sizes)
        edges, children = [], []
        # Everything but the roots still has to find its place below the node it has come to.
        item = np.flatnonzero(self.root != np.arange(len(bits)))
        above = self.root[item]
        while len(item):
            edge = above * (BITS + 1) + np.bitwise_count(bits[item] ^ bits[above])
            order = np.argsort(edge, kind="stable")
            item, edge = item[order], edge[order]
            first = np.r_[True, edge[1:] != edge[:-1]]
            edges.append(edge[first])
            children.append(item[first])
            above = item[first][np.cumsum(first) - 1][~first]
            item = item[~first]
        joined = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(joined)
        self.edges = joined[order]
        self.children = np.concatenate(children)[order] if children else joined

    def within(self, radius: int, visits: int = VISITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nodes of one tree at most ``radius`` bits apart, in parts."""
        cuts = np.cumsum(self.size) // visits
        for query in np.split(np.arange(len(self.bits)), np.flatnonzero(np.diff(cuts)) + 1):
            node = self.root[query]
            while len(query):
                distance = np.bitwise_count(self.bits[query] ^ self.bits[node]).astype(np.int64)
                near = (distance <= radius) & (query != node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
                high = np.searchsorted(
                    self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right"
                )
                followed = high - low
                query = np.repeat(query, followed)
                offset = np.arange(len(query)) - np.repeat(np.cumsum(followed) - followed, followed)
                node = self.children[np.repeat(low, followed) + offset]


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair in place; ``root`` maps an item to its group's smallest item."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def _shard_links(shard: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int):
    """Links that join what is connected within each shard: from a member to its group's first."""
    root = np.arange(len(bits))
    for left, right in Forest(shard, bits).within(max_bits):
        _unite(root, left, right)
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return node[linked], node[root[linked]]


def links(distinct: DataFrame, max_bits: int = 3, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """(left, right): links that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per fingerprint ``bits``, with a number ``node``.
    Within a shard only a spanning set of links is returned, never all pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)] * 3

        def linked(columns):
            left, right = _shard_links(columns[0], columns[1].view(np.uint64), columns[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            waiting = [np.concatenate(pair) for pair in zip(waiting, new, strict=True)]
            if len(waiting[0]) >= FOREST:
                # The last shard may go on in the next batch.
                whole = int(np.searchsorted(waiting[0], waiting[0][-1]))
                if whole:
                    yield linked([c[:whole] for c in waiting])
                    waiting = [c[whole:] for c in waiting]
        if len(waiting[0]):
            yield linked(waiting)

    shards = _sharded(distinct, max_bits, shard_limit).repartition("shard").sortWithinPartitions("shard")
    return shards.mapInArrow(run, "left bigint, right bigint")


def _grouped(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, version, bits, component_id), one row per document."""
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(
        prints.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    found = links(distinct, max_bits)
    groups = distinct.join(connected_components(found, "left", "right"), "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(groups, "bits", "left").select("doc_id", "version", "bits", component)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest
    doc_id reachable over links of at most ``max_bits`` differing bits, the
    document's own included. Documents without words all have fingerprint zero
    and link like any others. Repeated rows come out as often as they come in.
    A document without an id gets a fingerprint, links nothing, and has a null
    ``component_id``. No other column of ``docs`` is read.
    """
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return _grouped(docs, shingle_words, max_bits).select("doc_id", fingerprint, "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, with only the smallest doc_id of each group of near-duplicates.

    A row delivered twice under the kept id stays once. Different texts under that id
    all stay. Documents without an id can't be told apart and all stay.
    """
    kept = _grouped(docs, shingle_words, max_bits).where(F.col("doc_id") == F.col("component_id"))
    kept = kept.select("doc_id", F.col("version").alias("_version")).distinct()
    rows = docs.withColumn("_version", F.xxhash64("text")).join(kept, ["doc_id", "_version"], "left_semi").dropDuplicates(["doc_id", "_version"])
    return rows.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
