"""Exact search for the highest inner products with a bit-sliced index.

Vectors are quantised to whole numbers. The index of a shard of vectors keeps,
for each component and each bit of its value, one bitmap with a bit per vector.
A query multiplies and adds whole bitmaps: every set bit of its own components
adds the matching slices, shifted, and carry-save adders reduce them to the
slices of the scores. The best vectors are then read off from the most
significant slice downward, and vectors that tie at the boundary are taken in
the order of their ids. Nothing is approximated.

Queries come in blocks and vectors in shards, and each block meets each shard in a
task of its own. So memory and the plan stay the same however many there are of
either. A shard returns only its ``k`` best vectors for each query.

Vectors with enormous components would need slices for every bit of them. They are
left out of the index and compared directly, in whole numbers of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries, and vectors, that meet in a task.
BLOCK_QUERIES, SHARD_VECTORS = 4096, 8192
#: Queries whose bitmaps are added together.
STEP_QUERIES = 16
#: Largest quantised component in the index; sums over thousands of components then fit a long.
LARGEST = 1 << 24
LARGEST_LONG = 2**63 - 1


def quantise(vectors: pa.ListArray, scale: int, width: int = 0) -> np.ndarray:
    """Rows of floor(scale * component), as doubles. Shorter vectors are filled with 0."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def _carry_save(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of one weight: the sum's bitmap, and the carries to the next weight."""
    carries = []
    while len(stack) > 1:
        third = len(stack) // 3
        if third:
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            stack = np.concatenate([half ^ c, stack[3 * third :]])
        else:
            carries.append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
    return stack[0], carries


class BitSlicedIndex:
    """Bitmaps of a shard's quantised vectors; ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, rows = ids[order], rows[order]
        self.low = int(rows.min(initial=0))
        self.width = max(1, int(rows.max(initial=0) - self.low).bit_length())
        self.words = -(-len(ids) // 64)
        components = rows.shape[1]
        # Slice (sign, component, bit); sign 1 holds the complement, with which negative factors
        # are added instead of subtracted. One empty slice follows.
        self.slices = np.zeros((2 * components * self.width + 1, self.words), np.uint64)
        self.present = self._bitmap(np.ones((1, len(ids)), bool))[0]
        for bit in range(self.width):
            on = self._bitmap((rows.T - self.low) >> bit & 1)
            self.slices[bit : components * self.width : self.width] = on
            self.slices[components * self.width + bit : -1 : self.width] = ~on & self.present

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(bits), self.words * 8), np.uint8)
        packed[:, : -(-bits.shape[1] // 8)] = np.packbits(bits.astype(bool), axis=1, bitorder="little")
        return packed.view("<u8")

    def _scores(self, queries: np.ndarray) -> np.ndarray:
        """Slices (bit, query, word) of the sums of absolute factors times (complemented) values."""
        components = queries.shape[1]
        factor_bits = int(np.abs(queries).max(initial=0)).bit_length()
        result, carried = [], []
        for weight in range(self.width + factor_bits + components.bit_length()):
            chosen = []
            for factor_bit in range(max(0, weight - self.width + 1), min(weight + 1, factor_bits)):
                at = (np.arange(components) + components * (queries < 0)) * self.width + weight - factor_bit
                chosen.append(np.where(np.abs(queries) >> factor_bit & 1, at, len(self.slices) - 1))
            picked = np.concatenate(chosen, axis=1) if chosen else np.zeros((len(queries), 0), np.int64)
            # Empty slices last, so that they can be cut off for all queries.
            picked.sort(axis=1)
            used = int((picked < len(self.slices) - 1).sum(axis=1).max(initial=0))
            stack = np.concatenate([self.slices[picked[:, :used].T], *carried])
            if not len(stack):
                stack = np.zeros((1, len(queries), self.words), np.uint64)
            total, carried = _carry_save(stack)
            result.append(total)
        return np.array(result)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector id, score) of each query's ``k`` best vectors but the one with its own id."""
        components = (self.slices.shape[0] - 1) // 2 // self.width
        # What only one side has counts as 0.
        wanted = np.zeros((len(queries), components), np.int64)
        wanted[:, : queries.shape[1]] = queries[:, :components]
        scores = self._scores(wanted)
        left, right = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, "right")
        open_ = np.repeat(self.present[None], len(ids), axis=0)
        for i in np.flatnonzero(left < right):
            own = np.zeros((1, len(self.ids)), bool)
            own[0, left[i] : right[i]] = True
            open_[i] &= ~self._bitmap(own)[0]
        sure = np.zeros_like(open_)
        for bits in scores[::-1]:
            upper = open_ & bits
            many = np.bitwise_count(sure | upper).sum(axis=1, keepdims=True) > k
            sure = np.where(many, sure, sure | upper)
            open_ = np.where(many, upper, open_ & ~bits)
        found = []
        for i in range(len(ids)):
            best, ties = (np.flatnonzero(np.unpackbits(b[i].view(np.uint8), bitorder="little")) for b in (sure, open_))
            rows = np.r_[best, ties[: k - len(best)]]
            bits = scores[:, i, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
            total = (bits.astype(np.int64) << np.arange(len(scores))[:, None]).sum(axis=0)
            negative = -int(wanted[i][wanted[i] < 0].sum())
            total += self.low * int(wanted[i].sum()) - ((1 << self.width) - 1) * negative
            found.append((np.full(len(rows), ids[i]), self.ids[rows], total))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores per query of several results; ties to smaller ids."""
    query, vector, score = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort([vector, -score, query])
    query, vector, score = query[order], vector[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept], score[kept]


def _compare(ids: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query, vector id, score) of all queries with all of some vectors; scores beyond a long become the nearest one."""
    query, vector = (np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape) for rows in (queries, vectors))
    scores = [min(max(int(score), -LARGEST_LONG), LARGEST_LONG) for row in query for score in (row * vector).sum(axis=1)]
    asked, found = np.repeat(ids, len(vector_ids)), np.tile(vector_ids, len(ids))
    other = asked != found
    return asked[other], found[other], np.array(scores, np.int64)[other]


def _search(ids: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` vectors of a shard for each query of a block."""
    large_query, large = (np.abs(rows).max(axis=1, initial=0) > LARGEST for rows in (queries, vectors))
    found = [(np.zeros(0, np.int64),) * 3]
    index = BitSlicedIndex(vector_ids[~large], vectors[~large].astype(np.int64))
    small_ids, small = ids[~large_query], queries[~large_query].astype(np.int64)
    for at in range(0, len(small_ids) if len(index.ids) else 0, STEP_QUERIES):
        part = slice(at, at + STEP_QUERIES)
        found.append(index.search(small_ids[part], small[part], k))
    for i in np.flatnonzero(large):
        found = [_best([*found, _compare(ids, queries, vector_ids[i : i + 1], vectors[i : i + 1])], k)]
    for i in np.flatnonzero(large_query):
        found.append(_best([_compare(ids[i : i + 1], queries[i : i + 1], vector_ids[~large], vectors[~large])], k))
    return _best(found, k)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_queries: int = BLOCK_QUERIES,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, exactly.

    Both tables hold ``vec_id`` (a whole number) and ``embedding``. A vector
    never matches a query of its own id. Ranks start at 1 and ties go to the
    smaller ``vec_id``; a query has fewer ranks if there are fewer vectors.
    Vectors that are null, lack an id, or hold a null or non-finite component
    take no part. Components that only the longer of two vectors has count as 0.
    A query row delivered several times is asked once. Scores beyond the largest
    long are given, and ranked, as that.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        return table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)

    def run(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        lists = [t["embedding"].combine_chunks() for t in (asked, held)]
        width = max((max(x.value_lengths().to_pylist(), default=0) for x in lists), default=0)
        rows = [x for t, v in zip((asked, held), lists, strict=True) for x in (t["vec_id"].to_numpy(), quantise(v, scale, width))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), _search(*rows, k), strict=True)))

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    blocks, shards = 1 + queries.count() // block_queries, 1 + vectors.count() // shard_vectors
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))
    held = vectors.select("vec_id", "embedding", place(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("vec_id", "embedding", place(blocks).alias("block"), each(shards).alias("shard"))
    meeting = ["shard", "block"]
    found = held.groupBy(*meeting).cogroup(asked.groupBy(*meeting)).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
