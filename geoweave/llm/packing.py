"""Pack documents into training sequences of several permitted lengths.

Texts count as tokens of one byte each, with one more token to end a document.
A document longer than the longest sequence is cut into pieces; every other one
stays whole.

Pieces are placed from long to short. Each goes to the open sequence in which it
leaves the least room. If none has room, a new sequence is opened, of the length
that costs least for each token it will probably hold. Long sequences cost more for
each token, as attention does, but leave less room unused; what the pieces still to
be placed could fill decides. At the end every sequence shrinks to the shortest
permitted length that holds its contents.

Each task packs what it reads, some ten thousand pieces at a time, so packing
needs no shuffle and bounded memory. All that is lost against packing everything
together is the room left in the last sequences of each batch.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = (2048, 4096, 8192, 16384)
#: Pieces packed together.
BATCH_PIECES = 50_000
#: Bytes of text held while packing, if the pieces carry theirs.
BATCH_BYTES = 1 << 25


#: Pieces looked ahead to see how well a new sequence could be filled.
LOOKAHEAD = 8
#: Length at which attention costs as much as the rest of a model of width 4,096.
ATTENTION_TOKENS = 6 * 4096


def sequence_cost(tokens: int) -> float:
    """Cost of training on a sequence, padding included, in units of a token without attention."""
    return tokens * (1 + tokens / ATTENTION_TOKENS)


def _filled(room: int, descending: list[int], at: int, left: int) -> int:
    """Tokens of ``room`` that the pieces from ``at`` on could fill, always taking the longest that fits.

    ``descending`` has the pieces' lengths as negative numbers, and ``left`` is their sum.
    """
    free = room
    for _ in range(LOOKAHEAD):
        at = bisect_left(descending, -free, at)
        if at == len(descending):
            return room - free
        free += descending[at]
        at += 1
    # Many short pieces fill what is left.
    return min(room, left)


def best_fit(
    lengths: np.ndarray, sizes: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece: number of its sequence, place in it, and the sequence's length.

    ``lengths`` may not exceed the largest of ``sizes``. Equal pieces keep their order.
    """
    sizes = sorted(sizes)
    sequence, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used, opened = [], []
    rooms: list[int] = []  # room that some open sequence has, ascending
    by_room: dict[int, list[int]] = {}
    left = int(lengths.sum())
    order = np.argsort(-lengths, kind="stable")
    descending = (-lengths[order]).tolist()
    for done, piece in enumerate(order, 1):
        length = int(lengths[piece])
        left -= length
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min(
                (s for s in sizes if s >= length), key=lambda s: cost(s) / (length + _filled(s - length, descending, done, left))
            )
            number = len(used)
            used.append(0)
            opened.append(room)
        sequence[piece], place[piece] = number, used[number]
        used[number] += length
        if room := room - length:
            if room not in by_room:
                insort(rooms, room)
                by_room[room] = []
            by_room[room].append(number)
    fitting = np.array(sizes)[np.searchsorted(sizes, np.array(used, np.int64))] if used else np.zeros(0, np.int64)
    return sequence, place, fitting[sequence]


def pack(
    docs: DataFrame,
    sizes: Sequence[int] = SEQUENCE_TOKENS,
    cost: Callable[[int], float] = sequence_cost,
    batch_pieces: int = BATCH_PIECES,
    with_bytes: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``doc_id``; ``text_start``, the piece's first byte in the UTF-8 text;
    ``n_tokens``, its bytes, and one more for the last piece of a document;
    ``sequence_id``; ``sequence_start``, the piece's first token in the sequence;
    ``sequence_tokens``, the length of the sequence. An empty or null text is one
    token, its end. Repeated rows are packed as often as they occur. Only
    ``doc_id`` and ``text`` are read.

    ``with_bytes`` adds ``bytes``, the piece of the UTF-8 text itself, so that
    sequences can be built from the result alone. A piece may begin or end inside
    a character. The token that ends a document has no byte.
    """
    longest = max(sizes)
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("_tokens") - 1, F.lit(longest).cast("bigint"))
    names = ["doc_id", "text_start", "n_tokens", "sequence_id", "sequence_start", "sequence_tokens"]
    columns = [F.col("_piece.start").alias("text_start"), F.least(F.lit(longest), F.col("_tokens") - F.col("_piece.start")).alias("n_tokens")]
    if with_bytes:
        names.append("bytes")
        columns.append(F.col("_piece.bytes").alias("bytes"))

        # The list of one text keeps it from being converted again for every piece.
        def cut(text: Column) -> Column:
            return F.transform(starts, lambda s: F.struct(s.alias("start"), F.substring(text, s.cast("int") + 1, F.lit(longest)).alias("bytes")))

        found = F.flatten(F.transform(F.array(F.coalesce("text", F.lit("")).cast("binary")), cut))
    else:
        found = F.transform(starts, lambda s: F.struct(s.alias("start")))
    pieces = docs.select("doc_id", "text", tokens.alias("_tokens")).select("doc_id", "_tokens", F.explode(found).alias("_piece"))
    pieces = pieces.select("doc_id", *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of different tasks are 2^40 apart.
        first = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal first, waiting
            rows = pa.concat_batches(waiting)
            waiting = []
            sequence, place, size = best_fit(rows["n_tokens"].to_numpy(), sizes, cost)
            columns = [*rows.columns[:3], *map(pa.array, (sequence + first, place, size)), *rows.columns[3:]]
            first += int(sequence.max(initial=-1)) + 1
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= batch_pieces or with_bytes and sum(b.nbytes for b in waiting) >= BATCH_BYTES:
                yield packed()
        if waiting:
            yield packed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:6]) + ", bytes binary" * with_bytes
    return pieces.mapInArrow(run, schema)
