"""Count the tokens of whole texts with a tokenizer file.

Texts are encoded in batches of about equal bytes, whatever their number, and
only lengths leave the batch. A long text is split where the tokenizer begins a
new word anyway: at a space or line break that follows a letter or digit. The
counts of the parts then add up to that of the text, and no batch grows with its
longest text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters after which a text is split at the next boundary.
PART_CHARS = 1 << 16
#: Bytes encoded at a time.
BATCH_BYTES = 1 << 20
#: White space here belongs to what follows, so no token reaches across.
_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a file's content, without truncation and padding."""
    # Spark runs a task for each core, so a task needs no threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_safely(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Parts of ``text`` whose tokens are those of the whole. Without a boundary, it stays in one."""
    start = 0
    while boundary := _BOUNDARY.search(text, start + part_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def count_tokens(
    texts: list[str], tokenizer: Tokenizer, part_chars: int = PART_CHARS, batch_bytes: int = BATCH_BYTES
) -> np.ndarray:
    """The number of tokens of each text."""
    counts = np.zeros(len(texts), np.int64)
    parts, owners, size = [], [], 0

    def encode() -> None:
        encoded = tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        np.add.at(counts, owners, [len(e) for e in encoded])
        parts.clear()
        owners.clear()

    # Without a step that finds words, tokens may reach across any boundary.
    splits = tokenizer.pre_tokenizer is not None
    for i, text in enumerate(texts):
        for part in split_safely(text, part_chars) if splits else [text]:
            parts.append(part)
            owners.append(i)
            size += len(part.encode())
            if size >= batch_bytes:
                encode()
                size = 0
    encode()
    return counts


def with_token_counts(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, one row for each row of ``docs``.

    ``tokenizer_file`` is a .json file of the ``tokenizers`` library, which only
    the driver reads. No begin, end or other special token is added; special
    strings inside a text count as the file says. Null texts count as empty and
    have 0 bytes and tokens. No other column of ``docs`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            counts = count_tokens(batch["text"].to_pylist(), tokenizer)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return source.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
