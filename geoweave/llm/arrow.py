"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

import pyarrow as pa


def utf8(column: pa.Array) -> list[bytes]:
    """A text or binary column as UTF-8 byte strings; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
