"""A left outer equi-join that stays fast when the left side is skewed.

The right side is computed once and stored in the shared checkpoint
folder; its size then picks the strategy. The size is measured, not
guessed: the row count and the bytes of its texts, arrays and other
columns of varying length, plus a fixed width per row.

* small right side (at most ``broadcast_rows`` rows and ``broadcast_bytes``
  bytes): broadcast it, so the left side is never shuffled and skew on the
  left cannot matter;
* otherwise: a shuffle join in which every key that would make more than
  ``split_rows`` output rows is split into salted buckets of about that many,
  and that key's right rows are copied once per bucket. A hot key is spread
  over many tasks instead of one. Left rows with a null key never match, so
  they get a salt too and spread over ``NULL_SPREAD`` buckets instead of
  hashing into a single task.

The salt is a hash of the row's own values, so a recomputed task assigns the
same salts whatever order its rows come in.

The list of hot keys has at most ``output_rows / split_rows`` entries, which
bounds its broadcast. Results are the same multiset whichever path runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.storage import materialise

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SPLIT_ROWS = 1_000_000
NULL_SPREAD = 1024
# Bytes per row besides text: a row header and 8 bytes per field.
_ROW_OVERHEAD = 16


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate in-memory bytes) of a stored table, in one aggregation."""
    fixed = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp")
    varying = {c: t for c, t in df.dtypes if t not in fixed}
    lengths = [
        F.octet_length(c) if t in ("string", "binary") else F.octet_length(F.to_json(F.struct(c)))
        for c, t in varying.items()
    ]
    parts = [F.count(F.lit(1)).alias("rows")] + [F.sum(n).alias(f"_t{i}") for i, n in enumerate(lengths)]
    measured = df.agg(*parts).first()
    rows = measured[0]
    text_bytes = sum(v or 0 for v in measured[1:])
    return rows, rows * (_ROW_OVERHEAD + 8 * len(df.columns)) + text_bytes


def _ordered(left: DataFrame, right: DataFrame, key: str) -> list[str]:
    return list(left.columns) + [c for c in right.columns if c != key]


def _salt(rows: DataFrame, buckets: Column) -> Column:
    """A number from 0 to ``buckets`` - 1 that depends on the row's values alone."""
    values = [F.to_json(F.struct(c)) if "map<" in t else F.col(c) for c, t in rows.dtypes]
    return F.pmod(F.xxhash64(*values), buckets).cast("int")


def left_join_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left outer join on one key column; null keys never match.

    Output columns: the left columns in order, then the right's other
    columns. Each left row yields one row per matching right row, or one
    row with nulls when nothing matches.
    """
    right = materialise(right)
    rows, size = measured_size(right)
    if rows <= broadcast_rows and size <= broadcast_bytes:
        joined = left.join(F.broadcast(right), on=key, how="left")
        return joined.select(*_ordered(left, right, key))
    if left.isStreaming:
        # A stream cannot be counted ahead for splitting hot keys; each micro-batch
        # is shuffle-joined to the stored right side, null keys spread out.
        spread = F.when(F.col(key).isNull(), _salt(left, F.lit(NULL_SPREAD))).otherwise(0)
        # The right salt is always 0, but no literal: Spark deals rows out by columns only.
        zero = F.pmod(F.xxhash64(key), F.lit(1)).cast("int")
        joined = left.withColumn("_salt", spread).join(
            right.withColumn("_salt", zero), on=[key, "_salt"], how="left"
        )
        return joined.select(*_ordered(left, right, key))
    return salted_left_join(left, right, key, split_rows=split_rows)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Shuffle join with hot keys split into salted buckets (see module doc)."""
    left_rows, right_rows = (
        side.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    )
    made = F.col("_left") * F.coalesce("_right", F.lit(1))
    hot = materialise(
        left_rows.join(right_rows, key, "left")
        .where(made > split_rows)
        .select(key, F.least(F.ceil(made / F.lit(split_rows)), F.col("_left")).cast("int").alias("_buckets"))
    )
    salted_left = (
        left.withColumn("_hash", _salt(left, F.lit(1 << 30)))
        .join(F.broadcast(hot), on=key, how="left")
        .withColumn(
            "_salt",
            F.when(F.col(key).isNull(), F.col("_hash") % NULL_SPREAD)
            .otherwise(F.col("_hash") % F.coalesce("_buckets", F.lit(1))),
        )
        .drop("_buckets", "_hash")
    )
    salted_right = (
        right.join(F.broadcast(hot), on=key, how="left")
        .withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - F.lit(1))),
        )
        .drop("_buckets")
    )
    joined = salted_left.join(salted_right, on=[key, "_salt"], how="left")
    return joined.select(*_ordered(left, right, key))
