"""Bounded, reproducible samples for fitting models.

Only model fitting uses them; whatever is counted, searched or scored covers
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1: the CRC-32 of the id as text. Null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def _draw(key: str) -> Column:
    """A fixed number from 0 to 1 for each key."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``key``; everything if there are no more."""
    size = rows.count()
    # Two standard deviations below the bound; the limit then hardly ever cuts.
    chance = max(0.0, most - 2 * most**0.5) / size if size > most else 1.0
    return rows.where(_draw(key) < chance).limit(most)


def sample_of_each(rows: DataFrame, key: str, by: str, most: int, least: int) -> DataFrame:
    """About ``most`` rows in equal parts for each value of ``by``, so that rare values are represented as well.

    However many values there are, each gets ``least`` rows, or all it has. Rows are
    chosen by a hash of ``key``.
    """
    sizes = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_size"))
    share = max(least, most // max(1, sizes.count()))
    # Far more than needed would be chance; the rank then cuts exactly.
    enough = share + 6 * share**0.5
    # One row for each value, and a model of all values has to fit the driver anyway.
    drawn = rows.join(F.broadcast(sizes), by).where(_draw(key) * F.col("_size") < enough)
    order = Window.partitionBy(by).orderBy(_draw(key), key)
    return drawn.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= share).select(*rows.columns)
