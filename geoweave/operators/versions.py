"""Keep the versions of rows that are delivered again and again under the same id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_deliveries(
    history: DataFrame | None,
    rows: DataFrame,
    columns: Sequence[str],
    delivery: str = "src_file",
    order: Sequence[str] = (),
    key: str = "id",
) -> DataFrame:
    """Merge new deliveries into a table of versions.

    ``rows`` holds one or more deliveries, told apart and ordered by the column
    ``delivery`` (null comes first). None may come before one that ``history``
    holds already. Of several rows that a delivery has for a key, the last by
    ``order`` and then by ``columns`` counts; rows without a key are ignored.

    Returns one row per key and version: the key, ``columns``, ``version`` from 1,
    and the deliveries that began this version and the next one, ``valid_from``
    and ``valid_to``. A version begins when any of ``columns`` differs from the
    key's row before; null equals null and NaN equals NaN. Merging a delivery
    again changes nothing.
    """
    last = F.max(F.struct(*order, *columns)).alias("_row")
    steps = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key, F.col(delivery).alias("valid_from"))
        .agg(last)
        .select(key, "valid_from", F.struct(*[f"_row.{c}" for c in columns]).alias("_row"))
    )
    if history is not None:
        steps = history.select(key, "valid_from", F.struct(*columns).alias("_row")).unionByName(steps)
    in_turn = Window.partitionBy(key).orderBy("valid_from")
    begins = (F.row_number().over(in_turn) == 1) | ~F.col("_row").eqNullSafe(F.lag("_row").over(in_turn))
    return (
        steps.withColumn("_begins", begins)
        .where("_begins")
        .select(
            key,
            "_row.*",
            F.row_number().over(in_turn).alias("version"),
            "valid_from",
            F.lead("valid_from").over(in_turn).alias("valid_to"),
        )
    )
