"""Cell-level work: daily averages per cell, the same-cell join, cell boxes, adaptive cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import (
    MAX_PRECISION,
    check_precision,
    geohash,
    geohash_bounds,
    geohash_code,
    geohash_from_code,
)
from geoweave.operators.joins import left_join_by_key
from geoweave.schema import DATE_COLUMNS
from geoweave.storage import materialise

#: Days for which a hotel is shuffled as one row.
SPAN = 16
#: Rows that a task makes for a table partitioned by day: few enough to sort them by day in memory.
TASK_ROWS = 1_000_000
#: Fewer rows than this aren't worth a task of their own.
LEAST_ROWS = 100_000


def tag_readings(
    weather: DataFrame, lat: str = "lat", lng: str = "lng", precision: int = 4, out: str = "geohash"
) -> DataFrame:
    """Adds each reading's cell, computed on its double coordinates."""
    return weather.withColumn(out, geohash(lat, lng, precision))


def cell_averages(
    weather: DataFrame,
    by: tuple[str, ...] = tuple(DATE_COLUMNS),
    precision: int = 4,
    cell: str = "geohash",
    lat: str = "lat",
    lng: str = "lng",
    fahrenheit: str = "avg_tmpr_f",
    celsius: str = "avg_tmpr_c",
) -> DataFrame:
    """Mean °F and °C per ``by`` columns and cell.

    Each mean skips only its own nulls, is null when all are null and NaN
    when any value is NaN. Every reading weighs once, repeats included.
    Readings without a cell form one null-cell group per ``by`` value. The
    aggregation is partial per task before the shuffle, so a station
    delivering a large share of all rows costs one row per task. Rows are
    grouped on the numeric cell code; the geohash string is built once per
    group.
    """
    tagged = weather.select(*by, fahrenheit, celsius, geohash_code(lat, lng, precision).alias("_code"))
    grouped = tagged.groupBy(*by, "_code").agg(
        F.avg(fahrenheit).alias("avgTempF"), F.avg(celsius).alias("avgTempC")
    )
    return grouped.select(
        *by, geohash_from_code("_code", precision).alias(cell), "avgTempF", "avgTempC"
    )


def daily_cell_average(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Mean temperatures per day and precision-4 cell over all readings."""
    return cell_averages(weather, precision=precision)


def join_by_cell(
    hotels: DataFrame,
    daily: DataFrame,
    cell: str = "geohash",
    keep_cell: bool = False,
    **join_options,
) -> DataFrame:
    """Same-cell spatial join: each hotel row gets one row per day of its cell.

    Hotels are the preserved side: a hotel whose cell is null or has no
    readings keeps one row with null dates and temperatures. Null cells
    never match, neighbouring cells never match, and there is no date
    condition. The cell column is dropped unless ``keep_cell``.
    """
    right = daily.select(cell, *DATE_COLUMNS, "avgTempF", "avgTempC")
    joined = left_join_by_key(hotels, right, cell, **join_options)
    return joined if keep_cell else joined.drop(cell)


def join_by_cell_and_day(hotels: DataFrame, daily: DataFrame, cell: str = "geohash", **join_options) -> DataFrame:
    """The rows of ``join_by_cell``, dealt out by day for a table that is partitioned by day.

    A hotel is shuffled once for every SPAN days with readings in its cell, and gets a
    row for each day only afterwards. As these rows are many more than were shuffled, they
    are counted first, and dealt to so many tasks that each makes about TASK_ROWS.
    """
    year, month, day = (F.coalesce(c, F.lit(0)) for c in DATE_COLUMNS)
    span = (year * 10000 + month * 100 + F.floor(day / SPAN)).cast("string")
    right = materialise(
        daily.where(F.col(cell).isNotNull()).select(
            cell, span.alias("_span"), F.concat(cell, F.lit(" "), span).alias("_at"), *DATE_COLUMNS, "avgTempF", "avgTempC"
        )
    )
    hotels = materialise(hotels)
    spans = right.groupBy(cell, "_span", "_at").agg(F.count(F.lit(1)).alias("_days"))
    dealt = left_join_by_key(hotels, spans, cell, **join_options)
    rows = dealt.agg(F.sum(F.coalesce("_days", F.lit(1)))).first()[0] or 0
    cores = hotels.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, math.ceil(rows / TASK_ROWS), min(cores, rows // LEAST_ROWS))
    dealt = dealt.repartitionByRange(tasks, "_span", *hotels.columns).drop("_span", "_days", cell)
    return left_join_by_key(dealt, right.drop(cell, "_span"), "_at", **join_options).drop("_at")


def cell_bounds(cells: DataFrame, cell: str = "geohash", precision: int = 4) -> DataFrame:
    """Bounding box and centre of each distinct non-null cell."""
    distinct = cells.select(cell).where(F.col(cell).isNotNull()).distinct()
    return distinct.select(cell, geohash_bounds(cell, precision).alias("_b")).select(cell, "_b.*")


def adaptive_cells(
    points: DataFrame,
    capacity: int,
    lat: str = "latitude",
    lng: str = "longitude",
    max_precision: int = MAX_PRECISION,
) -> DataFrame:
    """Split dense cells until each holds at most ``capacity`` points.

    Starting from the precision-1 cells holding points, every cell with
    more than ``capacity`` points is replaced by its non-empty child cells,
    down to ``max_precision``. Counts are monotone (a parent holds at least
    as many points as any child), so a cell is final exactly when its parent
    was split and it is either small enough or at the finest precision. All
    levels are counted in one aggregation, with no loop over levels:
    points are first collapsed to distinct finest cells (so repeated points
    cost nothing extra), then each finest cell adds its count to its
    ``max_precision`` prefixes.
    """
    check_precision(max_precision)
    finest = (
        points.select(geohash(lat, lng, max_precision).alias("_leaf"))
        .where(F.col("_leaf").isNotNull())
        .groupBy("_leaf")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    prefixes = F.array(*[F.substring("_leaf", 1, k) for k in range(1, max_precision + 1)])
    counts = (
        finest.select(F.explode(prefixes).alias("cell"), "_n")
        .groupBy("cell")
        .agg(F.sum("_n").alias("hotel_rows"))
        .withColumn("precision", F.length("cell").cast("int"))
    )
    parents = counts.select(
        F.col("cell").alias("_parent"), F.col("hotel_rows").alias("_parent_rows")
    )
    with_parent = counts.join(
        parents,
        F.substring(counts["cell"], F.lit(1), counts["precision"] - F.lit(1)) == parents["_parent"],
        "left",
    )
    keep = ((F.col("precision") == 1) | (F.col("_parent_rows") > capacity)) & (
        (F.col("hotel_rows") <= capacity) | (F.col("precision") == max_precision)
    )
    return with_parent.where(keep).select(
        "cell", "precision", F.col("hotel_rows").cast("long").alias("hotel_rows")
    )
