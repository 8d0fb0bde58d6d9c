"""Stored daily summaries of readings, from which any period can be answered.

A summary has exact counts and extremes, and sketches of the temperatures and the
stations. Summaries merge, so readings are read once, when they are delivered, and a
question about a period reads a few small rows for each of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.schema import DATE_COLUMNS
from geoweave.sources.parquet import overwrite_partitions

#: Size of the quantile sketches; ranks are off by some 0.3 % of all readings.
RANK_ITEMS = 1000
#: Binary logarithm of the size of the distinct counts' sketches; counts are off by some 1 %.
COUNT_BITS = 14


def add_readings(readings: DataFrame, path: str, delivery: str) -> None:
    """Summarise a delivery of readings by day and cell, and add that to the summaries in ``path``.

    Only readings with a cell and a valid °C temperature count. What is stored already is
    not read. A delivery that is added again replaces itself.
    """
    valid = F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c")
    # 0.0 and -0.0 are the same place.
    station = F.xxhash64(F.col("lat") + 0.0, F.col("lng") + 0.0)
    cells = readings.where(valid).withColumn("geohash", geohash("lat", "lng", 4)).where(F.col("geohash").isNotNull())
    found = cells.groupBy(F.make_date(*DATE_COLUMNS).alias("date"), "geohash").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
        F.kll_sketch_agg_double("avg_tmpr_c", RANK_ITEMS).alias("temperatures"),
        F.hll_sketch_agg(station, COUNT_BITS).alias("places"),
    )
    overwrite_partitions(found.withColumn("delivery", F.lit(delivery)), path, ("date", "delivery"), balance=True)


def summarise_period(spark: SparkSession, path: str, first: dt.date, last: dt.date, region_length: int = 3) -> DataFrame:
    """Temperatures of each region from ``first`` to ``last``, from the summaries in ``path`` alone.

    A region is the first ``region_length`` characters of a cell. ``readings``, ``min_c`` and
    ``max_c`` are exact. ``p50_c`` and ``p90_c`` are readings whose rank is within 1 % of the
    median's and the 90th percentile's; ``stations`` is within 5 %.
    """
    merged = (
        spark.read.parquet(path)
        .where(F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy(F.substring("geohash", 1, region_length).alias("region"))
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
            F.kll_merge_agg_double("temperatures", RANK_ITEMS).alias("_temperatures"),
            F.hll_sketch_estimate(F.hll_union_agg("places")).alias("stations"),
        )
    )
    quantiles = [F.kll_sketch_get_quantile_double("_temperatures", F.lit(q)).alias(c) for q, c in ((0.5, "p50_c"), (0.9, "p90_c"))]
    return merged.select("region", "readings", "min_c", "max_c", *quantiles, "stations")
