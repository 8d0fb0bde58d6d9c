"""Daily cell temperatures of the coming days, from the readings that have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash_code, geohash_from_code
from geoweave.schema import DATE_COLUMNS
from geoweave.storage import materialise

#: A day counts half as much as one that is this many days younger.
HALF_LIFE = 28
#: Days older than this count as if they were this old.
OLDEST = 84


def arrived_before(weather: DataFrame, first: dt.date) -> DataFrame:
    """Readings of days before ``first`` that had arrived when it began (UTC) and have a valid °C value."""
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    value = F.col("avg_tmpr_c")
    return weather.where(
        (F.make_date(*DATE_COLUMNS) < F.lit(first)) & (F.col("ingested_at") < F.lit(start)) & ~F.isnan(value) & value.isNotNull()
    )


def forecast(weather: DataFrame, cells: DataFrame, first: dt.date, days: int = 14) -> DataFrame:
    """(geohash, year, month, day, temp_c): each cell's mean temperature on ``days`` days from ``first`` on.

    A cell's temperature is taken as its own level plus a trend that all cells share: one
    cell's days are too noisy to show the season, all cells' together are not. Both are
    fitted by weighted least squares to the daily means, which one pass sums up per cell.
    ``cells`` has a column ``geohash``; those without a reading get no forecast.
    """
    daily = (
        arrived_before(weather, first)
        .groupBy(geohash_code("lat", "lng", 4).alias("_code"), F.make_date(*DATE_COLUMNS).alias("_day"))
        .agg(F.avg("avg_tmpr_c").alias("y"))
        .where(F.col("_code").isNotNull())
        .withColumn("x", -F.least(F.date_diff(F.lit(first), "_day"), F.lit(OLDEST)).cast("double"))
        .withColumn("w", F.pow(F.lit(0.5), -F.col("x") / HALF_LIFE))
    )
    total = lambda *factors: F.sum(F.expr(" * ".join(factors))).alias("".join(factors))
    sums = [total("w"), total("w", "x"), total("w", "y"), total("w", "x", "x"), total("w", "x", "y")]
    fitted = materialise(daily.groupBy("_code").agg(*sums))
    # What is left of the products when each cell's own means are taken off.
    spread = F.sum(F.expr("wxx - wx * wx / w"))
    trend = fitted.agg(F.when(spread > 1e-6, F.sum(F.expr("wxy - wx * wy / w")) / spread)).first()[0] or 0.0

    level = (F.col("wy") - trend * F.col("wx")) / F.col("w")
    levels = fitted.select(geohash_from_code("_code", 4).alias("geohash"), level.alias("_level"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead")
    date = F.date_add(F.lit(first), F.col("_ahead"))
    return (
        levels.join(cells.select("geohash").distinct(), "geohash", "left_semi")
        .select("geohash", "_level", ahead)
        .select(
            "geohash",
            *[part(date).alias(c) for part, c in zip((F.year, F.month, F.dayofmonth), DATE_COLUMNS, strict=True)],
            (F.col("_level") + trend * F.col("_ahead")).alias("temp_c"),
        )
    )
