"""Checks, statistics and estimates over weather readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash_code, geohash_from_code
from geoweave.schema import DATE_COLUMNS


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def daily_cell_stats(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Per day and cell: readings, valid °C readings, °C min/max/mean and stations.

    ``stations`` counts distinct (lat, lng) pairs, a null coordinate
    counting as a value.
    """
    tagged = weather.withColumn("_code", geohash_code("lat", "lng", precision))
    valid_c = F.when(_valid("avg_tmpr_c"), F.col("avg_tmpr_c"))
    stats = tagged.groupBy(*DATE_COLUMNS, "_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(valid_c).alias("c_readings"),
        F.min(valid_c).alias("min_c"),
        F.max(valid_c).alias("max_c"),
        F.avg(valid_c).alias("avg_c"),
        F.count_distinct(F.struct("lat", "lng")).alias("stations"),
    )
    return stats.select(
        *DATE_COLUMNS,
        geohash_from_code("_code", precision).alias("geohash"),
        "readings", "c_readings", "min_c", "max_c", "avg_c", "stations",
    )


def quarantine_reason(lat: str = "lat", lng: str = "lng") -> Column:
    """Why a reading cannot be used, or null when it can."""
    la, lo = F.col(lat), F.col(lng)
    no_temp = ~_valid("avg_tmpr_f") & ~_valid("avg_tmpr_c")
    return (
        F.when(la.isNull() | lo.isNull(), F.lit("no_coordinates"))
        .when(
            F.isnan(la) | F.isnan(lo) | (F.abs(la) > 90) | (F.abs(lo) > 180),
            F.lit("bad_coordinates"),
        )
        .when(no_temp, F.lit("no_temperature"))
    )


def failing_readings(weather: DataFrame) -> DataFrame:
    """Readings that fail a rule, with the first failing rule as ``reason``."""
    return weather.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def unit_mismatches(weather: DataFrame, tolerance_f: float = 0.2) -> DataFrame:
    """Readings whose °F and °C disagree by more than ``tolerance_f`` degrees F."""
    diff = F.col("avg_tmpr_f") - (F.col("avg_tmpr_c") * 9 / 5 + 32)
    return weather.where(
        _valid("avg_tmpr_f") & _valid("avg_tmpr_c") & (F.abs(diff) > tolerance_f)
    ).withColumn("diff_f", diff)


def monthly_cell_average(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Means per month and cell over the month's readings, with days and readings counted."""
    tagged = weather.withColumn("_code", geohash_code("lat", "lng", precision))
    months = tagged.groupBy("year", "month", "_code").agg(
        F.avg("avg_tmpr_f").alias("avgTempF"),
        F.avg("avg_tmpr_c").alias("avgTempC"),
        F.count_distinct("day").cast("int").alias("days"),
        F.count(F.lit(1)).alias("readings"),
    )
    return months.select(
        "year", "month", geohash_from_code("_code", precision).alias("geohash"),
        "avgTempF", "avgTempC", "days", "readings",
    )


def approx_distinct_cells(weather: DataFrame, precision: int = 4, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null cells per day (HyperLogLog++, relative error ``rsd``)."""
    tagged = weather.select(*DATE_COLUMNS, geohash_code("lat", "lng", precision).alias("_code"))
    return tagged.groupBy(*DATE_COLUMNS).agg(
        F.approx_count_distinct("_code", rsd).cast("long").alias("cells")
    )


def approx_cell_quantiles(
    weather: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9),
    accuracy: int = 10000,
    precision: int = 4,
) -> DataFrame:
    """Approximate quantiles of valid °C readings per cell over the whole period.

    Uses mergeable quantile sketches, so a dense cell is summarised per task
    before the shuffle. The rank error is at most ``readings / accuracy``.
    """
    tagged = weather.select(geohash_code("lat", "lng", precision).alias("_code"), "avg_tmpr_c").where(
        F.col("_code").isNotNull() & _valid("avg_tmpr_c")
    )
    agg = tagged.groupBy("_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("avg_tmpr_c", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}_c" for q in quantiles]
    return agg.select(
        geohash_from_code("_code", precision).alias("geohash"),
        "readings",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by the seed and its values.

    Equal rows share one decision and reruns keep the same rows; no
    partition layout or row order is involved.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).bitwiseAND(F.lit((1 << 53) - 1))
    return df.where(bits.cast("double") < F.lit(fraction * float(1 << 53)))


def station_daily_readings(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Per station (lat, lng, both present) and day: reading counts, means and ingestion span.

    ``distinct_readings`` counts exact repeats once. Equal readings are counted first,
    so only different ones are shuffled, without any sums, and a station that delivers
    many rows a day stays cheap to summarise.
    """
    keys = ["lat", "lng", *DATE_COLUMNS]
    located = weather.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    different = located.groupBy(*located.columns).agg(F.count(F.lit(1)).alias("_times"))

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c) * F.col("_times")), F.sum(F.when(F.col(c).isNotNull(), F.col("_times"))))

    per_day = different.groupBy(*keys).agg(
        F.sum("_times").alias("readings"),
        F.count(F.lit(1)).alias("distinct_readings"),
        mean("avg_tmpr_f").alias("avgTempF"),
        mean("avg_tmpr_c").alias("avgTempC"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_day.select(
        "lat", "lng", geohash_from_code(geohash_code("lat", "lng", precision), precision).alias("geohash"),
        *DATE_COLUMNS, "readings", "distinct_readings", "avgTempF", "avgTempC",
        "first_ingested", "last_ingested",
    )


def cell_weather_coverage(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Per month and cell (non-null): days with readings, days in the month and their ratio.

    Shows where daily averages are sparse before hotels are joined to them.
    """
    tagged = weather.select(
        "year", "month", "day", geohash_code("lat", "lng", precision).alias("_code")
    ).where(F.col("_code").isNotNull())
    months = tagged.groupBy("year", "month", "_code").agg(
        F.count_distinct("day").cast("int").alias("days_with_readings")
    )
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))).cast("int")
    return months.select(
        "year",
        "month",
        geohash_from_code("_code", precision).alias("geohash"),
        "days_with_readings",
        days_in_month.alias("days_in_month"),
        (F.col("days_with_readings") / days_in_month).alias("coverage"),
    )
