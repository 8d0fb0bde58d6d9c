"""Take the readings of faulty weather stations back out of the enriched output.

The faulty stations are listed in a table first, and judged only once: without them,
their neighbours would be measured against other stations and might seem faulty too.
Which days to rewrite follows from the output itself: those whose averages in the cells
of faulty stations aren't those of the remaining readings. So a stopped run just starts
again, and one with nothing left to do writes nothing.

    python -m geoweave.plans.recall --hotels /tables/hotels --readings /tables/weather \\
      --gazetteer /tables/geocode_results --countries /tables/country_codes \\
      --output /tables/hotel_weather --faulty /tables/faulty_stations
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.operators.cells import daily_cell_average, tag_readings
from geoweave.operators.hotels import with_cell
from geoweave.plans.enrich import hotels_union
from geoweave.plans.etl import read_results, rerun_days
from geoweave.plans.reports import station_bias
from geoweave.schema import DATE_COLUMNS, HOTEL_COLUMNS
from geoweave.sources.parquet import is_committed, replace_partitions
from geoweave.storage import materialise
from geoweave.streaming.hotels import undated_rows

#: Averages of the same readings in another order differ by less than this.
ROUNDING = 1e-6


def faulty_stations(weather: DataFrame, least_days: int = 10, most_difference: float = 2.0) -> DataFrame:
    """Stations that read more than ``most_difference`` °C above or below their neighbours on average.

    They must have been compared on at least ``least_days`` days.
    """
    return station_bias(weather).where(
        (F.col("days") >= least_days) & (F.abs("mean_diff_c") > most_difference)
    )


def _differs(one: str, other: str) -> Column:
    a, b = F.col(one), F.col(other)
    return ~a.eqNullSafe(b) & ~F.coalesce(F.abs(a - b) < ROUNDING, F.lit(False))


def recall_stations(
    spark: SparkSession,
    hotels: DataFrame,
    weather: DataFrame,
    gazetteer: DataFrame,
    countries: DataFrame,
    output: str,
    faulty: str,
    **limits,
) -> list[tuple]:
    """Make ``output`` what it would be without the readings of faulty stations.

    ``output`` holds the enriched rows of ``hotels`` and ``weather``. The table ``faulty``
    lists the stations; where it exists, it is taken as it is. ``limits`` are those of
    ``faulty_stations``. Returns the days that were rewritten; other days keep their files.
    """
    if not is_committed(spark, faulty):
        faulty_stations(weather, **limits).write.mode("overwrite").parquet(faulty)
    stations = spark.read.parquet(faulty)
    remaining = weather.join(stations, ["lat", "lng"], "left_anti")
    # At most 32^4 cells.
    cells = F.broadcast(materialise(stations.select("geohash").distinct()))

    written = with_cell(read_results(spark, output, committed_only=False)).join(cells, "geohash", "left_semi")
    keys = ["geohash", *DATE_COLUMNS]
    shown = materialise(written.groupBy(*keys).agg(F.min("avgTempF").alias("_f"), F.min("avgTempC").alias("_c")))
    right = daily_cell_average(tag_readings(remaining).join(cells, "geohash", "left_semi"))
    right = right.withColumn("_remains", F.lit(True))
    distorted = shown.where(F.col("year").isNotNull()).join(right, keys, "left").where(
        F.col("_remains").isNull() | _differs("_f", "avgTempF") | _differs("_c", "avgTempC")
    )
    # Bounded by the calendar.
    days = sorted(tuple(r) for r in distorted.select(*DATE_COLUMNS).distinct().collect())
    # Hotels whose cell has no reading left get a row without a date, unless they have it already.
    # That comes first: once their days are gone, the output no longer shows that they need one.
    left = materialise(remaining.select(geohash("lat", "lng", 4).alias("geohash")).distinct())
    undated = shown.where(F.col("year").isNull()).select("geohash")
    emptied = shown.select("geohash").distinct().join(left, "geohash", "left_anti").join(undated, "geohash", "left_anti")
    if not emptied.isEmpty():
        union = hotels_union(hotels.select(*HOTEL_COLUMNS), gazetteer, countries)
        replace_partitions(undated_rows(union, left), output, [(None, None, None)])
    if days:
        rerun_days(spark, hotels, remaining, gazetteer, countries, output, days)
    return days


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--hotels", required=True, help="hotels Parquet table")
    parser.add_argument("--readings", required=True, help="readings Parquet table")
    parser.add_argument("--gazetteer", required=True, help="geocoder answers Parquet table")
    parser.add_argument("--countries", required=True, help="country code/name Parquet table")
    parser.add_argument("--output", required=True, help="enriched table, partitioned by day")
    parser.add_argument("--faulty", required=True, help="table that lists the faulty stations; a new one is written")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("station-recall").getOrCreate()
    tables = [spark.read.parquet(p) for p in (args.hotels, args.readings, args.gazetteer, args.countries)]
    recall_stations(spark, *tables, args.output, args.faulty)


if __name__ == "__main__":
    main()
