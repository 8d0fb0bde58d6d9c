"""The nightly run: bring the enriched output up to date with what has landed since the last one.

New hotels add to the earlier ones, and new readings may belong to any day. Both
arrive as file streams, joined to a single one, so Spark's checkpoint records which
files were taken in and a stopped run is repeated with the same files.

The state folder keeps each batch's hotels, already geocoded, the totals of every day
that the batch had readings of, and the cells it was the first to have readings of, all
under the batch's number. A batch replaces only what it stored itself, so repeating it
changes nothing. New readings lead only to the days they belong to. New hotels lead to
every day on which their cells have readings, because each of those gets new rows.

    python -m geoweave.plans.nightly --hotels /landing/hotels --readings /landing/weather \\
      --gazetteer /tables/geocode_results --countries /tables/country_codes \\
      --output /tables/hotel_weather --state /state/hotel_weather
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoweave.functions.geohash import geohash_from_code
from geoweave.operators.cells import join_by_cell_and_day
from geoweave.plans.enrich import hotels_union
from geoweave.schema import DATE_COLUMNS, HOTEL_COLUMNS, HOTEL_DDL, RESULT_COLUMNS
from geoweave.sources.parquet import overwrite_partitions, replace_partitions
from geoweave.storage import materialise
from geoweave.streaming.hotels import read_hotel_csv_stream, undated_rows
from geoweave.streaming.weather import (
    add_cells,
    add_part,
    averages_of_days,
    read_readings_stream,
    seen_cells,
    start_batches,
    stored_days,
    totals_of_days,
)


def bring_up_to_date(
    spark: SparkSession,
    hotels: DataFrame,
    readings: DataFrame,
    gazetteer: DataFrame,
    countries: DataFrame,
    output: str,
    state: str,
) -> StreamingQuery:
    """Take in what is new in the streams ``hotels`` and ``readings``, then stop.

    Afterwards ``output`` equals the enriched rows of all hotels and readings so
    far, however they were divided into runs. Only new hotels are geocoded, and day
    partitions without changed rows keep their files.
    """
    hotel_state, parts, seen = (f"{state.rstrip('/')}/{x}" for x in ("hotels", "parts", "cells"))
    made: dict[tuple, list[str]] = {}
    cell = geohash_from_code("_code", 4).alias("geohash")

    def days_with(cells: DataFrame, totals: DataFrame) -> set[tuple]:
        """Days that have readings in one of the cells. Days are bounded by the calendar, cells by 32^4."""
        met = totals.select(*DATE_COLUMNS, cell).join(F.broadcast(cells), "geohash", "left_semi")
        return {tuple(r) for r in met.select(*DATE_COLUMNS).distinct().collect()}

    def sink(batch: DataFrame, number: int) -> None:
        placed = hotels_union(batch.where("_is_hotel").select(*HOTEL_COLUMNS), gazetteer, countries)
        placed.write.mode("overwrite").parquet(f"{hotel_state}/batch={number}")
        read_days = add_part(batch.where("NOT _is_hotel"), parts, number, made)

        known = spark.read.schema(f"{HOTEL_DDL}, geohash STRING, batch INT").parquet(hotel_state)
        came = materialise(known.where(F.col("batch") == number).select("geohash").distinct())
        changed, first_read = set(), spark.createDataFrame([], "geohash string")
        if read_days:
            own = totals_of_days(spark, parts, read_days).where("is_new AND _code IS NOT NULL")
            changed |= days_with(known.select("geohash").distinct(), own)
            first_read = own.select(cell).distinct()
        if not came.isEmpty():
            changed |= days_with(came, totals_of_days(spark, parts, stored_days(spark, parts)))
        if changed:
            daily = averages_of_days(spark, parts, sorted(changed, key=str)).where(F.col("geohash").isNotNull())
            dated = join_by_cell_and_day(known.drop("batch"), daily).where(F.col("year").isNotNull())
            overwrite_partitions(dated.select(*RESULT_COLUMNS), output)

        first_read = add_cells(first_read, seen, number)
        read_cells = seen_cells(spark, seen).select("geohash")
        went = known.where(F.col("batch") < number).join(F.broadcast(first_read), "geohash", "left_semi")
        if not came.join(F.broadcast(read_cells), "geohash", "left_anti").isEmpty() or not went.isEmpty():
            replace_partitions(undated_rows(known, read_cells), output, [(None, None, None)])

    both = hotels.select(*HOTEL_COLUMNS, F.lit(True).alias("_is_hotel")).unionByName(
        readings.select("lat", "lng", "avg_tmpr_f", "avg_tmpr_c", *DATE_COLUMNS, F.lit(False).alias("_is_hotel")),
        allowMissingColumns=True,
    )
    return start_batches(both, sink, f"{state.rstrip('/')}/progress", True, "hotel-weather-nightly")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--hotels", required=True, help="folder where headerless hotel CSV files land")
    parser.add_argument("--readings", required=True, help="folder where Parquet files of readings land")
    parser.add_argument("--gazetteer", required=True, help="geocoder answers Parquet table")
    parser.add_argument("--countries", required=True, help="country code/name Parquet table")
    parser.add_argument("--output", required=True, help="enriched table, partitioned by day")
    parser.add_argument("--state", required=True, help="folder that this job keeps its state in")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hotel-weather-nightly").getOrCreate()
    bring_up_to_date(
        spark,
        read_hotel_csv_stream(spark, args.hotels),
        read_readings_stream(spark, args.readings, spark.read.parquet(args.readings).schema),
        spark.read.parquet(args.gazetteer),
        spark.read.parquet(args.countries),
        args.output,
        args.state,
    ).awaitTermination()


if __name__ == "__main__":
    main()
