"""Hotel streams: CSV files ingested as they land, and enrichment kept current.

``ingest_hotel_csv`` watches a folder for CSV files of the hotel feed,
repairs and tags each micro-batch like the batch job, and appends it
through Spark's file sink. The source records which files it has taken in
the checkpoint and the sink commits each batch once, so every file is
processed exactly once across restarts.

``stream_enriched_hotels`` keeps the enriched hotel-day table current while
weather readings stream in against a static hotel table: each micro-batch
rebuilds only the days it has readings of, and the null-date partition when a
cell received its first reading. Both depend only on the batch and on earlier
ones, so a batch replayed after a stop leaves the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoweave.operators.cells import join_by_cell_and_day
from geoweave.plans.enrich import hotels_union
from geoweave.schema import DATE_COLUMNS, HOTEL_COLUMNS, HOTEL_SCHEMA, RESULT_COLUMNS
from geoweave.sources.parquet import overwrite_partitions, replace_partitions
from geoweave.storage import materialise
from geoweave.streaming.weather import add_cells, add_part, averages_of_days, seen_cells, start_batches


def read_hotel_csv_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headerless hotel CSV files landing in ``folder``, with the fixed schema."""
    reader = spark.readStream.schema(HOTEL_SCHEMA).option("mode", "PERMISSIVE").option("header", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def ingest_hotel_csv(
    spark: SparkSession,
    hotels: DataFrame,
    gazetteer: DataFrame,
    countries: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append repaired, tagged hotel rows of each landed file to ``output``."""
    tagged = hotels_union(hotels, gazetteer, countries)
    writer = (
        tagged.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("hotel-csv-ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def undated_rows(hotels: DataFrame, cells: DataFrame) -> DataFrame:
    """Enriched rows, without date and temperatures, of the hotels that lie in none of ``cells``."""
    # At most 32^4 cells, so the list is always small enough to broadcast.
    return hotels.join(F.broadcast(cells), "geohash", "left_anti").select(
        *HOTEL_COLUMNS,
        *[F.lit(None).cast("int").alias(c) for c in DATE_COLUMNS],
        F.lit(None).cast("double").alias("avgTempF"),
        F.lit(None).cast("double").alias("avgTempC"),
    )


def stream_enriched_hotels(
    spark: SparkSession,
    union: DataFrame,
    readings: DataFrame,
    output: str,
    daily_state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` equal to the enriched hotel-day rows over the readings seen so far.

    ``union`` is the static table of located and repaired hotels with their
    cells; it is stored once so every batch joins the same rows.
    """
    hotels = materialise(union.select(*HOTEL_COLUMNS, "geohash"))

    parts, seen, made = f"{daily_state}/parts", f"{daily_state}/cells", {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = add_part(batch, parts, batch_id, made)
        cells = spark.createDataFrame([], "geohash string")
        if days:
            daily = materialise(averages_of_days(spark, parts, days).where(F.col("geohash").isNotNull()))
            dated = join_by_cell_and_day(hotels, daily).where(F.col("year").isNotNull())
            overwrite_partitions(dated.select(*RESULT_COLUMNS), output)
            cells = daily.select("geohash").distinct()
        new = add_cells(cells, seen, batch_id)
        if batch_id == 0 or not new.isEmpty():
            replace_partitions(undated_rows(hotels, seen_cells(spark, seen)), output, [(None, None, None)])

    return start_batches(readings, sink, checkpoint, available_now, "hotel-weather-enrich")


def main(argv: list[str] | None = None) -> None:
    """Ingest landing hotel CSV files into the tagged hotel table."""
    import argparse

    parser = argparse.ArgumentParser(description="Ingest hotel CSV files as they land.")
    parser.add_argument("--landing", required=True, help="folder where hotel CSV files land")
    parser.add_argument("--gazetteer", required=True, help="geocoder answers Parquet table")
    parser.add_argument("--countries", required=True, help="country code/name Parquet table")
    parser.add_argument("--output", required=True, help="hotel table (Parquet, appended)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hotel-csv-ingest").getOrCreate()
    query = ingest_hotel_csv(
        spark,
        read_hotel_csv_stream(spark, args.landing),
        spark.read.parquet(args.gazetteer),
        spark.read.parquet(args.countries),
        args.output,
        args.checkpoint,
        available_now=not args.continuous,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
