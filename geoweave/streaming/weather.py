"""Daily cell averages maintained from a stream of weather readings.

Readings are read as a file stream. For each day it touches, a micro-batch adds its
own sums and counts per cell to the totals that the last batch left there, and stores
the new totals in a folder of the day and its own number. So a day is always read from
one folder, however many batches have touched it. After a stop the last batch is
replayed: it starts from the same earlier totals and replaces its own, so a restart
neither loses nor double-counts a reading, wherever the stop came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoweave.functions.geohash import geohash_code, geohash_from_code
from geoweave.schema import DATE_COLUMNS
from geoweave.sources.parquet import overwrite_partitions, partition_path, partition_values, path_exists
from geoweave.storage import delete_folder, materialise, temporary_tables

CELL_KEYS = [*DATE_COLUMNS, "geohash"]
TOTALS = ["sum_f", "n_f", "sum_c", "n_c"]
#: Totals per cell up to a batch; ``is_new`` where that batch itself had readings.
PARTS_SCHEMA = (
    "_code BIGINT, sum_f DOUBLE, n_f BIGINT, sum_c DOUBLE, n_c BIGINT, is_new BOOLEAN, "
    "year INT, month INT, day INT, batch INT"
)


def read_readings_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weather readings landing as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def add_part(
    readings: DataFrame, parts: str, batch_id: int, made: dict[tuple, list[str]], precision: int = 4
) -> list[tuple]:
    """Add a batch's sums and counts to the totals of its days, and return those days.

    Storing the same batch again replaces what it stored before. The days of a
    batch are bounded by the calendar, so they are gathered on the Spark driver.
    ``made`` notes the folders that this run wrote for each day. Those that no replay can
    need any more are removed; folders of earlier runs stay.
    """
    spark = readings.sparkSession
    tagged = readings.withColumn("_code", geohash_code("lat", "lng", precision))
    own = materialise(
        tagged.groupBy(*DATE_COLUMNS, "_code").agg(
            F.sum("avg_tmpr_f").alias("sum_f"),
            F.count("avg_tmpr_f").alias("n_f"),
            F.sum("avg_tmpr_c").alias("sum_c"),
            F.count("avg_tmpr_c").alias("n_c"),
        )
    ).withColumn("is_new", F.lit(True))
    days = [tuple(r) for r in own.select(*DATE_COLUMNS).distinct().collect()]
    before = totals_of_days(spark, parts, days, before=batch_id).withColumn("is_new", F.lit(False))
    totals = own.unionByName(before.select(*own.columns)).groupBy(*DATE_COLUMNS, "_code")
    totals = totals.agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("is_new").alias("is_new"))
    overwrite_partitions(totals.withColumn("batch", F.lit(batch_id)), parts, [*DATE_COLUMNS, "batch"], balance=True)
    for day in days:
        written = made.setdefault(day, [])
        written.append(partition_path(parts, [*DATE_COLUMNS, "batch"], [*day, batch_id]))
        # A replay of this batch starts from the folder before its own.
        while len(written) > 2:
            delete_folder(spark, written.pop(0))
    return days


def totals_of_days(spark: SparkSession, parts: str, days: list[tuple], before: int | None = None) -> DataFrame:
    """The newest totals of some days, or the newest that a batch earlier than ``before`` left."""
    folders = []
    for day in days:
        stored = partition_values(spark, partition_path(parts, DATE_COLUMNS, day))
        batches = [int(b) for b in stored if before is None or int(b) < before]
        if batches:
            folders.append(partition_path(parts, [*DATE_COLUMNS, "batch"], [*day, max(batches)]))
    if not folders:
        return spark.createDataFrame([], PARTS_SCHEMA)
    return spark.read.schema(PARTS_SCHEMA).option("basePath", parts).parquet(*folders)


def stored_days(spark: SparkSession, parts: str) -> list[tuple]:
    """All days that have totals, by the names of their folders."""
    days = [()]
    for _ in DATE_COLUMNS:
        days = [(*d, v) for d in days for v in partition_values(spark, partition_path(parts, DATE_COLUMNS[: len(d)], d))]
    return [tuple(None if v is None else int(v) for v in d) for d in days]


def averages_of_days(spark: SparkSession, parts: str, days: list[tuple], precision: int = 4) -> DataFrame:
    """The daily cell averages of some days, from their newest totals; only their folders are read."""
    return totals_of_days(spark, parts, days).select(
        *DATE_COLUMNS,
        geohash_from_code("_code", precision).alias("geohash"),
        F.try_divide("sum_f", "n_f").alias("avgTempF"),
        F.try_divide("sum_c", "n_c").alias("avgTempC"),
    )


def add_cells(cells: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Note the cells that had no reading before this batch, and return them.

    ``cells`` has distinct cells ``geohash``. Over all batches they are at most 32^4.
    """
    spark = cells.sparkSession
    if path_exists(spark, seen):
        cells = cells.join(seen_cells(spark, seen).where(F.col("batch") < batch_id), "geohash", "left_anti")
    new = materialise(cells.select("geohash"))
    new.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
    return new


def seen_cells(spark: SparkSession, seen: str) -> DataFrame:
    """(geohash, batch): every cell with a reading so far, and the batch that brought the first."""
    return spark.read.schema("geohash string, batch bigint").parquet(seen)


def start_batches(df: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Run ``sink(batch, batch_id)`` on each micro-batch; its scratch tables go when it ends."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            sink(batch, batch_id)

    writer = df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_daily_cell_averages(
    spark: SparkSession,
    readings: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` equal to the daily cell averages of the readings seen so far.

    A reading arriving any time later still updates its day.
    ``stream_closed_day_averages`` is the variant that closes days.
    """
    parts, made = f"{checkpoint.rstrip('/')}/parts", {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        if days := add_part(batch, parts, batch_id, made):
            overwrite_partitions(averages_of_days(spark, parts, days), output, balance=True)

    return start_batches(readings, sink, f"{checkpoint.rstrip('/')}/progress", available_now, "daily-cell-averages")


def read_daily_averages(spark: SparkSession, output: str) -> DataFrame:
    """The maintained table, in the columns of the batch daily averages."""
    return spark.read.parquet(output).select(*CELL_KEYS, "avgTempF", "avgTempC")


def day_close(lateness: dt.timedelta) -> F.Column:
    """When a day stops accepting readings: the midnight (UTC) after it, plus ``lateness``."""
    start = F.make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    seconds = int((lateness + dt.timedelta(days=1)).total_seconds())
    return start + F.make_dt_interval(secs=F.lit(seconds))


def stream_closed_day_averages(
    spark: SparkSession,
    readings: DataFrame,
    result: str,
    late_table: str,
    state: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=48),
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily cell averages that close each day ``lateness`` after its end.

    A reading counts when its ``ingested_at`` is at most ``lateness`` after
    the end of its day; later readings go once, through the exactly-once
    file sink, to ``late_table``. Counted readings go to the parts kept in
    ``state``. Once any reading ingested after a day's close was seen, that day
    is final and its averages are published to ``result``. Each batch notes
    the latest ``ingested_at`` and the days still open, so it looks at no other
    day. ``finish`` publishes the open days when the input has ended.
    """
    close, made = day_close(lateness), {}
    late = readings.where(F.col("ingested_at") > close)

    late_query = (
        late.writeStream.format("parquet")
        .option("path", late_table)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late")
        .queryName("late-readings")
    )
    late_query = (late_query.trigger(availableNow=True) if available_now else late_query).start()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = materialise(batch)
        clock, open_days = _progress(spark, state, batch_id - 1)
        clock = max(clock, batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0] or 0)
        open_days |= set(add_part(batch.where(F.col("ingested_at") <= close), f"{state}/parts", batch_id, made))
        closed = {day for day in open_days if clock > _close_micros(day, lateness)}
        _publish(spark, state, result, closed)
        noted = spark.createDataFrame([(clock, sorted(open_days - closed))], PROGRESS)
        noted.coalesce(1).write.mode("overwrite").parquet(f"{state}/progress/batch={batch_id}")

    counted_query = start_batches(
        readings, sink, f"{checkpoint.rstrip('/')}/counted", available_now, "closed-day-averages"
    )
    return late_query, counted_query


#: Latest ingestion time seen, in microseconds, and the days that are not published yet.
PROGRESS = "clock bigint, open_days array<struct<year:int,month:int,day:int>>"


def _close_micros(day: tuple, lateness: dt.timedelta) -> int:
    close = dt.datetime(*day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1) + lateness
    return (close - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _progress(spark: SparkSession, state: str, batch_id: int) -> tuple[int, set[tuple]]:
    """What batch ``batch_id`` noted; nothing before the first."""
    path = f"{state}/progress/batch={batch_id}"
    if not path_exists(spark, path):
        return 0, set()
    clock, open_days = spark.read.schema(PROGRESS).parquet(path).first()
    return clock, {tuple(day) for day in open_days}


def _publish(spark: SparkSession, state: str, result: str, days: set[tuple]) -> None:
    if days:
        overwrite_partitions(averages_of_days(spark, f"{state}/parts", sorted(days)), result, balance=True)


def finish(spark: SparkSession, state: str, result: str) -> None:
    """The input has ended: publish the days that are still open."""
    if path_exists(spark, f"{state}/progress"):
        last = spark.read.parquet(f"{state}/progress").agg(F.max("batch")).first()[0]
        _publish(spark, state, result, _progress(spark, state, last)[1])


def main(argv: list[str] | None = None) -> None:
    """Run the weather stream until the landed files are processed (or forever)."""
    import argparse

    parser = argparse.ArgumentParser(description="Daily cell averages from landing weather files.")
    parser.add_argument("--readings", required=True, help="folder where reading Parquet files land")
    parser.add_argument("--output", required=True, help="day-partitioned output table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (progress and state)")
    parser.add_argument("--lateness-hours", type=float, help="close days this long after their end")
    parser.add_argument("--late-table", help="where late readings go (with --lateness-hours)")
    parser.add_argument("--state", help="running means table (with --lateness-hours)")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("weather-stream").getOrCreate()
    schema = spark.read.parquet(args.readings).schema
    stream = read_readings_stream(spark, args.readings, schema)
    once = not args.continuous
    if args.lateness_hours is None:
        stream_daily_cell_averages(spark, stream, args.output, args.checkpoint, once).awaitTermination()
        return
    if not (args.late_table and args.state):
        parser.error("--lateness-hours needs --late-table and --state")
    lateness = dt.timedelta(hours=args.lateness_hours)
    for query in stream_closed_day_averages(
        spark, stream, args.output, args.late_table, args.state, args.checkpoint, lateness, once
    ):
        query.awaitTermination()


if __name__ == "__main__":
    main()
