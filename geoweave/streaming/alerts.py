"""Alerts on weather stations that fall silent or repeat one value, from a stream of readings.

The state holds the lowest and highest temperature of every day that a station reported.
That is a row a day, however many readings a station delivers. Late readings change the
state like any others, so they also correct alerts raised earlier.

The stream appends to a log. Whenever a station's days change, all its alerts are
written again under the number of the batch; ``station_alerts`` reads the newest ones.
Each batch also logs the silences that have lasted long enough by then, without waiting
for the station's next reading. It starts from the days that the batch before it left and
replaces only what it stored itself, so a batch repeated after a stop changes nothing.

    python -m geoweave.streaming.alerts --readings /landing/weather --log /tables/station_alerts \\
      --checkpoint /state/station_alerts
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoweave.functions.geohash import geohash_code
from geoweave.schema import DATE_COLUMNS
from geoweave.sources.parquet import partition_values
from geoweave.storage import delete_folder
from geoweave.streaming.weather import read_readings_stream, start_batches

#: Calendar days without a report that make a silence.
SILENT_DAYS = 7
#: Reporting days with one and the same value that make a stuck station.
STUCK_DAYS = 3
DAY_MICROS = 86_400_000_000

# Days are counted from 1970-01-01 until they are logged. ``clock`` is the day up to which silences were looked for.
ALERT = "alert string, first_day int, last_day int, days bigint, value_c double"
STATE = f"lat double, lng double, day int, low double, high double, clock bigint, last_report int, alerts array<struct<{ALERT.replace(' ', ':').replace(',:', ',')}>>"


def _merged(known: DataFrame, new: DataFrame) -> DataFrame:
    """(lat, lng, day, low, high, changed): every day of each station, and whether ``new`` changed it."""
    before = known.select("lat", "lng", "day", "low", "high", F.col("low").alias("_low"), F.col("high").alias("_high"))
    # All days of a station go to one task, where they are merged and compared.
    days = before.unionByName(new, allowMissingColumns=True).repartition("lat", "lng").groupBy("lat", "lng", "day")
    days = days.agg(*[F.min(c).alias(c) for c in ("low", "_low")], *[F.max(c).alias(c) for c in ("high", "_high")])
    same = F.col("low").eqNullSafe(F.col("_low")) & F.col("high").eqNullSafe(F.col("_high"))
    return days.withColumn("changed", ~same).drop("_low", "_high")


def _with_alerts(days: DataFrame, clock: int, before: int | None) -> DataFrame:
    """``days`` with the alerts to log, each at the last day that it follows from.

    Those are the alerts of stations that changed or whose silence became long enough after
    the day ``before``. An empty one shows that the station has no other.
    """
    station = Window.partitionBy("lat", "lng")
    turn = station.orderBy("day")
    day, steady = F.col("day"), F.col("_steady")
    days = days.withColumn("_steady", F.when(F.col("low") == F.col("high"), F.col("low"))).withColumns({
        "changed": F.max("changed").over(station),
        "last_report": F.max("day").over(station),
        "_before": F.lag("day").over(turn),
        "_turn": F.row_number().over(turn),
        "_begins": ~steady.eqNullSafe(F.lag("_steady").over(turn)),
        "_ends": ~steady.eqNullSafe(F.lead("_steady").over(turn)),
    })
    days = days.withColumn("_first", F.last(F.when(F.col("_begins"), F.struct("day", "_turn")), ignorenulls=True).over(turn))

    def alert(name: str | None, first=None, last=None, length=None, value=None) -> Column:
        fields = zip((name, first, last, length, value), ALERT.split(", "), strict=True)
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast(f.split()[1]).alias(f.split()[0]) for v, f in fields])

    gap, length = day - F.col("_before") - 1, F.col("_turn") - F.col("_first._turn") + 1
    newest, due = day == F.col("last_report"), F.col("last_report") + SILENT_DAYS + 1
    found = F.array(
        F.when(gap >= SILENT_DAYS, alert("silent", F.col("_before") + 1, day - 1, gap)),
        F.when(
            steady.isNotNull() & F.col("_ends") & (length >= STUCK_DAYS),
            alert("stuck", F.col("_first.day"), day, length, steady),
        ),
        F.when(newest & (due <= clock), alert("silent", day + 1)),
        F.when(newest, alert(None)),
    )
    fell_silent = (due <= clock) & (F.lit(True) if before is None else due > before)
    return days.withColumns({
        "clock": F.lit(clock).cast("bigint"), "alerts": F.when(F.col("changed") | fell_silent, F.array_compact(found))
    })


def watch_stations(
    readings: DataFrame, log: str, checkpoint: str, disorder: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Append the alerts of all stations in the stream ``readings`` to the table ``log``.

    Readings without a cell, day or valid ``avg_tmpr_c`` don't count. The clock for
    silences is the latest ``ingested_at``, less ``disorder``. Readings may arrive in any
    order and be of any day. A restart goes on where the last run stopped, and logs
    nothing twice.
    """
    state, made = f"{checkpoint.rstrip('/')}/days", []
    columns = [field.split()[0] for field in STATE.split(", ")]
    value = F.col("avg_tmpr_c")
    counting = readings.where(geohash_code("lat", "lng", 4).isNotNull() & value.isNotNull() & ~F.isnan(value))
    values = counting.select(
        "lat", "lng", F.unix_date(F.make_date(*DATE_COLUMNS)).alias("day"), value.alias("value"),
        F.expr(f"unix_micros(ingested_at - INTERVAL '{disorder}') div {DAY_MICROS}").alias("clock"),
    )

    def sink(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        clock = batch.agg(F.max("clock")).first()[0]
        if clock is None:
            return
        earlier = [int(n) for n in partition_values(spark, state) if int(n) < number]
        known, before = spark.createDataFrame([], STATE), None
        if earlier:
            known = spark.read.schema(STATE).parquet(f"{state}/batch={max(earlier)}")
            before = known.agg(F.max("clock")).first()[0]
            clock = max(clock, before)
        new = batch.groupBy("lat", "lng", "day").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        path = f"{state}/batch={number}"
        _with_alerts(_merged(known, new), clock, before).select(*columns).write.mode("overwrite").parquet(path)
        logged = spark.read.schema(STATE).parquet(path).select("lat", "lng", "last_report", F.inline("alerts"))
        dates = {c: F.date_from_unix_date(c) for c in ("last_report", "first_day", "last_day")}
        logged.withColumns(dates).write.mode("overwrite").parquet(f"{log.rstrip('/')}/revision={number}")
        made.append(path)
        # A replay of this batch starts from the days before its own.
        while len(made) > 2:
            delete_folder(spark, made.pop(0))

    progress = f"{checkpoint.rstrip('/')}/progress"
    return start_batches(values.where(F.col("day").isNotNull()), sink, progress, available_now, "station-alerts")


def station_alerts(log: DataFrame, today: dt.date | Column) -> DataFrame:
    """The alerts that stand on the day ``today``: lat, lng, alert, first_day, last_day, days, value_c.

    A silence that goes on lasts through ``today``.
    """
    newest = F.max("revision").over(Window.partitionBy("lat", "lng"))
    rows = log.withColumn("_newest", newest).where(F.col("revision") == F.col("_newest"))
    columns = ["lat", "lng", "alert", "first_day", "last_day", "days", "value_c"]
    ended = rows.where(F.col("last_day").isNotNull()).select(columns)
    today = today if isinstance(today, Column) else F.lit(today)
    silent = F.date_diff(today, "last_report").cast("bigint")
    going_on = rows.select("lat", "lng", "last_report").distinct().where(silent >= SILENT_DAYS).select(
        "lat",
        "lng",
        F.lit("silent").alias("alert"),
        F.date_add("last_report", 1).alias("first_day"),
        today.alias("last_day"),
        silent.alias("days"),
        F.lit(None).cast("double").alias("value_c"),
    )
    return ended.unionByName(going_on)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--readings", required=True, help="folder where Parquet files of readings land")
    parser.add_argument("--log", required=True, help="table that alerts are appended to")
    parser.add_argument("--checkpoint", required=True, help="folder for the stream's progress and state")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("station-alerts").getOrCreate()
    readings = read_readings_stream(spark, args.readings, spark.read.parquet(args.readings).schema)
    watch_stations(readings, args.log, args.checkpoint, available_now=not args.continuous).awaitTermination()


if __name__ == "__main__":
    main()
