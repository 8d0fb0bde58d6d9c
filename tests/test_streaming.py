import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoweave.operators.cells import daily_cell_average
from geoweave.plans.enrich import hotel_weather, hotels_union
from geoweave.schema import RESULT_SCHEMA
from geoweave.sources.parquet import read_partitioned
from geoweave.streaming import hotels as hotel_streams
from geoweave.streaming import weather as weather_streams

UTC = dt.timezone.utc


def readings(n_days=6):
    """Made-up readings: two stations, a repeat, a null cell, NaN and late arrivals."""
    rows = []
    for d in range(1, n_days + 1):
        base = dt.datetime(2016, 8, d, 6, tzinfo=UTC)
        for k, (lat, lng) in enumerate([(48.1, 11.5), (48.1, 11.5), (40.7, -74.0), (None, 1.0)]):
            t = float(d * 3 + k)
            rows.append((lat, lng, t * 9 / 5 + 32, t, f"2016-08-{d:02d}", 2016, 8, d, base + dt.timedelta(hours=k)))
        rows.append((40.7, -74.0, float("nan"), 1.0, f"2016-08-{d:02d}", 2016, 8, d, base + dt.timedelta(hours=30)))
        rows.append((40.7, -74.0, 99.0, 37.0, f"2016-08-{d:02d}", 2016, 8, d, base + dt.timedelta(days=4)))
    rows.sort(key=lambda r: r[-1])
    return rows


SCHEMA = pa.schema(
    [("lat", pa.float64()), ("lng", pa.float64()), ("avg_tmpr_f", pa.float64()), ("avg_tmpr_c", pa.float64()),
     ("wthr_date", pa.string()), ("year", pa.int32()), ("month", pa.int32()), ("day", pa.int32()),
     ("ingested_at", pa.timestamp("us", tz="UTC"))]
)


def land(folder, rows, start):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), 5):
        chunk = rows[i : i + 5]
        table = pa.table(list(zip(*chunk)), schema=SCHEMA)
        pq.write_table(table, os.path.join(folder, f"part-{start + i:05d}.parquet"))


@pytest.fixture
def stream_dirs(scratch):
    return {k: os.path.join(scratch, k) for k in ("watch", "out", "ckpt", "late", "state", "result")}


def spark_schema(spark, folder):
    return spark.read.parquet(folder).schema


def batch_rows(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_stream_daily_averages_survive_a_restart(spark, stream_dirs):
    rows = readings()
    half = len(rows) // 2
    d = stream_dirs
    land(d["watch"], rows[:half], 0)
    schema = spark_schema(spark, d["watch"])

    def run():
        s = weather_streams.read_readings_stream(spark, d["watch"], schema, max_files_per_trigger=1)
        weather_streams.stream_daily_cell_averages(spark, s, d["out"], d["ckpt"]).awaitTermination()

    run()
    land(d["watch"], rows[half:], half)
    run()
    run()
    got = weather_streams.read_daily_averages(spark, d["out"])
    want = daily_cell_average(spark.read.parquet(d["watch"]))
    assert batch_rows(got) == batch_rows(want.select(*got.columns))


def test_late_readings_set_aside(spark, stream_dirs):
    rows = readings()
    d = stream_dirs
    land(d["watch"], rows, 0)
    schema = spark_schema(spark, d["watch"])
    lateness = dt.timedelta(hours=48)
    s = weather_streams.read_readings_stream(spark, d["watch"], schema, max_files_per_trigger=3)
    for q in weather_streams.stream_closed_day_averages(
        spark, s, d["result"], d["late"], d["state"], d["ckpt"], lateness
    ):
        q.awaitTermination()
    weather_streams.finish(spark, d["state"], d["result"])
    all_rows = spark.read.parquet(d["watch"])
    close = weather_streams.day_close(lateness)
    want = daily_cell_average(all_rows.where(F.col("ingested_at") <= close))
    got = spark.read.parquet(d["result"]).select(*want.columns)
    assert batch_rows(got) == batch_rows(want)
    late = spark.read.parquet(d["late"])
    assert late.count() == 6 and late.where(F.col("avg_tmpr_f") != 99.0).count() == 0


def test_csv_files_ingested_once(spark, scratch):
    watch, out, ckpt = (os.path.join(scratch, k) for k in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    # Made-up feed files.
    files = [
        ["1,A,US,Herndon,1 Main St,38.9,-77.4", "2,B,US,Herndon,,,"],
        ["3,C,XX,Nowhere,,NA,", ",D,US,Herndon,,,", "1,A,US,Herndon,1 Main St,38.9,-77.4"],
    ]
    gaz = spark.createDataFrame([("Herndon, United States", 1, 38.95, -77.45)], "query string, result_rank int, lat float, lng float")
    countries = spark.createDataFrame([("US", "United States")], "code string, name string")

    def run():
        s = hotel_streams.read_hotel_csv_stream(spark, watch, max_files_per_trigger=1)
        hotel_streams.ingest_hotel_csv(spark, s, gaz, countries, out, ckpt).awaitTermination()

    for i, lines in enumerate(files):
        with open(os.path.join(watch, f"f{i}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        run()
    run()
    got = Counter((r.id, r.geohash) for r in spark.read.parquet(out).collect())
    batch = hotels_union(
        spark.read.schema("id BIGINT, name STRING, country STRING, city STRING, address STRING, latitude FLOAT, longitude FLOAT").csv(watch),
        gaz, countries,
    )
    assert got == Counter((r.id, r.geohash) for r in batch.collect())
    assert sum(got.values()) == 4


def test_enriched_output_follows_the_stream(spark, stream_dirs):
    rows = readings(3)
    d = stream_dirs
    hotels = spark.createDataFrame(
        [(1, "a", "DE", "M", "x", 48.1, 11.5), (2, "b", "US", "N", "y", 40.7, -74.0),
         (3, "c", "US", "N", "y", 10.0, 10.0), (None, "d", "US", "N", "y", None, None)],
        "id long, name string, country string, city string, address string, latitude float, longitude float",
    )
    gaz = spark.createDataFrame([], "query string, result_rank int, lat float, lng float")
    countries = spark.createDataFrame([("US", "United States")], "code string, name string")
    land(d["watch"], rows[:6], 0)
    schema = spark_schema(spark, d["watch"])

    def run():
        s = weather_streams.read_readings_stream(spark, d["watch"], schema, max_files_per_trigger=1)
        hotel_streams.stream_enriched_hotels(
            spark, hotels_union(hotels, gaz, countries), s, d["out"], d["state"], d["ckpt"]
        ).awaitTermination()

    run()
    land(d["watch"], rows[6:], 6)
    run()
    got = read_partitioned(spark, d["out"], RESULT_SCHEMA)
    want = hotel_weather(hotels, spark.read.parquet(d["watch"]), gaz, countries)
    assert batch_rows(got) == batch_rows(want.select(*got.columns))


@pytest.mark.parametrize("write", range(1, 5))
def test_a_stop_after_any_write_loses_nothing(spark, stream_dirs, monkeypatch, write):
    rows = readings(3)
    d = stream_dirs
    land(d["watch"], rows, 0)
    schema = spark_schema(spark, d["watch"])
    real, calls = weather_streams.overwrite_partitions, []

    def stop_after_write(*args, **kwargs):
        real(*args, **kwargs)
        calls.append(args[1])
        if len(calls) == write:
            raise RuntimeError("simulated stop after a write, before the batch is committed")

    def run():
        s = weather_streams.read_readings_stream(spark, d["watch"], schema, max_files_per_trigger=2)
        weather_streams.stream_daily_cell_averages(spark, s, d["out"], d["ckpt"]).awaitTermination()

    monkeypatch.setattr(weather_streams, "overwrite_partitions", stop_after_write)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(weather_streams, "overwrite_partitions", real)
    if write == 4:
        # A stop between removing a day and putting the new one in its place.
        os.rename(os.path.join(d["out"], "year=2016/month=8/day=2"), os.path.join(os.path.dirname(d["out"]), "lost"))
    run()
    got = weather_streams.read_daily_averages(spark, d["out"])
    want = daily_cell_average(spark.read.parquet(d["watch"]))
    assert batch_rows(got) == batch_rows(want.select(*got.columns))


def test_a_first_batch_of_late_readings_only(spark, stream_dirs):
    rows = sorted(readings(2), key=lambda r: r[2] != 99.0)
    d = stream_dirs
    os.makedirs(d["watch"])
    pq.write_table(pa.table(list(zip(*rows[:2])), schema=SCHEMA), os.path.join(d["watch"], "a.parquet"))
    schema = spark_schema(spark, d["watch"])
    for part in (None, rows[2:]):
        if part:
            pq.write_table(pa.table(list(zip(*part)), schema=SCHEMA), os.path.join(d["watch"], "b.parquet"))
        s = weather_streams.read_readings_stream(spark, d["watch"], schema)
        for q in weather_streams.stream_closed_day_averages(spark, s, d["result"], d["late"], d["state"], d["ckpt"]):
            q.awaitTermination()
    weather_streams.finish(spark, d["state"], d["result"])
    want = daily_cell_average(spark.read.parquet(d["watch"]).where(F.col("avg_tmpr_f") != 99.0))
    assert batch_rows(spark.read.parquet(d["result"]).select(*want.columns)) == batch_rows(want)
    assert spark.read.parquet(d["late"]).count() == 2


@pytest.mark.parametrize("write", [1, 2])
def test_enriched_output_after_a_stop(spark, stream_dirs, monkeypatch, write):
    """The only hotel gets its first reading in a batch that is stopped and replayed."""
    d = stream_dirs
    hotels = spark.createDataFrame(
        [(1, "a", "DE", "M", "x", 48.1, 11.5)],
        "id long, name string, country string, city string, address string, latitude float, longitude float",
    ).withColumn("geohash", F.lit("u281"))
    rows = readings(1)
    other, own = [r for r in rows if r[0] != 48.1][:2], [r for r in rows if r[0] == 48.1]
    os.makedirs(d["watch"])
    pq.write_table(pa.table(list(zip(*other)), schema=SCHEMA), os.path.join(d["watch"], "a.parquet"))
    schema = spark_schema(spark, d["watch"])

    def run():
        s = weather_streams.read_readings_stream(spark, d["watch"], schema, max_files_per_trigger=1)
        hotel_streams.stream_enriched_hotels(spark, hotels, s, d["out"], d["state"], d["ckpt"]).awaitTermination()

    run()
    assert [r.year for r in read_partitioned(spark, d["out"], RESULT_SCHEMA).collect()] == [None]
    pq.write_table(pa.table(list(zip(*own)), schema=SCHEMA), os.path.join(d["watch"], "b.parquet"))
    target = ("overwrite_partitions", "replace_partitions")[write - 1]
    real = getattr(hotel_streams, target)

    def stop_after_write(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("simulated stop after a write")

    monkeypatch.setattr(hotel_streams, target, stop_after_write)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(hotel_streams, target, real)
    run()
    assert [r.year for r in read_partitioned(spark, d["out"], RESULT_SCHEMA).collect()] == [2016]
