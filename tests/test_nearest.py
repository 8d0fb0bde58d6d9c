import datetime as dt
import math
import random

from pyspark.sql import functions as F

from geoweave.operators.nearest import day_bits, has_day, nearest_by_days, nearest_stations
from geoweave.plans import table_jobs


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def slow_nearest(point, stations):
    far = {s: km(*point, *s) for s in stations}
    return min(s for s in stations if far[s] <= min(far.values()) + 0.001)


def test_nearest_equals_brute_force(spark):
    draw = random.Random(4)
    anywhere = lambda: (round(draw.uniform(-90, 90), 4), round(draw.uniform(-180, 180), 4))
    town = lambda: (round(48 + draw.random() / 50, 4), round(11 + draw.random() / 50, 4))
    # Made-up stations: all over the globe, dense in one town, at the edges, and within a metre.
    edges = [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -179.999), (0.0, 0.0), (20.0, 20.0), (20.000004, 20.0)]
    days = {dt.date(2016, 8, d): {anywhere() for _ in range(30)} for d in (1, 2)}
    days[dt.date(2016, 8, 1)] |= {town() for _ in range(300)} | set(edges)
    days[dt.date(2016, 8, 3)] = {(-45.0, -170.0)}
    points = {anywhere() for _ in range(60)} | {town() for _ in range(60)} | set(edges) | {(10.0, -180.0), (20.00001, 20.0)}
    stations = spark.createDataFrame([(d, *s) for d, found in days.items() for s in found], "day date, lat double, lng double")
    table = spark.createDataFrame(sorted(points), "latitude double, longitude double")
    rows = nearest_stations(table, stations).collect()
    assert len(rows) == len(points) * len(days)
    for r in rows:
        point = (r.latitude, r.longitude)
        assert (r.lat, r.lng) == slow_nearest(point, days[r.day])
        assert math.isclose(r.distance_km, km(*point, r.lat, r.lng), abs_tol=1e-6)
    assert nearest_stations(table, stations.limit(0)).count() == 0


def test_every_hotel_has_every_day(spark, sf001):
    rows = table_jobs.hotel_nearest_station_weather(spark, sf001)
    hotels = table_jobs.hotels_union(spark, sf001).where("geohash IS NOT NULL").select("id", "latitude", "longitude").distinct()
    days = spark.read.parquet(f"{sf001}/weather_readings.parquet").select("year", "month", "day").distinct().count()
    got = rows.agg(F.count("*"), F.count_distinct("year", "month", "day"), F.count("avgTempF")).first()
    known = hotels.where("id IS NOT NULL").count()
    assert tuple(got)[1:] == (days, got[0])
    assert rows.where("id IS NOT NULL").count() == known * days and got[0] == hotels.count() * days


def test_a_station_takes_one_row_for_all_its_days(spark):
    # Made-up stations; one of them doesn't report on every day.
    days = [dt.date(2016, 8, 1) + dt.timedelta(days=d) for d in range(130)]
    rows = [(n, 48.0, 11.0) for n in range(130) if n != 70] + [(n, 48.1, 11.0) for n in range(130)]
    stations = spark.createDataFrame(rows, "number int, lat double, lng double").groupBy("lat", "lng")
    points = spark.createDataFrame([(48.01, 11.0), (48.02, 11.0)], "latitude double, longitude double")
    found = nearest_by_days(points, stations.agg(*day_bits("number", len(days))))
    assert sorted((r.latitude, r.lat) for r in found.collect()) == [(p, s) for p in (48.01, 48.02) for s in (48.0, 48.1)]
    far = found.where("lat = 48.1").select(F.explode(F.sequence(F.lit(0), F.lit(129))).alias("number"), "*")
    assert {r.number for r in far.where(has_day(["days_0", "days_1", "days_2"], "number")).collect()} == {70}
