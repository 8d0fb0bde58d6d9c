import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoweave.operators.stations import adjusted_daily_average, fit_errors, station_days, station_shifts, with_difference
from geoweave.operators.summaries import add_readings, summarise_period
from geoweave.plans import table_jobs
from geoweave.plans.reports import position_conflicts

READINGS = "lat double, lng double, avg_tmpr_c double, year int, month int, day int, value string"
FIRST = dt.date(2016, 8, 1)


def readings(spark, rows):
    """Made-up readings: (lat, lng, days after the first, °C)."""
    days = [(lat, lng, c, FIRST + dt.timedelta(day)) for lat, lng, day, c in rows]
    return spark.createDataFrame([(a, b, c, d.year, d.month, d.day, "own") for a, b, c, d in days], READINGS)


def slow_shift(days, least_part=5):
    """The best cut of (day, difference) pairs, trying all."""
    days = sorted(days)
    values = np.array([v for _, v in days])
    square = lambda v: ((v - v.mean()) ** 2).sum()
    gains = {k: square(values) - square(values[:k]) - square(values[k:]) for k in range(least_part, len(values) - least_part + 1)}
    cut = min(k for k, g in gains.items() if g >= max(gains.values()) - 1e-9)
    return len(days), days[cut][0], pytest.approx(values[:cut].mean(), abs=1e-6), pytest.approx(values[cut:].mean(), abs=1e-6)


def test_shifts_equal_trying_all_cuts(spark, data_root):
    weather = spark.read.parquet(f"{data_root}/sf0.01/weather_readings.parquet")
    by_station = {}
    for r in with_difference(station_days(weather)).where("difference IS NOT NULL").collect():
        by_station.setdefault((r.lat, r.lng), []).append((dt.date(r.year, r.month, r.day), r.difference))
    want = {s: slow_shift(days) for s, days in by_station.items() if len(days) >= 20}
    found = {(r.lat, r.lng): tuple(r)[3:] for r in station_shifts(weather).collect()}
    assert len(want) > 10 and found == want
    assert station_shifts(weather.limit(0)).count() == 0


def test_a_moved_station_is_found(spark):
    rows = [(50.0, 8.0 + s / 100, d, 10.0 + d % 7 + (3.0 if s == 2 and d >= 12 else 0)) for s in range(3) for d in range(25)]
    shifts = {r.lng: r for r in station_shifts(readings(spark, rows + rows)).collect()}
    moved = shifts[8.02]
    assert (moved.days, moved.shift_day) == (25, FIRST + dt.timedelta(12))
    assert (moved.before_c, moved.after_c) == (pytest.approx(0), pytest.approx(3))


def test_errors_equal_least_squares():
    draw = np.random.default_rng(1)
    for _ in range(20):
        # Two groups of stations that share no day, and days that only few report.
        chosen = [(s, d) for s in range(12) for d in range(30) if draw.random() < 0.2 and (s < 6) == (d < 15)]
        station, day = (pd.factorize(np.array(c))[0] for c in zip(*chosen, strict=True))
        value = draw.normal(10, 5, len(station))
        errors = fit_errors(station, day, value)
        rows = np.zeros((len(station), station.max() + day.max() + 2))
        rows[np.arange(len(station)), station] = rows[np.arange(len(station)), station.max() + 1 + day] = 1
        best = np.linalg.lstsq(rows, value, rcond=None)[0]
        temperature = np.bincount(day, value - errors[station]) / np.bincount(day)
        assert np.allclose(errors[station] + temperature[day], rows @ best, atol=1e-7)
        linked = station[:, None] == station
        for _ in range(6):
            linked = linked | (linked.astype(int) @ (day[:, None] == day).astype(int) @ linked.astype(int) > 0)
        for group in linked:
            assert abs(errors[np.unique(station[group])].sum()) < 1e-7


def test_adjusted_temperature_does_not_depend_on_who_reported(spark):
    error = {0: -1.0, 1: 0.25, 2: 0.75}
    rows = [(50.0, 8.0 + s / 100, d, 10.0 + d + error[s]) for s in range(3) for d in range(9) if (s + d) % 3 or d == 4]
    rows += [(50.0, 8.0, 2, None), (50.0, 8.0, 2, float("nan")), (None, 8.0, 1, 5.0), (10.0, 8.0, 1, 7.0)]
    days, errors = adjusted_daily_average(readings(spark, rows + rows[:5]))
    found = {(r.geohash, r.day): (r.stations, r.adjusted_c) for r in days.collect()}
    alone = [v for (cell, _), v in found.items() if not cell.startswith("u")]
    assert alone == [(1, pytest.approx(7.0))] and len(found) == 10
    for (cell, day), (stations, value) in found.items():
        if cell.startswith("u"):
            assert value == pytest.approx(10 + day - 1, abs=1e-6) and stations == (3 if day == 5 else 2)
    assert {r.lng: r.error_c for r in errors.where("lat = 50").collect()} == {8.0 + s / 100: pytest.approx(e, abs=1e-6) for s, e in error.items()}


def check_period(rows, found, first, last):
    """Compare with all readings of the period: (region, day, °C, station)."""
    regions = {}
    for region, day, value, station in rows:
        if first <= day <= last:
            regions.setdefault(region, []).append((value, station))
    assert {r.region for r in found} == set(regions)
    for r in found:
        values = sorted(v for v, _ in regions[r.region])
        assert (r.readings, r.min_c, r.max_c) == (len(values), values[0], values[-1])
        for q, got in ((0.5, r.p50_c), (0.9, r.p90_c)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            off = max(1, 0.01 * len(values))
            assert ranks and ranks[0] - off <= math.ceil(q * len(values)) <= ranks[-1] + off
        stations = len({s for _, s in regions[r.region]})
        assert abs(r.stations - stations) <= math.ceil(0.05 * stations)


def test_periods_from_stored_summaries(spark, scratch, data_root):
    weather = spark.read.parquet(f"{data_root}/sf0.01/weather_readings.parquet")
    path = f"{scratch}/summaries"
    early = F.col("ingested_at") < F.lit("2016-09-10").cast("timestamp")
    for delivery, rows in (("1", weather.where(early)), ("2", weather.where(~early)), ("2", weather.where(~early))):
        add_readings(rows, path, delivery)
    counted = [
        (r.geohash[:3], dt.date(r.year, r.month, r.day), r.avg_tmpr_c, (r.lat, r.lng))
        for r in table_jobs.geohash_tag_weather(spark, f"{data_root}/sf0.01").collect()
        if r.geohash and r.avg_tmpr_c is not None and not math.isnan(r.avg_tmpr_c)
    ]
    for first, last in ((dt.date(2016, 8, 20), dt.date(2016, 10, 5)), (dt.date(2016, 9, 9), dt.date(2016, 9, 9)), (dt.date(2020, 1, 1),) * 2):
        check_period(counted, summarise_period(spark, path, first, last).collect(), first, last)


def test_position_conflicts(spark):
    hotel = lambda i, lat, lng, city="Ulm": (i, "name", "DE", city, None, lat, lng)
    # Made-up hotels around the made-up position of a city.
    rows = [hotel(1, 48.0, 10.0), hotel(2, 49.0, 10.0), hotel(2, 49.0, 10.0), hotel(None, 91.0, 10.0), hotel(4, float("nan"), 1.0), hotel(5, 1.0, 1.0, "Nowhere"), hotel(6, None, 10.0)]
    hotels = spark.createDataFrame(rows, "id long, name string, country string, city string, address string, latitude float, longitude float")
    countries = spark.createDataFrame([("DE", "Germany")], "code string, name string")
    key = table_jobs.geo.with_lookup_key(hotels.limit(1), countries).first()["query"]
    answers = spark.createDataFrame([(key, 2, 49.0, 10.0), (key, 1, 48.0, 10.0)], "query string, result_rank int, lat float, lng float")
    found = sorted(position_conflicts(hotels, answers, countries).collect(), key=lambda r: (r.id or 0, r.reason))
    assert [(r.id, r.reason, r.address_lat, r.distance_km and round(r.distance_km, 1)) for r in found] == [
        (None, "unusable", 48.0, None), (2, "far", 48.0, 111.2), (2, "far", 48.0, 111.2), (4, "unusable", 48.0, None),
    ]
