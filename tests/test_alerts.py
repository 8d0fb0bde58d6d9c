import datetime as dt
import math
import os
import random

from test_streaming import UTC, land, spark_schema

from geoweave.streaming.alerts import station_alerts, watch_stations
from geoweave.streaming.weather import read_readings_stream

START = dt.date(2016, 8, 1)


def reading(station, day, value, landed=None):
    """A made-up reading of a station, landed at noon of its day or of the day ``landed``."""
    date = START + dt.timedelta(days=day)
    at = START + dt.timedelta(days=day if landed is None else landed)
    at = dt.datetime(at.year, at.month, at.day, 12, tzinfo=UTC)
    return (*station, None, value, str(date), date.year, date.month, date.day, at)


def plain_alerts(rows, today):
    """Every alert by trying all pairs of days."""
    stations = {}
    for lat, lng, _, value, _, *ymd, _ in rows:
        if None not in (lat, lng, value) and not math.isnan(value) and abs(lat) <= 90:
            stations.setdefault((lat, lng), {}).setdefault(dt.date(*ymd), set()).add(value)
    found = set()
    for station, values in stations.items():
        days = sorted(values)
        for i, first in enumerate(days):
            until = days[i + 1] if i + 1 < len(days) else today + dt.timedelta(days=1)
            if (until - first).days > 7:
                one = dt.timedelta(days=1)
                found.add((*station, "silent", first + one, until - one, (until - first).days - 1, None))
            for j in range(i + 2, len(days)):
                same = set().union(*(values[d] for d in days[i : j + 1]))
                longer = [days[k : m] for k, m in ((i - 1, j + 1), (i, j + 2)) if k >= 0 and m <= len(days)]
                if len(same) == 1 and all(len(set().union(*(values[d] for d in more))) > 1 for more in longer):
                    found.add((*station, "stuck", first, days[j], j - i + 1, same.pop()))
    return found


def run(spark, folder):
    watch = os.path.join(folder, "watch")
    stream = read_readings_stream(spark, watch, spark_schema(spark, watch), max_files_per_trigger=20)
    watch_stations(stream, os.path.join(folder, "log"), os.path.join(folder, "progress")).awaitTermination()
    return spark.read.parquet(os.path.join(folder, "log"))


def test_alerts_over_restarts_equal_brute_force(spark, scratch):
    draw = random.Random(2)
    rows = []
    for k in range(12):
        day = 0
        while (day := day + draw.choice([1, 1, 1, 2, 7, 8, 9])) < 60:
            late = draw.choice([0, 0, 0, 12])
            rows += [reading((40.0 + k, 10.0), day, float(draw.choice([1, 1, 1, 2])), day + late)] * draw.choice([1, 3])
    odd = [((None, 1.0), 1.0), ((999.0, 1.0), 1.0), ((1.0, 1.0), None), ((1.0, 1.0), float("nan"))]
    rows += [reading(station, 5, value) for station, value in odd]
    rows.sort(key=lambda r: r[-1])
    today = START + dt.timedelta(days=75)
    third = len(rows) // 3
    for i in range(0, len(rows), third):
        land(os.path.join(scratch, "watch"), rows[i : i + third], i)
        log = run(spark, scratch)
    found = [tuple(r) for r in station_alerts(log, today).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_alerts(rows, today)
    entries = log.count()
    assert run(spark, scratch).count() == entries


def test_silence_is_logged_before_the_next_reading_and_ends_with_a_late_one(spark, scratch):
    quiet, busy = (48.1, 11.5), (40.7, -74.0)
    watch = os.path.join(scratch, "watch")
    land(watch, [reading(quiet, 0, 1.0)] + [reading(busy, d, float(d)) for d in range(11)], 0)
    run(spark, scratch)
    land(watch, [reading(busy, 11, 0.0)], 100)
    log = run(spark, scratch)
    open_silences = log.where("alert = 'silent' AND last_day IS NULL").select("lat", "lng", "first_day").collect()
    assert [tuple(r) for r in open_silences] == [(*quiet, START + dt.timedelta(days=1))]
    today = START + dt.timedelta(days=11)
    assert station_alerts(log, today).count() == 1
    land(watch, [reading(quiet, 6, 2.0, landed=12)], 200)
    assert station_alerts(run(spark, scratch), today).count() == 0


def test_a_reading_that_arrives_long_after_later_ones_still_counts(spark, scratch):
    # Made-up readings: the one of day 6 was ingested in time but landed only with the second run.
    station, watch = (48.1, 11.5), os.path.join(scratch, "watch")
    land(watch, [reading(station, 0, 1.0), reading(station, 12, 2.0)], 0)
    today = START + dt.timedelta(days=12)
    assert [r.days for r in station_alerts(run(spark, scratch), today).collect()] == [11]
    land(watch, [reading(station, 6, 3.0)], 100)
    assert station_alerts(run(spark, scratch), today).count() == 0
