import datetime as dt
import math

from pyspark.sql import functions as F

from geoweave.operators.cells import tag_readings
from geoweave.operators.forecast import arrived_before, forecast
from geoweave.plans import table_jobs

FIRST = dt.date(2016, 10, 18)
SCHEMA = "lat double, lng double, avg_tmpr_c double, year int, month int, day int, ingested_at timestamp"


def reading(lat, age, value, landed=0):
    date = FIRST - dt.timedelta(days=age)
    at = dt.datetime(date.year, date.month, date.day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=landed)
    return lat, 10.0, value, date.year, date.month, date.day, at


def test_trend_goes_on_and_unknown_readings_change_nothing(spark):
    # Made-up cells that cool by a tenth of a degree a day; the last one has a single day.
    rows = [reading(lat, age, lat + age / 10) for lat in (10.0, 30.0) for age in range(1, 40)] + [reading(50.0, 5, 1.5)]
    unknown = [reading(10.0, 3, 99.0, landed=3), reading(10.0, -1, 99.0), reading(10.0, 2, float("nan")), reading(10.0, 2, None)]
    unknown += [(None, *reading(10.0, 2, 99.0)[1:]), reading(70.0, 1, 5.0, landed=1)]
    weather = spark.createDataFrame(rows + unknown, SCHEMA)
    cells = tag_readings(weather)
    found = {(r.geohash, dt.date(r.year, r.month, r.day)): r.temp_c for r in forecast(weather, cells, FIRST).collect()}
    assert len(found) == 3 * 14
    names = {r.lat: r.geohash for r in cells.where("lat IS NOT NULL").collect()}
    for ahead in range(14):
        day = FIRST + dt.timedelta(days=ahead)
        for lat, start in ((10.0, 10.0), (30.0, 30.0), (50.0, 1.0)):
            assert math.isclose(found[names[lat], day], start - ahead / 10, abs_tol=1e-6)
    assert forecast(weather.limit(0), cells, FIRST).count() == 0


def test_forecast_beats_the_mean_of_the_last_four_weeks(spark, sf001):
    weather = tag_readings(spark.read.parquet(f"{sf001}/weather_readings.parquet"))
    day = F.make_date("year", "month", "day")
    daily = lambda rows: rows.groupBy("geohash", day.alias("date")).agg(F.avg("avg_tmpr_c").alias("c"))
    recent = daily(arrived_before(weather, FIRST)).where(F.col("date") >= FIRST - dt.timedelta(days=28))
    actual = daily(weather.where(~F.isnan("avg_tmpr_c"))).where("c IS NOT NULL")
    both = (
        table_jobs.hotel_temperature_forecast(spark, sf001).withColumn("date", day)
        .join(actual, ["geohash", "date"])
        .join(recent.groupBy("geohash").agg(F.avg("c").alias("simple")), "geohash")
    )
    error, simple = both.agg(F.avg(F.abs(F.col("temp_c") - F.col("c"))), F.avg(F.abs(F.col("simple") - F.col("c")))).first()
    assert error < 0.98 * simple, (error, simple)
