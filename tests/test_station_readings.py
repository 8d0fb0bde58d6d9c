import datetime as dt

from geoweave.operators.weather import station_daily_readings


def test_equal_readings_are_merged_before_anything_is_summed(spark):
    at = dt.datetime(2016, 8, 1, 12, tzinfo=dt.timezone.utc)
    row = lambda f, c: (48.0, 11.0, f, c, "2016-08-01", 2016, 8, 1, at)
    # Made-up readings: one came three times, one has no Fahrenheit value.
    readings = spark.createDataFrame(
        [row(50.0, 10.0)] * 3 + [row(None, 20.0), row(70.0, 30.0)],
        "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, year int, month int, day int, "
        "ingested_at timestamp",
    )
    found = station_daily_readings(readings)
    (r,) = found.collect()
    assert (r.readings, r.distinct_readings, r.avgTempF, r.avgTempC) == (5, 3, 55.0, 16.0)
    assert "partial_avg" not in found._jdf.queryExecution().executedPlan().toString()
