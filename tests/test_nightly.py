import os

import pytest
from test_streaming import batch_rows, land, readings

from geoweave.plans import nightly
from geoweave.plans.enrich import hotel_weather
from geoweave.plans.etl import as_result
from geoweave.schema import RESULT_SCHEMA
from geoweave.sources.csv import read_hotels_csv
from geoweave.sources.parquet import read_partitioned
from geoweave.streaming.hotels import read_hotel_csv_stream
from geoweave.streaming.weather import read_readings_stream

# Made-up hotels: two near a station each, one to geocode, one far away, one to drop.
FEEDS = [
    ["1,A,DE,Munich,1 Road,48.1,11.5", "2,B,US,Far,2 Road,-45.0,-170.0", ",C,US,None,3 Road,,"],
    ["3,D,US,New York,4 Road,,", "1,A,DE,Munich,1 Road,48.1,11.5", "4,E,US,Lost,5 Road,,"],
]


@pytest.fixture
def job(spark, scratch):
    """Run the job, land a feed or readings, and compare the output with one run over everything."""
    at = {k: os.path.join(scratch, k) for k in ("hotels", "readings", "output", "state")}
    os.makedirs(at["hotels"])
    gazetteer = spark.createDataFrame(
        [("New York, United States", 1, 40.7, -74.0)], "query string, result_rank int, lat float, lng float"
    )
    countries = spark.createDataFrame([("US", "United States")], "code string, name string")

    class Job:
        output = at["output"]

        def land_hotels(self, number):
            with open(os.path.join(at["hotels"], f"{number}.csv"), "w") as file:
                file.write("\n".join(FEEDS[number]) + "\n")

        def land_readings(self, rows, start):
            land(at["readings"], rows, start)

        def run(self):
            schema = spark.read.parquet(at["readings"]).schema
            nightly.bring_up_to_date(
                spark, read_hotel_csv_stream(spark, at["hotels"]), read_readings_stream(spark, at["readings"], schema),
                gazetteer, countries, at["output"], at["state"],
            ).awaitTermination()

        def check(self):
            hotels, weather = read_hotels_csv(spark, at["hotels"]), spark.read.parquet(at["readings"])
            want = as_result(hotel_weather(hotels, weather, gazetteer, countries))
            assert batch_rows(read_partitioned(spark, at["output"], RESULT_SCHEMA)) == batch_rows(want)

        def files(self):
            return {os.path.join(d, f) for d, _, names in os.walk(at["output"]) for f in names if f.endswith(".parquet")}

    return Job()


def test_runs_add_up_and_touch_only_changed_days(job):
    rows = [r for r in readings() if r[0] != 40.7]
    others = [r for r in readings() if r[0] == 40.7]
    job.land_hotels(0)
    job.land_readings([r for r in rows if r[7] < 5], 0)
    job.run()
    job.check()
    before = job.files()
    job.run()
    assert job.files() == before
    job.land_readings([r for r in rows if r[7] >= 5], 100)
    job.run()
    job.check()
    assert before <= job.files()
    # Readings of a cell without hotels change nothing; then a hotel comes there, with old days too.
    before = job.files()
    job.land_readings(others, 200)
    job.run()
    assert job.files() == before
    job.land_hotels(1)
    job.run()
    job.check()


@pytest.mark.parametrize("step", ["add_part", "averages_of_days", "overwrite_partitions", "replace_partitions"])
def test_a_stopped_run_is_repeated(job, monkeypatch, step):
    rows = readings()
    job.land_hotels(0)
    job.land_readings(rows[:12], 0)
    job.run()
    job.land_hotels(1)
    job.land_readings(rows[12:], 100)
    done = getattr(nightly, step)

    def stop(*args, **options):
        done(*args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, step, stop)
    with pytest.raises(Exception, match="stopped"):
        job.run()
    monkeypatch.setattr(nightly, step, done)
    job.run()
    job.check()
