import datetime as dt
import os
from collections import Counter

import pytest

from geoweave.plans import etl
from geoweave.schema import RESULT_COLUMNS

# Two example hotels with known results (one located, one repairable), then rows made up for the
# test: a dropped one and one far from any reading; and a header line.
FEED = [
    "id,name,country,city,address,latitude,longitude",
    "283467841536,Americinn Coralville,US,Coralville,2597 Holiday Rd,41.70064,-91.607",
    "292057776132,Hyatt Dulles,US,Herndon,2300 Dulles Corner Blvd,,",
    ",No Id,US,Nowhere,1 Road,NA,1.0",
    "400,Far Away,US,Far,1 Road,-45.0,-170.0",
]


@pytest.fixture
def inputs(spark, scratch):
    feed = os.path.join(scratch, "hotels")
    os.makedirs(feed)
    with open(os.path.join(feed, "part-0.csv"), "w") as fh:
        fh.write("\n".join(FEED) + "\n")
    spark.createDataFrame(
        [(41.70064, -91.607, 64.5, 18.1, "2016-02-01", 2016, 2, 1),
         (38.95, -77.45, 61.9, 16.6, "2016-02-01", 2016, 2, 1),
         (38.95, -77.45, 61.1, 16.2, "2016-02-01", 2016, 2, 1),
         (38.95, -77.45, 61.9, 16.6, "2016-03-05", 2016, 3, 5)],
        "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, "
        "year int, month int, day int",
    ).write.parquet(os.path.join(scratch, "weather"))
    spark.createDataFrame(
        [("Herndon, United States", 1, 38.95, -77.45), ("Herndon, United States", 2, 10.0, 10.0)],
        "query string, result_rank int, lat float, lng float",
    ).write.parquet(os.path.join(scratch, "gazetteer"))
    spark.createDataFrame([("US", "United States")], "code string, name string").write.parquet(
        os.path.join(scratch, "countries")
    )
    return dict(
        hotels_csv=feed,
        weather_path=os.path.join(scratch, "weather"),
        gazetteer_path=os.path.join(scratch, "gazetteer"),
        countries_path=os.path.join(scratch, "countries"),
    )


def test_job_writes_partitions_and_refuses_existing_target(spark, scratch, inputs):
    target = os.path.join(scratch, "results")
    etl.run(spark, results=target, **inputs)
    rows = etl.read_results(spark, target).collect()
    assert list(etl.read_results(spark, target).columns) == RESULT_COLUMNS
    got = Counter((r.id, r.year, r.month, r.day, r.avgTempF) for r in rows)
    assert got == Counter({
        (283467841536, 2016, 2, 1, 64.5): 1,
        (292057776132, 2016, 2, 1, 61.5): 1,
        (292057776132, 2016, 3, 5, 61.9): 1,
        (400, None, None, None, None): 1,
    })
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(target))
    with pytest.raises(Exception):
        etl.run(spark, results=target, **inputs)
    etl.run(spark, results=target, overwrite=True, **inputs)
    assert Counter(tuple(r) for r in etl.read_results(spark, target).collect()) == Counter(map(tuple, rows))


def test_target_from_environment(spark, scratch, inputs, monkeypatch):
    target = os.path.join(scratch, "env-results")
    monkeypatch.setenv("RESULTS_PATH", target)
    assert etl.run(spark, **inputs) == target
    assert etl.read_results(spark, target).count() == 4


def test_uncommitted_output_reads_as_empty(spark, scratch):
    folder = os.path.join(scratch, "half")
    os.makedirs(os.path.join(folder, "year=2016", "month=2", "day=1"))
    assert etl.read_results(spark, folder).count() == 0


def test_rerun_days_replaces_only_those_days(spark, scratch, inputs):
    target = os.path.join(scratch, "results")
    etl.run(spark, results=target, **inputs)
    before = {d for d in os.listdir(os.path.join(target, "year=2016", "month=3"))}
    read = lambda n: spark.read.parquet(inputs[n])
    hotels = spark.read.schema(
        "id BIGINT, name STRING, country STRING, city STRING, address STRING, latitude FLOAT, longitude FLOAT"
    ).csv(inputs["hotels_csv"])
    got = etl.rerun_days(
        spark, hotels, read("weather_path"), read("gazetteer_path"), read("countries_path"),
        target, [dt.date(2016, 2, 1)],
    )
    assert sorted((r.id, r.avgTempF) for r in got.collect()) == [(283467841536, 64.5), (292057776132, 61.5)]
    assert {d for d in os.listdir(os.path.join(target, "year=2016", "month=3"))} == before
    assert etl.read_results(spark, target).count() == 4


def test_job_reads_day_partitioned_weather(spark, scratch, inputs):
    from geoweave.sources.parquet import write_partitioned

    folder = os.path.join(scratch, "weather-by-day")
    write_partitioned(spark.read.parquet(inputs["weather_path"]), folder)
    flat = etl.enrich(spark, inputs["hotels_csv"], inputs["weather_path"], inputs["gazetteer_path"], inputs["countries_path"])
    split = etl.enrich(spark, inputs["hotels_csv"], folder, inputs["gazetteer_path"], inputs["countries_path"])
    assert split.schema == flat.schema
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, flat.collect()))


def test_a_rerun_day_without_rows_is_left_empty(spark, scratch, inputs):
    target = os.path.join(scratch, "results")
    etl.run(spark, results=target, **inputs)
    tables = {k: spark.read.parquet(inputs[f"{k}_path"]) for k in ("weather", "gazetteer", "countries")}
    from geoweave.sources.csv import read_hotels_csv

    files = lambda: {f for d, _, names in os.walk(target) for f in names if "month=2" in d and f.endswith(".parquet")}
    kept = files()
    got = etl.rerun_days(
        spark, read_hotels_csv(spark, inputs["hotels_csv"]), tables["weather"].where("month = 2"),
        tables["gazetteer"], tables["countries"], target, [dt.date(2016, 3, 5)],
    )
    assert got.count() == 0
    assert etl.read_results(spark, target).count() == 3 and files() == kept


def test_a_wrong_path_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        etl.read_results(spark, os.path.join(scratch, "absent")).count()


def test_the_access_key_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not a real key")
    assert etl.load_resolver("builtins:str", "MADE_UP_KEY")() == "not a real key"
    assert etl.load_resolver("builtins:str") is str
    with pytest.raises(ValueError, match="ABSENT_KEY"):
        etl.load_resolver("builtins:str", "ABSENT_KEY")
