import datetime as dt
import os

import pytest
from test_streaming import batch_rows

from geoweave.plans import recall
from geoweave.plans.enrich import hotel_weather
from geoweave.plans.etl import as_result, read_results
from geoweave.schema import HOTEL_DDL
from geoweave.sources.parquet import write_partitioned

# Made-up stations. In the first cell one of three reads too high, in the second two disagree.
MUNICH, NEW_YORK, ROME = (48.1, 11.5), (40.7, -74.0), (41.9, 12.5)
STATIONS = {(*MUNICH, 0): 0.0, (*MUNICH, 1): 0.5, (*MUNICH, 2): 3.0, (*NEW_YORK, 0): 0.0, (*NEW_YORK, 1): 6.0, (*ROME, 0): 1.0}


def day_readings(day, left_out=()):
    found = []
    for k, ((lat, lng, number), error) in enumerate(STATIONS.items()):
        if k not in left_out:
            c = 10.0 + day + error
            found.append((lat + number / 1000, lng, c * 9 / 5 + 32, c, 2016, 8, day, str(dt.date(2016, 8, day))))
    return found


@pytest.fixture
def tables(spark):
    rows = [r for day in range(1, 13) for r in day_readings(day)]
    # On the 13th only the faulty station of its cell reports, on the 14th no faulty one.
    rows += day_readings(13, left_out=(0, 1)) + day_readings(14, left_out=(2, 3, 4))
    rows.append((MUNICH[0] + 2 / 1000, 11.5, None, None, 2016, 8, 15, "2016-08-15"))
    weather = spark.createDataFrame(
        rows, "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int, wthr_date string"
    )
    hotels = [(1, "A", "DE", "Munich", "1 Road", *MUNICH), (2, "B", "US", "New York", "2 Road", *NEW_YORK)]
    hotels += [(3, "C", "IT", "Rome", "3 Road", *ROME), (4, "D", "US", "Far", "4 Road", -45.0, -170.0), hotels[0]]
    return (
        spark.createDataFrame(hotels, HOTEL_DDL),
        weather,
        spark.createDataFrame([], "query string, result_rank int, lat float, lng float"),
        spark.createDataFrame([("US", "United States")], "code string, name string"),
    )


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def written(tables, scratch):
    output = os.path.join(scratch, "output")
    write_partitioned(as_result(hotel_weather(*tables)), output)
    return output, os.path.join(scratch, "faulty")


def check(spark, tables, output):
    hotels, weather, *others = tables
    good = weather.where("NOT (lng = 11.5 AND lat > 48.1015) AND lng <> -74.0")
    want = as_result(hotel_weather(hotels, good, *others))
    assert batch_rows(read_results(spark, output, committed_only=False)) == batch_rows(want)


def test_recall_leaves_other_days_and_ends(spark, tables, scratch):
    output, faulty = written(tables, scratch)
    before = files(output)
    assert recall.recall_stations(spark, *tables, output, faulty, most_difference=50.0) == []
    assert files(output) == before
    faulty += "-again"
    days = recall.recall_stations(spark, *tables, output, faulty)
    assert days == [(2016, 8, d) for d in (*range(1, 14), 15)]
    assert spark.read.parquet(faulty).count() == 3
    check(spark, tables, output)
    after = files(output)
    assert {f for f in before if "day=14" in f} <= after
    assert recall.recall_stations(spark, *tables, output, faulty) == []
    assert files(output) == after


@pytest.mark.parametrize(("step", "done_first"), [("replace_partitions", True), ("rerun_days", False)])
def test_a_stopped_recall_is_repeated(spark, tables, scratch, monkeypatch, step, done_first):
    output, faulty = written(tables, scratch)
    finish = getattr(recall, step)

    def stop(*args, **options):
        if done_first:
            finish(*args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(recall, step, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        recall.recall_stations(spark, *tables, output, faulty)
    monkeypatch.setattr(recall, step, finish)
    recall.recall_stations(spark, *tables, output, faulty)
    check(spark, tables, output)
