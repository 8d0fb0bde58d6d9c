"""Small worked examples: the job's classic cases with exact values, and its edge cases."""

import math

import pytest

from geoweave.functions.geohash import geohash
from geoweave.operators.cells import daily_cell_average, join_by_cell
from geoweave.operators.geocode import with_lookup_key
from geoweave.plans.enrich import hotels_located, hotels_repaired, hotels_union
from geoweave.schema import HOTEL_DDL

# Example hotels with known results: one with coordinates, one without.
CORALVILLE = (283467841536, "Americinn Coralville", "US", "Coralville", "2597 Holiday Rd", 41.70064, -91.607)
HERNDON = (292057776132, "Hyatt Dulles", "US", "Herndon", "2300 Dulles Corner Blvd", None, None)


@pytest.fixture
def countries(spark):
    return spark.createDataFrame(
        [("US", "United States"), ("DE", "Germany")], "code string, name string"
    )


@pytest.fixture
def gazetteer(spark):
    # A stand-in geocoder answer for every lookup: (64, 110).
    return spark.createDataFrame(
        [("Herndon, United States", 1, 64.0, 110.0)], "query string, result_rank int, lat float, lng float"
    )


def hotels(spark, *rows):
    return spark.createDataFrame(list(rows), HOTEL_DDL)


def test_geohash_has_four_characters(spark):
    df = spark.createDataFrame([(41.70064, -91.607)], "lat double, lng double")
    assert df.select(geohash("lat", "lng")).first()[0] == "9zqv"


def test_repair_of_clean_and_mixed_input(spark, countries, gazetteer):
    clean = hotels(spark, CORALVILLE)
    mixed = hotels(spark, CORALVILLE, HERNDON)
    assert hotels_repaired(clean, gazetteer, countries).count() == 0
    fixed = hotels_repaired(mixed, gazetteer, countries).collect()
    assert len(fixed) == 1
    assert (fixed[0].latitude, fixed[0].longitude, fixed[0].geohash) == (64.0, 110.0, "y7qh")
    assert "query" not in hotels_repaired(mixed, gazetteer, countries).columns


def test_tagging_of_clean_and_mixed_input(spark):
    for rows in ((CORALVILLE,), (CORALVILLE, HERNDON)):
        tagged = hotels_located(hotels(spark, *rows)).collect()
        assert [r.geohash for r in tagged] == ["9zqv"]


def test_daily_average_of_four_readings(spark):
    weather = spark.createDataFrame(
        [(41.70064, -91.607, 64.5, 18.1, 2016, 2, 1),
         (48.9867, -110.612, 61.9, 16.6, 2016, 2, 1),
         (48.9867, -110.612, 61.1, 16.2, 2016, 2, 1),
         (48.9867, -110.612, 61.9, 16.6, 2016, 3, 5)],
        "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int",
    )
    rows = {(r.month, r.day, r.geohash): r for r in daily_cell_average(weather).collect()}
    assert len(rows) == 3
    pair = rows[(2, 1, "c89q")]
    assert math.isclose(pair.avgTempF, 61.5) and math.isclose(pair.avgTempC, 16.4)


def test_failed_lookup_erases_the_present_coordinate(spark, countries, gazetteer):
    one_missing = (7, "Somewhere Inn", "DE", "Nowhere", "1 Road", 48.0, None)
    fixed = hotels_repaired(hotels(spark, one_missing), gazetteer, countries).first()
    assert (fixed.latitude, fixed.longitude, fixed.geohash) == (None, None, None)


def test_null_city_gives_no_lookup_key(spark, countries):
    df = spark.createDataFrame([("US", None, "1 Main St"), ("US", None, None)], "country string, city string, address string")
    assert [r.query for r in with_lookup_key(df, countries).collect()] == [None, None]


def test_null_id_rows(spark, countries, gazetteer):
    located_no_id = (None, "A", "US", "Herndon", "x", 38.9, -77.4)
    missing_no_id = (None, "B", "US", "Herndon", "x", None, 1.0)
    union = hotels_union(hotels(spark, located_no_id, missing_no_id), gazetteer, countries).collect()
    assert [(r.id, r.name) for r in union] == [(None, "A")]


def test_nan_and_null_in_averages(spark):
    weather = spark.createDataFrame(
        [(10.0, 10.0, None, 1.0, 2016, 8, 1), (10.0, 10.0, None, 3.0, 2016, 8, 1),
         (10.0, 10.0, float("nan"), None, 2016, 8, 2), (10.0, 10.0, 50.0, None, 2016, 8, 2),
         (None, 10.0, 40.0, 4.0, 2016, 8, 1), (999.0, 10.0, 60.0, 6.0, 2016, 8, 1)],
        "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int",
    )
    rows = {(r.day, r.geohash): (r.avgTempF, r.avgTempC) for r in daily_cell_average(weather).collect()}
    cell = spark.createDataFrame([(10.0, 10.0)], "a double, b double").select(geohash("a", "b")).first()[0]
    assert rows[(1, cell)] == (None, 2.0)
    assert math.isnan(rows[(2, cell)][0]) and rows[(2, cell)][1] is None
    assert rows[(1, None)] == (50.0, 5.0)


def test_join_keeps_hotels_without_weather_and_ignores_null_cells(spark):
    union = spark.createDataFrame(
        [(1, "a", "US", "c", "x", 1.0, 1.0, "s000"), (2, "b", "US", "c", "x", None, None, None),
         (3, "c", "US", "c", "x", 5.0, 5.0, "s0gs")],
        HOTEL_DDL + ", geohash string",
    )
    daily = spark.createDataFrame(
        [(2016, 8, 1, "s000", 70.0, 21.0), (2016, 8, 2, "s000", 71.0, 22.0), (2016, 8, 1, None, 1.0, 1.0)],
        "year int, month int, day int, geohash string, avgTempF double, avgTempC double",
    )
    rows = sorted((r.id, r.day) for r in join_by_cell(union, daily).collect())
    assert rows == [(1, 1), (1, 2), (2, None), (3, None)]
    assert "geohash" not in join_by_cell(union, daily).columns
    assert "geohash" in join_by_cell(union, daily, keep_cell=True).columns


def test_union_through_a_resolver_equals_the_gazetteer_lookup(spark, countries, gazetteer):
    answers = {r.query: (r.lat, r.lng) for r in gazetteer.collect()}

    def factory():
        def resolve(query, timeout):
            return [(1,) + answers[query]] if query in answers else []

        return resolve

    rows = hotels(spark, CORALVILLE, HERNDON, (5, "Lost", "XX", "Nowhere", None, None, None))
    via_table = sorted(map(tuple, hotels_union(rows, gazetteer, countries).collect()), key=repr)
    via_service = sorted(map(tuple, hotels_union(rows, None, countries, factory).collect()), key=repr)
    assert via_table == via_service and len(via_table) == 3
