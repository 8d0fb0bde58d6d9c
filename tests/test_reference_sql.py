"""Every table job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

import oracle
from geoweave.plans import table_jobs
from geoweave.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, oracle.duck(path)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, tables, name):
    path, con = tables
    problem = oracle.diff(getattr(table_jobs, name)(spark, path), con, REFERENCE_SQL[name])
    assert problem is None, problem


def test_salted_join_path_matches_reference(spark, tables):
    from geoweave.plans.enrich import hotel_weather
    from geoweave.plans.etl import as_result
    from geoweave.plans.reference_sql import HOTEL_WEATHER_JOIN_SQL

    path, con = tables
    read = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    rows = hotel_weather(
        read("hotels"), read("weather_readings"), read("geocode_results"), read("country_codes"),
        broadcast_rows=0, split_rows=25,
    )
    problem = oracle.diff(as_result(rows), con, HOTEL_WEATHER_JOIN_SQL)
    assert problem is None, problem
