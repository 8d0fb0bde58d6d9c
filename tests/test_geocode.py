import os
import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from geoweave.operators.calls import NoAnswer, TimedCalls
from geoweave.operators.geocode import (
    first_candidates,
    lookup_coordinates,
    read_cache,
    resolve_queries,
    upsert_cache,
    with_country_name,
    with_lookup_key,
)
from geoweave.schema import HOTEL_DDL


@pytest.fixture
def countries(spark):
    return spark.createDataFrame(
        [("DE", "Germany"), ("US", "United States"), ("FR", "France")], "code string, name string"
    )


def keys(spark, countries, rows):
    df = spark.createDataFrame(rows, "country string, city string, address string")
    return [r.query for r in with_lookup_key(df, countries).collect()]


def test_country_names(spark, countries):
    df = spark.createDataFrame([("de",), ("Germany",), ("XX",), (" fr",), (None,), ("US",)], "country string")
    got = {r.country: r.country_name for r in with_country_name(df, countries).collect()}
    assert got == {
        "de": "Germany", "Germany": "GERMANY", "XX": "XX", " fr": " FR", None: None,
        "US": "United States",
    }


def test_lookup_key_rules(spark, countries):
    assert keys(spark, countries, [
        ("DE", "Berlin", None),
        ("Germany", "Berlin", None),
        ("Not existing country code", "Berlin", None),
        ("DE", "Berlin", "138465 Tiergartenstrasse Berlin Germany"),
        ("DE", "Berlin", "138465 Tiergartenstrasse, Berlin, Germany"),
        ("DE", "Lina", "5 Linaer Str Lina"),
        ("DE", None, "5 Main St"),
        (None, "Berlin", "5 Main St"),
        ("DE", "", "5 Main St"),
        ("DE", "berlin", "1 Berlin Rd"),
    ]) == [
        "Berlin, Germany",
        "Berlin, GERMANY",
        "Berlin, NOT EXISTING COUNTRY CODE",
        "138465 Tiergartenstrasse , Berlin, Germany",
        "138465 Tiergartenstrasse, Berlin, Germany",
        "5 , Lina,er Str , Lina,",
        None,
        None,
        "5 Main St",
        "berlin, Germany",
    ]


def test_first_candidate_and_no_fan_out(spark):
    gaz = spark.createDataFrame(
        [("a", 2, 1.0, 1.0), ("a", 1, 5.0, 6.0), ("a", 1, 4.0, 9.0), ("a", 1, 4.0, 9.0), ("b", 1, 2.0, 2.0)],
        "query string, result_rank int, lat float, lng float",
    )
    assert {r.query: (r.lat, r.lng) for r in first_candidates(gaz).collect()} == {
        "a": (4.0, 9.0), "b": (2.0, 2.0)
    }
    rows = spark.createDataFrame([("a",), ("a",), ("c",), (None,), ("A",)], "query string")
    out = lookup_coordinates(rows, gaz).collect()
    assert len(out) == 5
    assert sorted((r.query or "", r.lat) for r in out) == [
        ("", None), ("A", None), ("a", 4.0), ("a", 4.0), ("c", None)
    ]


@pytest.fixture
def note(scratch):
    """Leaves a trace of a call, which may run in any process."""

    def leave(name):
        with open(f"{scratch}/{name}", "a") as file:
            file.write("x")

    return leave


def noted(folder):
    return {name: len(open(f"{folder}/{name}").read()) for name in os.listdir(folder)}


def test_resolver_outcomes_and_one_call_per_key(spark, scratch, note):

    def factory():
        def resolve(query, timeout):
            """Made-up answers: a hit, a miss, an error, calls that never end and a crash."""
            note(query)
            if query.startswith("stuck"):
                while True:
                    time.sleep(60)
            if query == "crash":
                os._exit(1)
            if query == "boom":
                raise RuntimeError("service error")
            if query == "hit":
                return [(2, 9.0, 9.0), (1, 3.5, 4.5)]
            return []

        return resolve

    keys_df = spark.createDataFrame(
        [("hit",), ("hit",), ("miss",), ("boom",), ("stuck",), ("stuck 2",), ("crash",), (None,), ("hit",)], "query string"
    )
    for parallelism in (2, 1):
        begun = time.monotonic()
        got = {r.query: (r.lat, r.lng) for r in resolve_queries(keys_df, factory, parallelism=parallelism, timeout=0.5).collect()}
        assert time.monotonic() - begun < 30
        nothing = dict.fromkeys(["miss", "boom", "stuck", "stuck 2", "crash"], (None, None))
        assert got == {"hit": (3.5, 4.5), **nothing}
    assert noted(scratch) == dict.fromkeys(got, 2)


def test_a_late_call_ends_before_the_next_begins(scratch, note):
    def factory():
        def call(name):
            note(f"{name} begins")
            time.sleep({"late": 1.5, "quick": 0}[name])
            note(f"{name} ends")
            return name

        return call

    calls = TimedCalls(factory)
    with pytest.raises(NoAnswer):
        calls.call("late", timeout=0.3)
    assert calls.call("quick", timeout=5) == "quick"
    time.sleep(1.5)
    calls.close()
    assert set(noted(scratch)) == {"late begins", "quick begins", "quick ends"}
    with pytest.raises(RuntimeError, match="no key"):
        TimedCalls(lambda: {}["no key"]).call(timeout=5)


def test_cache_upsert_resolves_each_key_once(spark, scratch):
    seen = []

    def resolve(new_keys):
        seen.extend(r.query for r in new_keys.collect())
        return new_keys.select("query", F.lit(1.0).alias("lat"), F.lit(2.0).alias("lng"))

    path = f"{scratch}/cache"
    b1 = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "query string")
    b2 = spark.createDataFrame([("b",), ("c",)], "query string")
    upsert_cache(spark, path, b1, 1, resolve)
    upsert_cache(spark, path, b2, 2, resolve)
    upsert_cache(spark, path, b2, 2, resolve)
    cache = {r.query: r.first_batch for r in read_cache(spark, path).collect()}
    assert cache == {"a": 1, "b": 1, "c": 2}
    assert sorted(seen) == ["a", "b", "c"]


def test_hotel_ddl_has_seven_columns():
    assert HOTEL_DDL.count(",") == 6


def test_parallelism_caps_the_tasks_calling_the_geocoder(spark, scratch, note):
    def factory():
        def resolve(query, timeout):
            note(TaskContext.get().partitionId())
            return [(1, 1.0, 1.0)]

        return resolve

    keys_df = spark.range(200).selectExpr("concat('key-', CAST(id AS STRING)) AS query")
    answers = resolve_queries(keys_df, factory, parallelism=3)
    assert answers.count() == 200
    assert 1 <= len(noted(scratch)) <= 3 and sum(noted(scratch).values()) == 200
