"""Table jobs whose results are checked against a brute-force version over the landed tables."""

import math
from collections import Counter

from pyspark.sql import functions as F

from geoweave.plans import table_jobs
from geoweave.schema import WEATHER_COLUMNS


def bag(df, cols):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_partitioned_write_round_trip(spark, sf001):
    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    back = table_jobs.parquet_partitioned_write(spark, sf001)
    assert dict(back.dtypes)["year"] == "int" and dict(back.dtypes)["ingested_at"] == "timestamp"
    assert bag(back, WEATHER_COLUMNS) == bag(weather, WEATHER_COLUMNS)


def test_cache_after_two_batches(spark, sf001):
    cache = {r.query: r for r in table_jobs.geocode_cache_upsert(spark, sf001).collect()}
    lookup1 = table_jobs.geocode_lookup(spark, sf001).where("query IS NOT NULL")
    first = {r.query: (r.lat, r.lng) for r in lookup1.select("query", "lat", "lng").distinct().collect()}
    from geoweave.operators.geocode import first_candidates, with_lookup_key
    from geoweave.operators.hotels import repairable

    csv_rows = table_jobs.csv_typed_scan(spark, sf001)
    countries = spark.read.parquet(f"{sf001}/country_codes.parquet")
    keys2 = {
        r.query
        for r in with_lookup_key(repairable(csv_rows), countries).where("query IS NOT NULL").collect()
    }
    cands = {
        r.query: (r.lat, r.lng)
        for r in first_candidates(spark.read.parquet(f"{sf001}/geocode_results.parquet")).collect()
    }
    assert set(cache) == set(first) | keys2
    for q, r in cache.items():
        want_batch = 1 if q in first else 2
        want = first[q] if q in first else cands.get(q, (None, None))
        assert (r.first_batch, (r.lat, r.lng), r.resolved) == (want_batch, want, want[0] is not None)


def test_quarantine_and_union_cover_every_hotel(spark, sf001):
    hotels = spark.read.parquet(f"{sf001}/hotels.parquet")
    union = table_jobs.hotels_union(spark, sf001).count()
    dropped = table_jobs.hotels_quarantine(spark, sf001).count()
    assert union + dropped == hotels.count()


def test_missing_weather_estimates_only_hotels_without_weather(spark, sf001):
    est = table_jobs.missing_weather_estimate(spark, sf001)
    without = table_jobs.hotels_without_weather(spark, sf001).where("geohash IS NOT NULL")
    cells_est = {r[0] for r in est.select("geohash").distinct().collect()}
    cells_without = {r[0] for r in without.select("geohash").distinct().collect()}
    assert cells_est <= cells_without
    assert est.where(F.col("source_precision").isNull() & F.col("year").isNotNull()).count() == 0


def test_missing_weather_estimate_beats_the_daily_global_mean_on_held_out_cells(spark, sf001):
    from geoweave.functions.geohash import geohash
    from geoweave.operators.cells import daily_cell_average
    from geoweave.plans.reports import missing_weather_estimate

    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    union = table_jobs.hotels_union(spark, sf001)
    truth = daily_cell_average(weather).where("geohash IS NOT NULL")
    cells = [r[0] for r in union.join(truth, "geohash", "left_semi").select("geohash").distinct().collect()]
    held_out = sorted(cells)[::3]
    kept = weather.where(~geohash("lat", "lng").isin(held_out) | geohash("lat", "lng").isNull())
    hotels = union.where(F.col("geohash").isin(held_out))
    est = missing_weather_estimate(hotels, kept).where("year IS NOT NULL")
    baseline = weather.groupBy("year", "month", "day").agg(F.avg("avg_tmpr_c").alias("base_c"))
    scored = (
        est.join(truth, ["geohash", "year", "month", "day"])
        .join(baseline, ["year", "month", "day"])
        .where("NOT isnan(avgTempC) AND NOT isnan(est_avgTempC) AND NOT isnan(base_c)")
        .agg(
            F.avg(F.abs(F.col("est_avgTempC") - F.col("avgTempC"))).alias("mae"),
            F.avg(F.abs(F.col("base_c") - F.col("avgTempC"))).alias("base_mae"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    assert scored.n > 100
    assert scored.mae < scored.base_mae
