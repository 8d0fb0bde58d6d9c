import math
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.operators.cells import adaptive_cells
from geoweave.operators.weather import approx_cell_quantiles, approx_distinct_cells, sample_rows
from geoweave.plans import reports, table_jobs
from geoweave.plans.reports import missing_weather_estimate, output_delta, station_bias


def test_repair_summary_laws(spark, sf001):
    r = table_jobs.hotel_repair_summary(spark, sf001).first()
    assert r.input_rows == r.located_rows + r.repaired_rows + r.dropped_rows
    assert r.unresolved_rows <= r.repaired_rows
    union = table_jobs.hotels_union(spark, sf001).count()
    assert union == r.located_rows + r.repaired_rows


def test_cell_counts_sum_to_union(spark, sf001):
    counts = table_jobs.hotel_cell_counts(spark, sf001)
    assert counts.agg(F.sum("hotel_rows")).first()[0] == table_jobs.hotels_union(spark, sf001).count()


def test_skew_report_share_matches_join(spark, sf001):
    total = table_jobs.hotel_weather_join(spark, sf001).count()
    rows = table_jobs.hot_cell_skew_report(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert math.isclose(r.share, r.output_rows / total)


def split_brute_force(cells, capacity, max_p=12):
    """Recursive split over the precision-12 cells of the points."""
    out = {}

    def visit(prefix):
        inside = [c for c in cells if c.startswith(prefix)]
        if len(inside) <= capacity or len(prefix) == max_p:
            out[prefix] = len(inside)
            return
        for child in sorted({c[: len(prefix) + 1] for c in inside}):
            visit(child)

    for top in sorted({c[0] for c in cells}):
        visit(top)
    return out


def test_adaptive_split_matches_recursion(spark):
    # Made-up points: a dense cluster with repeated points, and scattered points.
    pts = [(48.85 + (i % 7) * 1e-4, 2.35 + (i % 11) * 1e-4) for i in range(400)]
    pts += [(48.85, 2.35)] * 60 + [(-33.9 + i * 0.01, 151.2) for i in range(30)] + [(None, 1.0), (95.0, 1.0)]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    got = {r.cell: r.hotel_rows for r in adaptive_cells(df, capacity=50).collect()}
    cells = [
        r[0] for r in df.select(geohash("latitude", "longitude", 12)).collect() if r[0] is not None
    ]
    assert got == split_brute_force(cells, 50)
    assert sum(got.values()) == len(cells)
    assert not any(a != b and b.startswith(a) for a in got for b in got)


def test_adaptive_split_on_hotels(spark, sf001):
    out = {r.cell: r for r in table_jobs.adaptive_cell_split(spark, sf001).collect()}
    located = table_jobs.hotels_located(spark, sf001).where("geohash IS NOT NULL").count()
    assert sum(r.hotel_rows for r in out.values()) == located
    assert all(r.hotel_rows <= 200 or r.precision == 12 for r in out.values())


def test_approx_distinct_within_bound(spark, sf001):
    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    exact = weather.select("year", "month", "day", geohash("lat", "lng").alias("g")).groupBy(
        "year", "month", "day"
    ).agg(F.count_distinct("g").alias("exact"))
    joined = approx_distinct_cells(weather).join(exact, ["year", "month", "day"])
    for r in joined.collect():
        assert abs(r.cells - r.exact) <= math.ceil(0.05 * r.exact)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    got = {r.geohash: r for r in approx_cell_quantiles(weather).collect()}
    values = {}
    rows = weather.select(geohash("lat", "lng").alias("g"), "avg_tmpr_c").collect()
    for g, c in rows:
        if g is not None and c is not None and not math.isnan(c):
            values.setdefault(g, []).append(c)
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g].readings == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[g].p50_c), (0.9, got[g].p90_c)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert v in vs and lo - tol <= target <= hi + tol


def test_sample_is_reproducible_and_sized(spark, sf001):
    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    a = Counter(tuple(r) for r in sample_rows(weather, 0.01, 42).collect())
    b = Counter(tuple(r) for r in sample_rows(weather, 0.01, 42).collect())
    assert a == b
    n = weather.count()
    assert abs(sum(a.values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    duplicated = weather.unionAll(weather)
    twice = Counter(tuple(r) for r in sample_rows(duplicated, 0.01, 42).collect())
    assert twice == Counter({k: 2 * v for k, v in a.items()})


def test_hotel_id_conflicts_duckdb_agrees_on_odd(spark, data_root):
    import os

    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        return
    con = duckdb.connect()
    n = con.execute(
        f"SELECT count(*) FROM (SELECT id FROM read_parquet('{odd}/hotels.parquet') "
        "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    ).fetchone()[0]
    assert table_jobs.hotel_id_conflicts(spark, odd).count() == n


def test_join_row_count_law_and_no_hotel_lost(spark, sf001):
    counts = table_jobs.hotel_cell_counts(spark, sf001)
    expected = counts.agg(
        F.sum(F.col("hotel_rows") * F.greatest(F.col("weather_days"), F.lit(1)))
    ).first()[0]
    joined = table_jobs.hotel_weather_keep_cell(spark, sf001)
    assert joined.count() == expected
    union = table_jobs.hotels_union(spark, sf001)
    kept = joined.select(*union.columns).distinct().count()
    assert kept == union.distinct().count()


def test_sample_size_bound_holds_per_cell(spark, sf001):
    weather = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    cell = geohash("lat", "lng").alias("g")
    n = weather.groupBy(cell).agg(F.count(F.lit(1)).alias("n"))
    k = sample_rows(weather, 0.01, 42).groupBy(cell).agg(F.count(F.lit(1)).alias("k"))
    rows = n.join(k, n["g"].eqNullSafe(k["g"]), "left").select(
        n["g"], "n", F.coalesce(k["k"], F.lit(0)).alias("k")
    ).collect()
    assert rows
    for r in rows:
        assert abs(r.k - 0.01 * r.n) <= 4 * math.sqrt(0.01 * r.n) + 2, (r.g, r.n, r.k)


READINGS = "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int"


def test_station_bias_weighs_each_station_once(spark):
    rows = [(48.1, 11.5, 0.0, c, 2016, 8, 1) for c in (10.0, 12.0, float("nan"), None)]
    rows += [(48.11, 11.5, 0.0, 14.0, 2016, 8, 1), (48.11, 11.5, 0.0, 9.0, 2016, 8, 2), (0.0, 0.0, 0.0, 1.0, 2016, 8, 1)]
    got = {r.lat: (r.days, r.mean_diff_c, r.max_abs_diff_c) for r in station_bias(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {48.1: (1, -3.0, 3.0), 48.11: (1, 3.0, 3.0), 0.0: (0, None, None)}


def test_output_delta(spark):
    nan = float("nan")
    row = lambda i, day, f: (i, "n", None, "c", "a", nan, 1.0, 2016, 8, day, f, nan)
    ddl = ("id long, name string, country string, city string, address string, latitude float, longitude float, "
           "year int, month int, day int, avgTempF double, avgTempC double")
    before = spark.createDataFrame([row(1, 1, 50.0), row(1, 2, 50.0), row(2, 1, None), row(3, 1, 1.0)], ddl)
    after = spark.createDataFrame([row(1, 1, 50.0), row(1, 2, 51.0), row(2, 1, None), row(2, 1, None), row(4, 1, 1.0)], ddl)
    got = {(r.id, r.day): (r.change, r.rows_before, r.rows_after) for r in output_delta(before, after).collect()}
    assert got == {(1, 2): ("changed", 1, 1), (2, 1): ("changed", 1, 2), (3, 1): ("removed", 1, 0), (4, 1): ("added", 0, 1)}
    assert output_delta(before, before).count() == 0


def test_output_delta_compares_only_uneven_days_row_by_row(spark, monkeypatch):
    # Made-up hotels: three share a cell, one is repeated, one lies in no cell.
    ddl = ("id long, name string, country string, city string, address string, latitude float, longitude float, "
           "year int, month int, day int, avgTempF double, avgTempC double")
    hotels = [(1, "a", None), (2, None, "a"), (3, "c", "c"), (3, "c", "c")]
    dated = lambda hotels, days, f: [(i, n, "DE", c, "x", 48.0, 11.5, 2016, 8, d, f + d, None) for i, n, c in hotels for d in days]
    lost = [(9, "z", "DE", "c", "x", None, None, None, None, None, None, None)]
    given, grouped = [], reports._grouped_runs
    monkeypatch.setattr(reports, "_grouped_runs", lambda runs: given.append(runs.count()) or grouped(runs))

    def delta(before, after):
        rows = output_delta(spark.createDataFrame(before, ddl), spark.createDataFrame(after, ddl)).collect()
        return sorted((r.id, r.day or 0, r.change, r.rows_before, r.rows_after) for r in rows)

    before = dated(hotels, range(1, 11), 50.0)
    after = dated(hotels[1:3], range(1, 10), 50.0) + dated(hotels[1:3], [11], 50.0) + lost
    want = [(1, d, "removed", 1, 0) for d in range(1, 11)] + [(2, 10, "removed", 1, 0), (2, 11, "added", 0, 1)]
    want += [(3, d, "changed", 2, 1) for d in range(1, 10)] + [(3, 10, "removed", 2, 0), (3, 11, "added", 0, 1)]
    assert delta(before, after) == sorted([*want, (9, 0, "added", 0, 1)])
    assert not given
    # On the 5th one hotel gave way to another, whose name and city are swapped.
    other = [r for r in before if (r[0], r[9]) != (1, 5)] + dated([(1, None, "a")], [5], 50.0)
    assert delta(before, other) == [(1, 5, "added", 0, 1), (1, 5, "removed", 1, 0)]
    assert given == [8]


def test_missing_weather_from_neighbours_regions_and_days(spark):
    """A made-up hotel at the 180° line, with a reading just across it."""
    hotels = spark.createDataFrame(
        [(1, "n", "FJ", "c", "a", 0.05, 179.95)],
        "id long, name string, country string, city string, address string, latitude float, longitude float",
    ).withColumn("geohash", geohash("latitude", "longitude", 4))
    nan = float("nan")
    rows = [(0.05, 179.5, 50.0, nan, 2016, 8, 1), (0.9, 179.5, 70.0, 20.0, 2016, 8, 1), (-60.0, 0.0, 1.0, 1.0, 2016, 8, 3)]
    got = {r.day: r for r in missing_weather_estimate(hotels, spark.createDataFrame(rows, READINGS)).collect()}
    assert (got[1].est_avgTempF, got[1].source_precision_f) == (50.0, 4)
    assert (got[1].est_avgTempC, got[1].source_precision_c) == (20.0, 3)
    assert (got[3].est_avgTempF, got[3].est_avgTempC, got[3].source_precision) == (50.0, 20.0, 0)


def test_bad_lines_go_to_the_quarantine_table(spark, sf001, scratch):
    audit = table_jobs.hotel_csv_line_audit(spark, sf001, f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == audit.where("status <> 'ok'").count() > 0
    assert bad.where("status = 'ok' OR line IS NULL").count() == 0
