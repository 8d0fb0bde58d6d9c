import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoweave.functions.geohash import GEOHASH_ALPHABET, geohash, geohash_bounds


def bisect(lat, lng, precision):
    """Independent textbook encoder: halve the ranges, longitude first."""
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
        return None
    if not (-90 <= lat <= 90 and -180 <= lng <= 180):
        return None
    lo, hi = [-90.0, -180.0], [90.0, 180.0]
    bits, lon_turn = [], True
    for _ in range(5 * precision):
        k, v = (1, lng) if lon_turn else (0, lat)
        mid = (lo[k] + hi[k]) / 2
        if v >= mid:
            bits.append(1)
            lo[k] = mid
        else:
            bits.append(0)
            hi[k] = mid
        lon_turn = not lon_turn
    return "".join(
        GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5)
    )


def encode(spark, points, precision, cast_float=False):
    df = spark.createDataFrame(points, "lat double, lng double")
    lat = F.col("lat").cast("float") if cast_float else F.col("lat")
    return [r[0] for r in df.select(geohash(lat, "lng", precision)).collect()]


def test_published_vectors(spark):
    assert encode(spark, [(57.64911, 10.40744)], 11) == ["u4pruydqqvj"]
    assert encode(spark, [(42.6, -5.6)], 5) == ["ezs42"]


def test_edges_and_clamps(spark):
    pts = [(0.0, 0.0), (-1e-20, -1e-20), (90.0, 180.0), (-90.0, -180.0)]
    assert encode(spark, pts, 4) == ["s000", "7zzz", "zzzz", "0000"]


def test_float_widening_moves_a_point_across_an_edge(spark):
    assert encode(spark, [(44.999999, 10.0)], 4) == ["spzp"]
    assert encode(spark, [(44.999999, 10.0)], 4, cast_float=True) == ["u0p0"]


def test_invalid_points_give_null(spark):
    pts = [(None, 1.0), (float("nan"), 1.0), (91.0, 1.0), (float("inf"), 1.0), (1.0, 200.0), (-95.0, 1.0)]
    assert encode(spark, pts, 4) == [None] * len(pts)


def test_invalid_points_can_raise(spark):
    df = spark.createDataFrame([(91.0, 1.0)], "lat double, lng double")
    try:
        df.select(geohash("lat", "lng", 4, on_invalid="error")).collect()
    except Exception as exc:
        assert "out of range" in str(exc)
    else:
        raise AssertionError("expected an error")


def test_edge_neighbours_match_bisection(spark):
    pts = []
    for p in (1, 4, 5, 12):
        nx, ny = (5 * p + 1) // 2, 5 * p // 2
        for i in range(0, 2**ny, max(1, 2**ny // 40)):
            for j in range(0, 2**nx, max(1, 2**nx // 40)):
                la, ln = i * 180 / 2**ny - 90, j * 360 / 2**nx - 180
                pts += [(la, ln), (math.nextafter(la, -100), math.nextafter(ln, -200))]
    for p in (1, 4, 5, 12):
        assert encode(spark, pts, p) == [bisect(a, b, p) for a, b in pts]


coords = st.tuples(
    st.floats(min_value=-91, max_value=91) | st.just(float("nan")),
    st.floats(min_value=-181, max_value=181) | st.just(float("nan")),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(coords, min_size=1, max_size=200), st.integers(min_value=1, max_value=12))
def test_matches_bisection(spark, points, precision):
    assert encode(spark, points, precision) == [bisect(a, b, precision) for a, b in points]


def test_shorter_cells_are_prefixes(spark):
    df = spark.range(2000).select(
        ((F.rand(3) * 180) - 90).alias("lat"), ((F.rand(4) * 360) - 180).alias("lng")
    )
    cells = df.select(*[geohash("lat", "lng", p).alias(f"p{p}") for p in range(1, 13)]).collect()
    for row in cells:
        for p in range(1, 12):
            assert row[f"p{p + 1}"].startswith(row[f"p{p}"])


def test_bounds_round_trip(spark):
    df = spark.range(500).select(
        ((F.rand(5) * 180) - 90).alias("lat"), ((F.rand(6) * 360) - 180).alias("lng")
    )
    for p in (1, 4, 7):
        b = df.select(geohash("lat", "lng", p).alias("g"), "lat", "lng").select(
            "g", "lat", "lng", geohash_bounds("g", p).alias("b")
        )
        rows = b.select(
            "g", "lat", "lng", "b.*", geohash("b.centre_lat", "b.centre_lng", p).alias("back")
        ).collect()
        for r in rows:
            assert r.back == r.g
            assert r.lat_min <= r.lat <= r.lat_max and r.lng_min <= r.lng <= r.lng_max
    bad = spark.createDataFrame([("a000",), ("s00",), (None,)], "g string")
    assert [r[0] for r in bad.select(geohash_bounds("g", 4)).collect()] == [None, None, None]


def test_neighbours_touch_the_cell(spark):
    from geoweave.functions.geohash import geohash_neighbours

    df = spark.createDataFrame(
        [(48.1, 11.5), (0.0, 179.9), (89.95, 0.0), (-33.9, 151.2)], "lat double, lng double"
    ).select(geohash("lat", "lng", 4).alias("g"))
    rows = df.select("g", geohash_neighbours("g", 4).alias("n"), geohash_bounds("g", 4).alias("b")).collect()
    h, w = 180 / 2**10, 360 / 2**10
    for r in rows:
        expected = set()
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                if dx == dy == 0:
                    continue
                lat = r.b.centre_lat + dy * h
                lng = (r.b.centre_lng + dx * w + 180) % 360 - 180
                if -90 < lat < 90:
                    expected.add(bisect(lat, lng, 4))
        assert set(r.n) == expected and r.g not in r.n
    assert len(rows[2].n) == 5


def test_numeric_code_round_trips_to_the_geohash(spark):
    from geoweave.functions.geohash import geohash_code, geohash_from_code

    df = spark.range(3000).select(
        ((F.rand(11) * 190) - 95).alias("lat"), ((F.rand(12) * 370) - 185).alias("lng")
    ).union(spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (90.0, 180.0)], "lat double, lng double"))
    for p in (1, 4, 7, 12):
        rows = df.select(
            geohash("lat", "lng", p).alias("a"), geohash_from_code(geohash_code("lat", "lng", p), p).alias("b")
        ).collect()
        assert all(r.a == r.b for r in rows)
        assert any(r.a is None for r in rows) and any(r.a is not None for r in rows)
