import math
import random
import re

import pytest
from pyspark.sql import functions as F

from geoweave.operators.similar import _cubes, closest_known, same_places
from geoweave.plans import table_jobs


def plain(text):
    return re.sub(r"\s+", " ", text.lower()).strip(" ")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slow_closest(keys, known, most):
    found = {}
    for key in {k for k in keys if k is not None}:
        near = min(((distance(plain(key), plain(k)), k) for k in known if k is not None), default=(most + 1, None))
        found[key] = near if near[0] <= most else (None, None)
    return found


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_closest_known_text_equals_comparing_all(spark, most):
    draw = random.Random(most)
    towns = ["Bad Ems, Germany", "Ulm, Germany", "Köln, Germany", "Paris, France"]
    # Made-up addresses, some misspelled on purpose.
    known = [f"{draw.choice(['Ring', 'Weg', 'Rue'])} {draw.randrange(30)}, {draw.choice(towns)}" for _ in range(150)]
    known += ["", "a", "ab", "ABC", "abc ", None, "🙂🙂", *towns, towns[0].upper()]

    def spoiled(text):
        text = list(text or "")
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.randrange(2)] = draw.choice(["", "x", " ", "é", "\t "])
        return "".join(text)

    keys = [spoiled(draw.choice(known)) for _ in range(200)] + [None, "", " ", "b", "abcd", "🙂", "nothing like it"]
    frame = lambda rows: spark.createDataFrame([(r, 1) for r in rows], "query string, edits int")
    rows = closest_known(frame(keys), frame(known), most_edits=most).collect()
    assert {r.query: (r.edits, r.known_query) for r in rows} == slow_closest(keys, known, most)
    assert len(rows) == len(set(keys) - {None})


def test_no_known_texts(spark):
    keys = spark.createDataFrame([("a",)], "query string")
    assert [tuple(r) for r in closest_known(keys, keys.limit(0)).collect()] == [("a", None, None)]
    assert closest_known(keys.limit(0), keys).count() == 0


def test_misses_get_the_position_of_the_closest_key(spark, data_root):
    tables = f"{data_root}/sf0.001"
    misses = {r.query for r in table_jobs.geocode_misses(spark, tables).collect()}
    known = [r.query for r in spark.read.parquet(f"{tables}/geocode_results.parquet").select("query").distinct().collect()]
    found = table_jobs.geocode_closest_known_key(spark, tables).collect()
    assert {r.query: (r.edits, r.known_query) for r in found} == slow_closest(misses, known, 2)
    assert all((r.lat is None) == (r.known_query is None) for r in found)


def apart(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, h)))


def slow_groups(rows):
    usable = [r for r in rows if r[1] and plain(r[1]) and None not in r[2:] and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    root = {r[0]: r[0] for r in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(usable):
        for b in usable[i + 1 :]:
            x, y = plain(a[1]), plain(b[1])
            s, t = ({n[i : i + 3] for i in range(len(n) - 2)} for n in (x, y))
            alike = x == y or s and t and 10 * len(s & t) >= 7 * len(s | t)
            if alike and apart(a[2:], b[2:]) <= 200:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    groups = {i: find(i) for i in root}
    return {(i, g, list(groups.values()).count(g)) for i, g in groups.items()}


def test_groups_equal_comparing_all(spark):
    draw = random.Random(9)
    names = ["Hotel Zur Post", "hotel  zur post ", "Hotel Zur Alten Post", "Hotel Zum Post", "Ibis", "ibis", "A", "a ", "Hotel Adler", None, " "]
    # Made-up hotels, close together around places at a pole and at the 180 degree line too.
    centres = [(50.0, 8.0), (0.0, 180.0), (0.0, -180.0), (90.0, 5.0), (50.0005, 8.0005)]
    rows = []
    for i in range(260):
        lat, lng = draw.choice(centres)
        lat, lng = (draw.choice([lat, lat - draw.random() / 300]), draw.choice([lng, lng - math.copysign(draw.random() / 300, lng)]))
        rows.append((i * 7 % 260, draw.choice(names), lat, lng))
    rows += [(1000, "Ibis", None, 8.0), (1001, "Ibis", float("nan"), 8.0), (1002, "Ibis", 91.0, 8.0), (1003, "Ibis", 91.0, 8.0)]
    places = spark.createDataFrame(rows, "id long, name string, latitude double, longitude double").withColumn("node", F.lit(0))
    assert {tuple(r) for r in same_places(places).collect()} == slow_groups(rows)
    assert same_places(places.limit(0)).count() == 0


def test_every_current_hotel_is_in_a_group(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = table_jobs.hotel_duplicate_groups(spark, tables).collect()
    current = table_jobs.hotel_version_history(spark, tables).where("valid_to IS NULL").select("id", "name", "latitude", "longitude")
    assert {tuple(r) for r in found} == slow_groups([tuple(r) for r in current.collect()])


def test_a_place_is_looked_for_in_eight_cubes_at_most(spark):
    draw = random.Random(6)
    # Made-up places, each with one about 190 metres to the north.
    rows = [(n, draw.uniform(-89, 89), draw.uniform(-180, 180)) for n in range(500)]
    places = spark.createDataFrame(rows, "id int, latitude double, longitude double")
    own, near = _cubes(200.0)
    around = places.select("id", *[cubes.alias(axis) for axis, cubes in near.items()]).collect()
    north = places.withColumn("latitude", F.col("latitude") + 0.0017).select("id", *[c.alias(a) for a, c in own.items()])
    found = {r.id: r for r in north.collect()}
    assert all(len(r[a]) <= 2 and found[r.id][a] in r[a] for r in around for a in own)
