from collections import Counter

from geoweave.operators.versions import merge_deliveries
from geoweave.plans import table_jobs

COLUMNS = ["name", "latitude"]
NAN = float("nan")
# Made-up deliveries: (file, line, id, name, latitude).
ROWS = [
    (None, None, 1, "a", 1.0), (None, None, 1, "b", None), (None, None, 2, None, NAN), (None, None, None, "x", 1.0),
    ("f1", 2, 1, "b", None), ("f1", 1, 1, "z", 9.0), ("f1", 1, 2, None, NAN),
    ("f2", 1, 2, "", NAN), ("f2", 1, 3, "new", 0.0), ("f2", 1, 3, "new", 0.0),
    ("f3", 1, 2, None, NAN), ("f3", 5, 3, "new", -0.0), ("f3", 1, 1, "B", None),
]
WANT = [
    (1, "b", "None", 1, None, "f3"), (1, "B", "None", 2, "f3", None),
    (2, None, "nan", 1, None, "f2"), (2, "", "nan", 2, "f2", "f3"), (2, None, "nan", 3, "f3", None),
    (3, "new", "0.0", 1, "f2", None),
]


def versions(df):
    return Counter((r.id, r.name, str(r.latitude), r.version, r.valid_from, r.valid_to) for r in df.collect())


def test_versions_are_the_same_however_deliveries_are_merged(spark):
    rows = spark.createDataFrame(ROWS, "src_file string, line_no int, id long, name string, latitude float")
    merge = lambda history, part: merge_deliveries(history, part, COLUMNS, order=("line_no",))
    assert versions(merge(None, rows)) == Counter(WANT)
    history = merge(None, rows.where("src_file IS NULL"))
    for file in ("f1", "f2", "f2", "f3"):
        history = merge(history, rows.where(f"src_file = '{file}'"))
    assert versions(history) == Counter(WANT)
    assert merge(None, rows.limit(0)).count() == 0


def test_hotel_versions_follow_each_other(spark, data_root):
    by_id = {}
    for r in table_jobs.hotel_version_history(spark, f"{data_root}/sf0.1").collect():
        by_id.setdefault(r.id, []).append(r)
    assert max(map(len, by_id.values())) > 1
    for rows in by_id.values():
        rows.sort(key=lambda r: r.version)
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [*(r.valid_from for r in rows[1:]), None]
