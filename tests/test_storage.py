import os

import pytest

from geoweave.storage import Successor, only_here


def test_only_the_newest_version_stays(spark):
    table = Successor("versions")
    first = table.store(spark.range(3))
    before = table.path
    second = table.store(first.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    local = [p.removeprefix("file:") for p in (before, table.path)]
    assert [os.path.isdir(p) for p in local] == [False, True]


@pytest.mark.parametrize(
    "master, folder, expected",
    [
        ("local[8]", "file:/tmp/warehouse", False),
        ("yarn", "file:/home/user/spark-warehouse", True),
        ("spark://host:7077", "hdfs://names/warehouse", False),
    ],
)
def test_folders_of_one_machine_are_no_shared_folders(master, folder, expected):
    assert only_here(master, folder) == expected
