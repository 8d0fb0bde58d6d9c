import os

import pytest
from pyspark.sql import functions as F
from test_streaming import batch_rows

from geoweave.sources import deliveries
from geoweave.sources.deliveries import DeliveryTable

SCHEMA = "lat double, year int, month int, day int, came int"


@pytest.fixture
def rows(spark):
    """Made-up readings of three days and one without a date, in five deliveries; nulls, NaN and repeats."""
    made = [(float(i % 7), 2016, 8, 1 + i % 3, i % 5) for i in range(60)]
    made += [(None, 2016, 8, 1, 0), (float("nan"), 2016, 8, 1, 0), (1.0, None, None, None, 2), (2.0, 2016, 9, 1, 4)]
    return spark.createDataFrame(made, SCHEMA)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merging_keeps_every_row(spark, scratch, rows):
    table = DeliveryTable(spark, scratch, rows.schema)
    assert table.read().count() == 0 and table.merge().count() == 0
    for one in range(5):
        table.add(rows.where(F.col("came") == one))
        assert batch_rows(table.read()) == batch_rows(rows.where(F.col("came") <= one))
    reader = table.read()
    report = {tuple(r)[:3]: tuple(r)[3:] for r in table.merge(most=8).collect()}
    assert report == {
        (2016, 8, 1): (22, 5, 3), (2016, 8, 2): (20, 5, 3), (2016, 8, 3): (20, 5, 3),
        (2016, 9, 1): (1, 1, 1), (None, None, None): (1, 1, 1),
    }
    assert batch_rows(reader) == batch_rows(table.read()) == batch_rows(rows)
    sizes = table.read().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes == 8
    table.remove_replaced()
    left = files(f"{scratch}/rows")
    assert len(left) == 11
    again = DeliveryTable(spark, scratch, rows.schema)
    assert {r.files_before - r.files_after for r in again.merge(most=8).collect()} == {0}
    again.remove_replaced()
    assert files(f"{scratch}/rows") == left and batch_rows(again.read()) == batch_rows(rows)


def test_a_backlog_equals_deliveries_one_by_one(spark, scratch, rows):
    table = DeliveryTable(spark, scratch, rows.schema)
    table.add(rows, F.col("came"))
    assert {tuple(r)[3:5] for r in table.merge().where("month = 8").collect()} == {(22, 5), (20, 5)}
    assert batch_rows(table.read()) == batch_rows(rows)


@pytest.mark.parametrize("step", ["add", "merge"])
def test_a_stopped_step_is_invisible_and_can_be_repeated(spark, scratch, rows, monkeypatch, step):
    table = DeliveryTable(spark, scratch, rows.schema)
    table.add(rows.where("came < 3"), F.col("came"))
    before = batch_rows(table.read())

    def stop(*_):
        raise RuntimeError("stopped before the new version was committed")

    monkeypatch.setattr(deliveries.DeliveryTable, "_commit", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        table.merge() if step == "merge" else table.add(rows.where("came >= 3"))
    monkeypatch.undo()
    table = DeliveryTable(spark, scratch, rows.schema)
    assert batch_rows(table.read()) == before
    table.add(rows.where("came >= 3"))
    table.merge()
    assert batch_rows(table.read()) == batch_rows(rows)
