from collections import Counter

from pyspark.sql import functions as F

from geoweave.operators import cells
from geoweave.operators.cells import join_by_cell, join_by_cell_and_day
from geoweave.operators.joins import left_join_by_key, salted_left_join


def test_salted_join_equals_broadcast_join(spark):
    # A hot key holding most rows, repeated rows, null keys and a key without partners.
    left_rows = [("hot", i % 3) for i in range(300)] + [("cold", 1), ("cold", 1), (None, 7), ("lonely", 2)]
    right_rows = [("hot", d) for d in range(5)] + [("cold", 10), ("cold", 11), (None, 99)]
    left = spark.createDataFrame(left_rows, "k string, v int")
    right = spark.createDataFrame(right_rows, "k string, day int")
    plain = left_join_by_key(left, right, "k")
    salted = salted_left_join(left, right, "k", split_rows=20)
    forced = left_join_by_key(left, right, "k", broadcast_rows=0, split_rows=20)
    expect = Counter()
    for k, v in left_rows:
        days = [d for rk, d in right_rows if k is not None and rk == k]
        for d in days or [None]:
            expect[(k, v, d)] += 1
    for df in (plain, salted, forced):
        assert df.columns == ["k", "v", "day"]
        assert Counter(tuple(r) for r in df.collect()) == expect


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    left = spark.range(4000).select(F.lit("hot").alias("k"), F.col("id"))
    right = spark.createDataFrame([("hot", 1)], "k string, day int")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        salted = salted_left_join(left, right, "k", split_rows=500)
        per_task = salted.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert sum(r["count"] for r in per_task) == 4000
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 4000


def test_byte_limit_also_decides(spark):
    from geoweave.operators.joins import measured_size

    right = spark.createDataFrame([("k", "x" * 1000), ("j", None)], "k string, text string")
    rows, size = measured_size(right)
    assert rows == 2 and size >= 1000 + 1 + 1
    left = spark.createDataFrame([("k", 1), ("j", 2), (None, 3)], "k string, v int")
    small_bytes = left_join_by_key(left, right, "k", broadcast_bytes=10)
    assert sorted((r.k or "", r.v, r.text is not None) for r in small_bytes.collect()) == [
        ("", 3, False), ("j", 2, False), ("k", 1, True)
    ]


def test_arrays_count_towards_the_broadcast_limit(spark):
    from geoweave.operators.joins import measured_size

    days = spark.range(10).select("id", F.sequence(F.lit(1), F.lit(10_000)).alias("days"))
    assert measured_size(days)[1] > 10 * 10_000 * 4


def test_salts_do_not_depend_on_row_order(spark):
    from geoweave.operators.joins import _salt

    rows = spark.range(1000).select("id", F.lit("hot").alias("k"))
    salted = [
        {r.id: r.s for r in df.withColumn("s", _salt(df, F.lit(16))).collect()}
        for df in (rows, rows.repartition(5).orderBy(F.desc("id")))
    ]
    assert salted[0] == salted[1] and len(set(salted[0].values())) == 16


def test_null_keys_of_a_stream_spread_over_tasks(spark, scratch):
    spark.range(4000).select(F.lit(None).cast("string").alias("k"), "id").write.parquet(f"{scratch}/in")
    right = spark.createDataFrame([("a", 1)], "k string, day int")
    stream = spark.readStream.schema("k string, id long").parquet(f"{scratch}/in")
    joined = left_join_by_key(stream, right, "k", broadcast_rows=0)
    tasks = []

    def count(batch, _):
        tasks.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())

    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        joined.writeStream.foreachBatch(count).option("checkpointLocation", f"{scratch}/c").trigger(
            availableNow=True
        ).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 4000 and len(tasks) > 1 and max(tasks) < 2000


def test_rows_dealt_out_by_day_are_those_of_the_join_by_cell(spark):
    # Made-up hotels, one in a cell without readings and one without a cell; one day has no date.
    hotels = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "none"), (4, None)], "id int, geohash string")
    days = [(c, 2016, 8, d, float(d), None) for c in ("a", "b") for d in range(1, 32)] + [("a", None, None, None, 1.0, 2.0)]
    daily = spark.createDataFrame(
        [*days, (None, 2016, 8, 1, 0.0, 0.0)], "geohash string, year int, month int, day int, avgTempF double, avgTempC double"
    )
    for limit in ({}, {"broadcast_rows": 0, "split_rows": 10}):
        by_day, plain = join_by_cell_and_day(hotels, daily, **limit), join_by_cell(hotels, daily)
        assert by_day.columns == plain.columns
        assert sorted(map(str, by_day.collect())) == sorted(map(str, plain.collect()))


def test_no_task_makes_many_more_rows_than_others_for_a_table_by_day(spark, monkeypatch):
    # Made-up hotels: most lie in one cell, and every day of two months has readings.
    monkeypatch.setattr(cells, "TASK_ROWS", 100)
    hotels = spark.createDataFrame([(i, "a" if i % 10 else "b") for i in range(100)], "id int, geohash string")
    days = [(c, 2016, m, d, 1.0, 2.0) for c in ("a", "b") for m in (7, 8) for d in range(1, 32)]
    daily = spark.createDataFrame(days, "geohash string, year int, month int, day int, avgTempF double, avgTempC double")
    tasks = Counter(r[0] for r in join_by_cell_and_day(hotels, daily).select(F.spark_partition_id()).collect())
    assert sum(tasks.values()) == 6200 and max(tasks.values()) <= 300
