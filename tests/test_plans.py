"""Physical plans: native expressions, pruned scans, partial aggregation, broadcast joins."""

from geoweave.plans import table_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_average_is_native_pruned_and_partial(spark, sf001):
    plan = plan_text(table_jobs.daily_cell_average(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_avg" in plan
    assert "ReadSchema: struct<lat:double,lng:double,avg_tmpr_f:double,avg_tmpr_c:double,year:int,month:int,day:int>" in plan
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_hotel_filters_reach_the_scan(spark, sf001):
    plan = plan_text(table_jobs.filter_repairable(spark, sf001))
    assert "PushedFilters: [IsNotNull(id)" in plan


def test_join_broadcasts_the_checked_small_side(spark, sf001):
    df = table_jobs.hotel_weather_join(spark, sf001)
    df.count()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_dated_reads_prune_partitions(spark, sf001, scratch):
    import datetime as dt

    from geoweave.plans.etl import as_result
    from geoweave.schema import RESULT_SCHEMA
    from geoweave.sources.parquet import read_partitioned, write_partitioned

    folder = f"{scratch}/out"
    write_partitioned(as_result(table_jobs.hotel_weather_join(spark, sf001)), folder)
    df = read_partitioned(spark, folder, RESULT_SCHEMA, date_range=(dt.date(2016, 8, 10), dt.date(2016, 8, 16)))
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan
    partition_filter = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in partition_filter and "day" in partition_filter
    days = {(r.year, r.month, r.day) for r in df.select("year", "month", "day").distinct().collect()}
    assert days == {(2016, 8, d) for d in range(10, 17)}
