"""Day-partitioned Parquet: writing, committed reads and partition-pruned reads.

Writes lay out one folder per ``year=/month=/day=`` value. Rows with null
dates land in Spark's default partition and read back as nulls. Reads use
an explicit schema, so partition columns keep their integer type even when
a partition holds only nulls, and date filters prune folders before any
file is opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.schema import DATE_COLUMNS

SAVE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = tuple(DATE_COLUMNS),
    mode: str = "errorifexists",
    balance: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    The default mode refuses to write into an existing target. Spark sorts
    each task's rows by the partition columns, so a task writes one file per
    value it holds, one at a time. With ``balance`` the rows are first
    rebalanced on the partition columns (few files per folder, oversized
    values still split by adaptive execution); that costs a full shuffle of
    the output, worth it only when many small tasks would each write to many
    folders.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if balance:
        df = df.hint("rebalance", *by)
    df.write.mode(mode).option("compression", "zstd").partitionBy(*by).parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str] = tuple(DATE_COLUMNS),
    balance: bool = False,
) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Other partitions keep their files. A partition value with no rows in
    ``df`` is left as it is. ``balance`` as in ``write_partitioned``.
    """
    if balance:
        df = df.hint("rebalance", *by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*by)
        .parquet(path)
    )


def partition_path(path: str, by: Sequence[str], values: Sequence) -> str:
    """The folder that holds the rows of one combination of partition values."""
    named = ("__HIVE_DEFAULT_PARTITION__" if v is None else v for v in values)
    return "/".join([path.rstrip("/"), *(f"{c}={v}" for c, v in zip(by, named, strict=True))])


def partition_values(spark: SparkSession, path: str) -> list[str | None]:
    """The values that the next partition column has below ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    below = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in below if entry.isDirectory()]
    values = [n.split("=", 1)[1] for n in names if "=" in n and not n.startswith((".", "_"))]
    return [None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values]


def replace_partitions(
    df: DataFrame,
    path: str,
    values: Iterable[Sequence],
    by: Sequence[str] = tuple(DATE_COLUMNS),
    balance: bool = True,
) -> None:
    """Make the given partitions of ``path`` hold exactly the rows of ``df``.

    A partition that ``df`` has no rows for is overwritten with no rows. Other
    partitions keep their files. ``df`` must not read ``path``. ``balance`` as in
    ``write_partitioned``.
    """
    overwrite_partitions(df, path, by, balance=balance)
    filled = {tuple(r) for r in df.select(*by).distinct().collect()}
    for one in {tuple(v) for v in values} - filled:
        folder = partition_path(path, by, one)
        if path_exists(df.sparkSession, folder):
            df.drop(*by).limit(0).write.mode("overwrite").parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write job to ``path`` finished and committed (``_SUCCESS`` exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    dates: Iterable[dt.date] | None = None,
    date_range: tuple[dt.date, dt.date] | None = None,
    committed_only: bool = False,
) -> DataFrame:
    """Read a day-partitioned Parquet folder.

    ``dates`` (a set of days) or ``date_range`` (inclusive) become filters
    on the partition columns only, so Spark opens files of just those
    days; the null-date partition is then excluded. With
    ``committed_only`` a folder without a committed write reads as empty; a folder
    that does not exist is an error.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if committed_only and path_exists(spark, path) and not is_committed(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no committed output at {path}")
        return spark.createDataFrame([], schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    cond = date_condition(dates=dates, date_range=date_range)
    return df if cond is None else df.where(cond)


def as_ymd(day) -> tuple[int, int, int]:
    """A date, or a (year, month, day) tuple, as a tuple of ints."""
    if isinstance(day, dt.date):
        return day.year, day.month, day.day
    y, m, d = day
    return int(y), int(m), int(d)


def date_condition(
    dates: Iterable[dt.date] | None = None,
    date_range: tuple[dt.date, dt.date] | None = None,
    year: str = "year",
    month: str = "month",
    day: str = "day",
) -> Column | None:
    """A filter on the three calendar columns, usable as a partition filter."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    if dates is not None:
        cond = F.lit(False)
        for one in sorted({as_ymd(x) for x in dates}):
            cond = cond | ((y == one[0]) & (m == one[1]) & (d == one[2]))
        return cond
    if date_range is not None:
        lo, hi = date_range
        key = y * 10000 + m * 100 + d
        return key.between(lo.year * 10000 + lo.month * 100 + lo.day,
                           hi.year * 10000 + hi.month * 100 + hi.day)
    return None
