"""Shared scratch space for materialised intermediate tables.

Intermediate results that must not be recomputed (resolver answers, the
small side of a join whose size decides the join strategy) are cut from
their lineage and stored under the folder the cluster names in
``spark.checkpoint.dir``, or under the warehouse folder where it names none.
All executors share these folders, so a stored table survives the loss of any
executor.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder: the checkpoint folder, else one in the session's warehouse.

    On a cluster, a warehouse on the machine's own disk can't be shared, so it is refused.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = context.getConf().get("spark.checkpoint.dir")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not configured and only_here(context.master, warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors reach; {warehouse} is on one machine")
        context.setCheckpointDir(configured or f"{warehouse}/_scratch")
    return context.getCheckpointDir()


def only_here(master: str, folder: str) -> bool:
    """Whether executors of this master could write to the folder without the others seeing it."""
    return not master.startswith("local") and folder.startswith("file:")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


_open = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end the tables that ``store`` writes inside this block.

    For work that repeats without end, such as the batches of a stream. Nothing
    that reads those tables may be used after the block.
    """
    outer, _open.paths = getattr(_open, "paths", None), []
    try:
        yield
    finally:
        paths, _open.paths = _open.paths, outer
        for path in paths:
            delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Successor:
    """A table that is written anew again and again; only its newest version stays.

    For iterations that read the version before while they write the next one.
    """

    def __init__(self, label: str):
        self.label, self.path = label, None

    def store(self, df: DataFrame) -> DataFrame:
        """Write the next version and remove the one before, which ``df`` may read."""
        spark, before = df.sparkSession, self.path
        self.path = scratch_path(spark, self.label)
        df.write.parquet(self.path)
        if before:
            delete_folder(spark, before)
        return spark.read.schema(df.schema).parquet(self.path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if getattr(_open, "paths", None) is not None:
        _open.paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a table in the shared folder.

    The stored Parquet table gives later plans real size statistics, and
    counting it reads only Parquet footers.
    """
    return store(df, "materialised")
