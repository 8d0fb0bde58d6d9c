"""A day-partitioned table that grows by small deliveries and is merged from time to time.

Late readings belong to old days, so every delivery adds a small file to many day
folders. ``DeliveryTable.merge`` writes each folder's rows anew into as few files as
possible. Readers are not disturbed: each delivery or merge writes new folders beside
the old ones, one per day, and counts only once a list of the valid folders, the next
version, is committed. A reader takes the newest committed list. A step that was stopped
has no list, so it is invisible, and the next step writes over what it left.

One job at a time may write to a table; any number may read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators.joins import left_join_by_key
from geoweave.schema import DATE_COLUMNS
from geoweave.sources.parquet import is_committed, partition_path, partition_values
from geoweave.storage import delete_folder, materialise

FOLDER = [*DATE_COLUMNS, "_part"]
FOLDER_DDL = "year INT, month INT, day INT, _part INT"


def _sizes(rows: DataFrame) -> DataFrame:
    """Rows per data file, which Spark takes from the files' footers."""
    return materialise(rows.groupBy(*DATE_COLUMNS, "_file").agg(F.count("*").alias("_rows")))


class DeliveryTable:
    """Rows with the columns of ``schema``, the day columns included, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.schema = spark, schema
        self.rows, self.versions = f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/versions"
        self._made: set[tuple] = set()

    def _valid(self) -> tuple[int, set[tuple]]:
        """The newest version and its folders: days, bounded by the calendar, with their unmerged deliveries."""
        for number in sorted(map(int, partition_values(self.spark, self.versions)), reverse=True):
            folder = f"{self.versions}/version={number}"
            if is_committed(self.spark, folder):
                return number, {tuple(r) for r in self.spark.read.schema(FOLDER_DDL).parquet(folder).collect()}
        return -1, set()

    def _commit(self, number: int, folders: set[tuple]) -> None:
        listed = self.spark.createDataFrame(sorted(folders, key=str), FOLDER_DDL)
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.versions}/version={number}")

    def _read(self, folders: set[tuple], *more: Column) -> DataFrame:
        if not folders:
            nothing = T.StructType([*self.schema, T.StructField("_file", T.StringType()), T.StructField("_at", T.LongType())])
            return self.spark.createDataFrame([], nothing).select(*self.schema.names, *(["_file", "_at"] if more else []))
        paths = [partition_path(self.rows, FOLDER, f) for f in sorted(folders, key=str)]
        schema = T.StructType([*self.schema, T.StructField("_part", T.IntegerType())])
        return self.spark.read.schema(schema).option("basePath", self.rows).parquet(*paths).select(*self.schema.names, *more)

    def _write(self, rows: DataFrame, together: list[str], most: int = 0) -> set[tuple]:
        """Write rows to the folders of their day and ``_part``; those of equal ``together`` share a file."""
        folders = {tuple(r) for r in rows.select(*FOLDER).distinct().collect()}
        (
            rows.repartition(*together)
            .select(*self.schema.names, "_part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", most)
            .partitionBy(*FOLDER)
            .parquet(self.rows)
        )
        self._made |= folders
        return folders

    def read(self) -> DataFrame:
        """All rows delivered so far, each exactly once."""
        return self._read(self._valid()[1])

    def add(self, rows: DataFrame, delivery: Column | None = None) -> None:
        """Take in a delivery: one more file in every day folder that it has rows for.

        To catch up on many deliveries at once, ``delivery`` tells which one a row came
        with. They are numbered in ascending order, nulls first; there must be few enough
        to list, such as one a day.
        """
        last, folders = self._valid()
        part, number = F.lit(last + 1), last + 1
        if delivery is not None:
            keys = sorted(r[0] for r in rows.select(delivery).distinct().collect() if r[0] is not None)
            if keys:
                place = F.coalesce(F.array_position(F.array(*map(F.lit, keys)), delivery), F.lit(0))
                part, number = (F.lit(last + 1) + place).cast("int"), last + 1 + len(keys)
        added = self._write(rows.withColumn("_part", part), FOLDER)
        self._commit(number, folders | added)

    def _placed(self, folders: set[tuple]) -> DataFrame:
        """Rows with their file and their place in it."""
        return self._read(folders, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))

    def merge(self, most: int = 10_000_000) -> DataFrame:
        """Merge the files of every day into as few as possible with at most ``most`` rows each.

        Days that have no more files than they need are left as they are. Returns
        (year, month, day, readings, files_before, files_after) for every day.
        """
        last, folders = self._valid()
        rows = self._placed(folders)
        files = _sizes(rows)
        count = [F.sum("_rows").alias("readings"), F.count("*").alias("files")]
        before = files.groupBy(*DATE_COLUMNS).agg(*count)
        scattered = {tuple(r) for r in before.where(F.col("files") > F.ceil(F.col("readings") / most)).select(*DATE_COLUMNS).collect()}
        if scattered:
            old = {f for f in folders if f[:3] in scattered}
            # A row's place among all rows of its day, without sorting them: that of its file, and its own in there.
            until = F.sum("_rows").over(Window.partitionBy(*DATE_COLUMNS).orderBy("_file"))
            starts = files.select("_file", (until - F.col("_rows")).alias("_start"))
            # Spark lists folders one by one, so they are listed again only to leave some out.
            rows = rows if old == folders else self._placed(old)
            placed = left_join_by_key(rows, starts, "_file").withColumns(
                {"_piece": F.floor((F.col("_start") + F.col("_at")) / most), "_part": F.lit(last + 1)}
            )
            folders = (folders - old) | self._write(placed, [*DATE_COLUMNS, "_piece"], most)
            self._commit(last + 1, folders)
        after = _sizes(self._placed(folders)).groupBy(*DATE_COLUMNS).agg(*count) if scattered else before
        both = before.withColumn("_before", F.lit(True)).unionByName(after.withColumn("_before", F.lit(False)))
        return both.groupBy(*DATE_COLUMNS).agg(
            F.max(F.when(~F.col("_before"), F.col("readings"))).alias("readings"),
            F.max(F.when(F.col("_before"), F.col("files"))).alias("files_before"),
            F.max(F.when(~F.col("_before"), F.col("files"))).alias("files_after"),
        )

    def remove_replaced(self) -> None:
        """Remove the folders that a merge has replaced, once no reader that began before it is left.

        Only folders that this object wrote are removed; those of earlier runs stay.
        """
        replaced = self._made - self._valid()[1]
        for folder in replaced:
            delete_folder(self.spark, partition_path(self.rows, FOLDER, folder))
        self._made -= replaced
