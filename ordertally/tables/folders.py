"""Outputs in plain file formats, for consumers that do not use this library."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertally.filesystem import HadoopDirectory
from ordertally.workspace import unique_name

FORMAT_OPTIONS = {"csv": {"header": "true"}, "json": {}, "parquet": {}}


class ExportFolder:
    """A directory of CSV, JSON or Parquet files at ``<root>/<format>``, updated by full refresh.

    Each refresh is written to a staging directory and swapped in by renaming, so old and new rows
    are never mixed. However, the directory is briefly missing between the two renames, and a read
    that spans a refresh fails. The export from a previous run is kept under ``<root>/_copies``.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str, schema: StructType | str
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {list(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self.file_format = file_format
        self.schema = schema
        self._own_copy: str | None = None

    def refresh(self, df: DataFrame) -> None:
        staging_dir = f"_copies/{unique_name(self.file_format)}"
        writer = df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.save(self.folder / staging_dir)
        if self.folder.exists(self.file_format):
            backup_dir = (
                self._own_copy
                or f"_copies/{unique_name('earlier_' + self.file_format)}"
            )
            self.folder.move(self.file_format, backup_dir)
        self.folder.move(staging_dir, self.file_format)
        if self._own_copy:
            self.folder.remove(self._own_copy)
        self._own_copy = staging_dir

    def read(self) -> DataFrame:
        paths = (
            [self.folder / self.file_format]
            if self.folder.exists(self.file_format)
            else []
        )
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.options(**FORMAT_OPTIONS[self.file_format]).load(paths)


class SinkTable:
    """A Parquet table that Spark's built-in file sink appends to, exactly once per batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, name: str | None
    ):
        self.spark = spark
        self.schema = schema
        self.folder = HadoopDirectory(spark, path)
        self.name = name

    def verify(self) -> None:
        """Raise if the table name points to another location, where Spark would write instead."""
        if self.name and self.spark.catalog.tableExists(self.name):
            metadata = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
            ).first()[0]
            location = json.loads(metadata).get("location")
            if (
                location is None
                or HadoopDirectory(self.spark, location).path != self.folder.path
            ):
                raise ValueError(f"the name {self.name} belongs to another table")

    def read(self) -> DataFrame:
        if self.name is None:
            return self.spark.read.schema(self.schema).parquet(self.folder.path)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
