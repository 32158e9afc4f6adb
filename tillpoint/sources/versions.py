"""Store data sets that change by whole versions.

A version names the Parquet folders that make up each table. New folders are written first, each
under a fresh name, and the version is committed by one small file that lists them all. Readers
only follow committed versions, so they see all tables of a version or none, and what an
interrupted run left behind is never read. Folders are shared between versions: a change that only
appends adds a folder to a table's list, and nothing is copied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillpoint.session import join_path


@dataclass(frozen=True)
class Version:
    """A committed state: its number, the folders of each table, and a note on how it came about."""

    number: int
    folders: dict[str, list[str]]
    note: object = None


class VersionedStore:
    """The versions under a folder. `note_type` is the type of the note kept with each version."""

    def __init__(self, spark: SparkSession, root: str, note_type: T.DataType | None = None):
        self.spark, self.root = spark, root
        self.schema = T.StructType([
            T.StructField("number", T.IntegerType()),
            T.StructField("folders", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
            T.StructField("note", note_type or T.StringType())])

    def commits(self) -> DataFrame:
        """One row per committed version."""
        try:
            return self.spark.read.schema(self.schema).parquet(join_path(self.root, "commits"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def newest(self) -> Version | None:
        row = self.commits().orderBy("number", ascending=False).first()
        return Version(row.number, row.folders, row.note) if row else None

    def write(self, name: str, df: DataFrame) -> str:
        """Writes a table, or a part of one, that belongs to no version yet; returns its folder."""
        folder = join_path(self.root, "tables", f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(folder)
        return folder

    def commit(self, version: Version) -> None:
        """Makes a version visible. Its one file appears when it is complete."""
        row = (version.number, version.folders, version.note)
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(join_path(self.root, "commits"))
