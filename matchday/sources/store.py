"""Versioned Parquet tables: whole-table replacement without half-written reads.

Each write goes to a new folder ``v=<n>`` below the table path; Spark marks it
with ``_SUCCESS`` when the job commits. Readers take the greatest committed
version, so a failed or running write is never read, and a job never overwrites
the folder it is reading. Old versions stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table at ``path`` whose contents are replaced by committing a new version."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions, ascending."""
        jvm, fs, root = self._fs(spark)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest(self, spark: SparkSession) -> int:
        """Number of the latest committed version, 0 if there is none."""
        return max(self.versions(spark), default=0)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest committed version, or the latest one below ``before``.

        A table with no committed version reads as empty.
        """
        versions = [v for v in self.versions(spark) if before is None or v < before]
        if not versions:
            return self.empty(spark)
        return spark.read.schema(self.schema).parquet(self.version_path(versions[-1]))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or rewrite ``version``) and return its number.

        Rewriting the same version with the same rows is how a replayed
        micro-batch stays harmless.
        """
        if version is None:
            versions = self.versions(df.sparkSession)
            version = versions[-1] + 1 if versions else 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return version


class PartedTable:
    """An append-only table made of committed parts ``part=<n>``.

    Each append writes a new part (or rewrites a given part, which keeps a
    replayed micro-batch harmless); readers see every committed part.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self._dirs = VersionedTable(path, schema)

    def parts(self, spark: SparkSession) -> list[int]:
        jvm, fs, root = self._dirs._fs(spark)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("part="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[5:]))
        return sorted(found)

    def part_path(self, part: int) -> str:
        return f"{self.path}/part={part:012d}"

    def read(self, spark: SparkSession, after: int = 0) -> DataFrame:
        """All committed parts, or those numbered above ``after``, which is how derived tables read what is new."""
        parts = [p for p in self.parts(spark) if p > after]
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self.part_path(p) for p in parts])

    def append(self, df: DataFrame, part: int | None = None) -> int:
        if part is None:
            parts = self.parts(df.sparkSession)
            part = parts[-1] + 1 if parts else 1
        df.write.mode("overwrite").parquet(self.part_path(part))
        return part


class MergedTable:
    """A table that takes in new rows without rewriting the stored ones.

    ``merge(stored, new)`` says how new rows change the table; it must give the same result in any order and when
    rows come again. An addition writes only its own rows as a part. Readers merge the latest base with the parts
    numbered above it, and a base is written anew only when ``fold`` is set or after ``parts_per_base`` parts.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame], parts_per_base: int = 50):
        self.base = VersionedTable(f"{path}/base", schema)
        self.parts = PartedTable(f"{path}/parts", schema)
        self.merge = merge
        self.parts_per_base = parts_per_base

    def read(self, spark: SparkSession) -> DataFrame:
        base = self.base.latest(spark)
        if any(part > base for part in self.parts.parts(spark)):
            return self.merge(self.base.read(spark), self.parts.read(spark, after=base))
        return self.base.read(spark)

    def add(self, new: DataFrame, fold: bool = False) -> int:
        """Take in ``new`` and return the number of the part or base that holds it."""
        spark = new.sparkSession
        base = self.base.latest(spark)
        number = max([base, *self.parts.parts(spark)]) + 1
        if fold or number - base >= self.parts_per_base:
            return self.base.commit(self.merge(self.read(spark), new), number)
        return self.parts.append(new, number)
