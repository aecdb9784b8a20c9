"""Keyed tables on plain Parquet with merge-on-read versions.

Parquet has no MERGE or transactions, so a keyed table is a folder of
versions. A commit writes the new rows of the keys it changes under
``data/v=<n>``, the changed keys under ``keys/v=<n>`` and, last, a marker
under ``_commits/v=<n>``. A reader takes, for every key, the newest committed
version that touched it and keeps that version's rows; a key touched with no
rows is deleted. Rows of untouched keys are never rewritten, a failed commit
is invisible (no marker) and its replay overwrites the same folders. Replaying
a commit that has its marker changes nothing, so readers never see it half-written.

``compact`` writes the current rows of every key as one new version and marks
it as the base: readers then skip every older version, so reading stays one
pass over the snapshot plus the versions committed after it. Older folders
are left in place for the operator to archive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions_in(spark: SparkSession, path: str) -> list[int]:
    """Version numbers recorded under ``path``; none if it does not exist.
    Any other failure to read is raised, as an unreadable table is not an empty one."""
    try:
        rows = spark.read.parquet(path).select("v").distinct().collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(int(r.v) for r in rows)


class VersionedTable:
    def __init__(self, path: str, keys: list[str], schema: str):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _commits(self, spark: SparkSession) -> list[int]:
        return _versions_in(spark, f"{self.path}/_commits")

    def versions(self, spark: SparkSession) -> list[int]:
        return self._commits(spark)

    def commit(self, rows: DataFrame, changed_keys: DataFrame, version: int) -> None:
        """Replace the rows of ``changed_keys`` with ``rows`` as ``version``,
        unless that version is committed already."""
        spark = rows.sparkSession
        if version in self._commits(spark):
            return
        v = f"v={version:012d}"
        rows.write.mode("overwrite").parquet(f"{self.path}/data/{v}")
        changed_keys.select(*self.keys).distinct().write.mode("overwrite").parquet(f"{self.path}/keys/{v}")
        spark.createDataFrame([(version,)], "version bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/_commits/{v}")

    def _base(self, spark: SparkSession, committed: list[int]) -> int:
        bases = [v for v in _versions_in(spark, f"{self.path}/_base") if v in committed]
        return max(bases) if bases else -1

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows: for each key, those of its newest committed
        version (only versions below ``before`` when it is given)."""
        committed = [v for v in self._commits(spark) if before is None or v < before]
        base = self._base(spark, committed)
        committed = [v for v in committed if v >= base]
        if not committed:
            return spark.createDataFrame([], self.schema)
        keys = (spark.read.parquet(f"{self.path}/keys").filter(F.col("v").isin(committed))
                .groupBy(*self.keys).agg(F.max("v").alias("v")))
        data = spark.read.schema(self.schema + ", v bigint").parquet(f"{self.path}/data") \
            .filter(F.col("v").isin(committed))
        cols = [c for c in data.columns if c != "v"]
        return data.join(keys, self.keys + ["v"], "left_semi").select(*cols)

    def read_keys(self, spark: SparkSession, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Current rows of the given keys only."""
        return self.read(spark, before).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def compact(self, spark: SparkSession, version: int | None = None) -> int:
        """Write the current rows as a snapshot version and make it the base."""
        version = self.next_version(spark) if version is None else version
        if version in self._commits(spark):
            return version
        current = self.read(spark, before=version)
        v = f"v={version:012d}"
        current.write.mode("overwrite").parquet(f"{self.path}/data/{v}")
        current.select(*self.keys).distinct().write.mode("overwrite").parquet(f"{self.path}/keys/{v}")
        spark.createDataFrame([(version,)], "version bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/_base/{v}")
        spark.createDataFrame([(version,)], "version bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/_commits/{v}")
        return version

    def next_version(self, spark: SparkSession) -> int:
        committed = self._commits(spark)
        return (committed[-1] + 1) if committed else 0
