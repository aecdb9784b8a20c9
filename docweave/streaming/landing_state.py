"""Per-path state of landing files, merged one batch at a time.

State keeps, for every path, its current row (greatest time, then length,
then content in byte order) with its checks, and the set of its version
times. Merging is a max and a set union, so it is order-free and
idempotent: rows may arrive in any order and any number of batches, and an
older version arriving after a newer one never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.sources import landing
from docweave.sources.versioned import VersionedTable

STATE_SCHEMA = ("path string, cur struct<modification_time:timestamp,length:bigint,content:binary,"
                "ext:string,reason_rank:int>, mtimes array<timestamp>")
FILES_SCHEMA = "path string, modification_time timestamp, length bigint, ext string, versions int"
QUARANTINE_SCHEMA = "path string, modification_time timestamp, length bigint, rank int"


def state_table(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/state", ["path"], STATE_SCHEMA)


def batch_candidates(batch: DataFrame) -> DataFrame:
    """Per path of the batch: its best row and its version times."""
    checked = landing.with_checks(batch.dropDuplicates())
    return (checked.groupBy("path")
            .agg(F.max(F.struct("modification_time", "length", "content", "ext", "reason_rank")).alias("cur"),
                 F.collect_set("modification_time").alias("mtimes")))


def merge_batch(spark: SparkSession, batch: DataFrame, state: VersionedTable, version: int) -> DataFrame:
    """Merge a batch into the state (committed as ``version``) and return, per
    path of the batch: ``old`` and ``cur`` (current row before and after) and
    ``mtimes``. The merge reads only versions below ``version``, so a replay
    of the same batch gives the same answer."""
    cand = batch_candidates(batch)
    old = state.read_keys(spark, cand.select("path"), before=version) \
        .select("path", F.col("cur").alias("old"), F.col("mtimes").alias("old_mtimes"))
    merged = (cand.join(old, "path", "left")
              .select("path", "old",
                      F.when(F.col("old").isNull(), F.col("cur"))
                      .otherwise(F.greatest("old", "cur")).alias("cur"),
                      F.array_union(F.coalesce("old_mtimes", F.array().cast("array<timestamp>")),
                                    F.col("mtimes")).alias("mtimes")))
    out = f"{state.path}/_merge/v={version:012d}"
    merged.write.mode("overwrite").parquet(out)
    merged = spark.read.parquet(out)
    state.commit(merged.select("path", "cur", "mtimes"), merged.select("path"), version)
    return merged


def usable_files(merged: DataFrame) -> DataFrame:
    """Files-table rows of the merged paths whose current version is usable."""
    return merged.filter(F.col("cur.reason_rank") == 0).select(
        "path", "cur.modification_time", "cur.length", "cur.ext",
        F.size("mtimes").cast("int").alias("versions"))


def quarantine_candidates(batch: DataFrame) -> DataFrame:
    """Per (path, time) of the batch: earliest failing check and greatest
    failing length."""
    checked = landing.with_checks(batch.dropDuplicates()).filter(F.col("reason_rank") > 0)
    return (checked.groupBy("path", "modification_time")
            .agg(F.max("length").alias("length"), F.min("reason_rank").alias("rank")))
