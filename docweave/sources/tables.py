"""Reading the input tables of a data folder and writing stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, for tables where rows equal in the key are copies.

    A retried append writes the same row twice; the copies are identical, so
    which one survives does not matter. The hash aggregate behind
    ``dropDuplicates`` removes copies inside each task before the shuffle.
    """
    return df.dropDuplicates([key])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                merge_schema: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``merge_schema`` lets an append carry columns the table does not have
    yet; readers then see the union of both schemas (see ``read_merged``).
    """
    writer = df.write.mode(mode)
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files may have different, compatible schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)
