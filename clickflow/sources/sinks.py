"""Writers for partitioned tables.

Partitioned sinks always overwrite dynamically: a write replaces only the
partitions present in the written rows and keeps every other partition, so a
rerun of one day or one feature never deletes the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def spread_over_files(df: DataFrame, partition_col: str, files: int | None) -> DataFrame:
    """Arrange rows so each value of ``partition_col`` lands in at most ``files`` files.

    Rows are hashed on ``(partition value, row hash mod files)``, so one
    partition value reaches at most ``files`` write tasks and each task writes
    one file per value it holds.  With ``files=None`` Spark's adaptive
    rebalance sizes the write tasks instead and splits hot partitions.
    """
    if files is None:
        return df.hint("rebalance", partition_col)
    if files < 1:
        raise ValueError("files must be at least 1")
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files))
    return df.repartition(F.col(partition_col), slot)


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      mode: str = "overwrite", files: int | None = 10,
                      sort_cols: list[str] | None = None) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only written partitions."""
    out = spread_over_files(df, partition_col, files)
    if sort_cols:
        out = out.sortWithinPartitions(partition_col, *sort_cols)
    (out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))


def write_one_partition(df: DataFrame, path: str, partition_col: str, value: str,
                        files: int | None = None) -> None:
    """Replace one partition with ``df``, whose rows all belong to it, also if there are none."""
    rows = df.drop(partition_col)
    rows = rows.hint("rebalance") if files is None else rows.repartition(files)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: Sequence[str],
                       files: int | None = None, sort_cols: list[str] | None = None) -> None:
    """Replace the listed partitions with the rows of ``df`` that belong to them.

    A listed partition that has no rows any more ends up empty; others are not touched.
    Which ones have rows is counted while they are written, not in another pass.
    """
    if not values:
        return
    own = F.col(partition_col).cast("string")
    written = Observation()
    rows = df.where(own.isin(list(values))).observe(
        written, *[F.count(F.when(own == v, 1)).alias(v) for v in values])
    write_partitioned(rows, path, partition_col, files=files, sort_cols=sort_cols)
    gone = {v for v in values if not written.get[v]}
    for value in gone.intersection(existing_partition_values(df.sparkSession, path,
                                                             partition_col)):
        write_one_partition(df.limit(0), path, partition_col, value)


def write_whole_table(df: DataFrame, path: str, partition_col: str,
                      files: int | None = None) -> None:
    """Replace a partitioned table, partitions that ``df`` has no rows for included."""
    (spread_over_files(df, partition_col, files).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned Parquet table, replacing it by default."""
    df.write.mode(mode).parquet(path)


def existing_partition_values(spark: SparkSession, path: str, partition_col: str,
                              schema=None) -> list[str]:
    """Distinct partition values already present in a table (empty if absent).

    The list is bounded by the number of partitions, not by the data.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    prefix = f"{partition_col}="
    values = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return sorted(values)


def sync_partitions(spark: SparkSession, source: DataFrame, target_path: str,
                    partition_col: str = "day", present: list[str] | None = None) -> DataFrame:
    """Append to ``target_path`` only the source partitions the target lacks.

    Partitions already in the target are neither read from the source (the
    filter prunes them at the scan) nor rewritten, and neither are those that
    ``present`` adds.  Returns the appended rows
    as a lazy DataFrame over the source; a second run appends nothing.
    """
    stored = existing_partition_values(spark, target_path, partition_col)
    present = sorted({*stored, *(present or [])})
    missing = source.where(~F.col(partition_col).isin(present)) if present else source
    (missing.write.mode("append")
        .partitionBy(partition_col)
        .parquet(target_path))
    return missing
