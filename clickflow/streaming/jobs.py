"""Structured Streaming versions of the ingest, encode, count and score jobs.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point:

* Row-to-row jobs (repack, parse, encode, score) write through Spark's file
  sink, whose commit log makes each micro-batch land exactly once; rows go to
  the partition of their own day or date, so a late file lands in its day.
* Running counts keep their state in Spark's state store (checkpointed), on the
  executors' disks, so that memory does not grow with the number of keys.  They write each micro-batch's updated counts into a folder named after the
  batch id, replacing it on a replay; reading takes each key's value from the
  newest batch.

``run_until_caught_up`` processes everything that has landed and stops,
which is how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.parsing import parse_count
from clickflow.operators.dictionary import unpivot_keys
from clickflow.operators.logs import parse_logs, repack_lines
from clickflow.sources.tables import LOG_LINES_SCHEMA
from clickflow.spec import DEFAULT_SPEC, FeatureSpec


_STATE = "spark.sql.streaming.stateStore"
# State on disk; counting its rows would cost another lookup for every update.
DISK_STATE = {
    f"{_STATE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for streams started inside; the session has its own again afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_landing(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest first.

    With a ``pattern``, only files of matching names and all files in folders of matching
    names, so that a table can be one file or a folder of files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern is None:
        return reader.parquet(folder)
    # Partition columns of such folders are found below the base path.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{pattern}")


def run_until_caught_up(writer) -> StreamingQuery:
    """Start a stream, process all landed files, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def to_partitioned_files(stream: DataFrame, target: str, checkpoint: str,
                         partition_col: str):
    """Exactly-once Parquet file sink, partitioned by ``partition_col``."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .partitionBy(partition_col).option("path", target))


def stream_repack(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  pattern: str | None = None, files_per_batch: int | None = None,
                  spec: FeatureSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Repack landed raw lines continuously into the day-partitioned log."""
    lines = read_landing(spark, landing, LOG_LINES_SCHEMA, pattern, files_per_batch)
    return run_until_caught_up(
        to_partitioned_files(repack_lines(lines, spec), target, checkpoint, spec.day_col))


def stream_parse(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 pattern: str | None = None, files_per_batch: int | None = None,
                 spec: FeatureSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Parse repacked rows continuously into the date-partitioned typed log."""
    raw = read_landing(spark, landing, spec.raw_schema(), pattern, files_per_batch)
    return run_until_caught_up(
        to_partitioned_files(parse_logs(raw, spec), target, checkpoint, spec.date_col))


def stream_map(spark: SparkSession, landing: str, schema, transform: Callable,
               target: str, checkpoint: str, partition_col: str = "date",
               pattern: str | None = None,
               files_per_batch: int | None = None) -> StreamingQuery:
    """Apply a row-preserving transform to landed files continuously.

    ``transform`` maps the streaming DataFrame; stream-static joins against
    fixed tables (a dictionary, embedding vectors) are allowed in it.
    """
    rows = read_landing(spark, landing, schema, pattern, files_per_batch)
    return run_until_caught_up(
        to_partitioned_files(transform(rows), target, checkpoint, partition_col))


def _write_updates(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites the same folder, so nothing is counted twice.
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id:012d}")
    return write


def stream_running_counts(aggregated: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep a streaming aggregate's latest values in ``target``, batch by batch.

    A checkpoint goes on with the kind of state store that it was begun with.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_updates(target)))
    with session_settings(aggregated.sparkSession, DISK_STATE):
        return run_until_caught_up(writer)


def latest_values(spark: SparkSession, target: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's row from the newest batch that updated it."""
    updates = spark.read.schema(f"{schema}, batch bigint").parquet(target)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (updates.withColumn("__n", F.row_number().over(newest))
            .where(F.col("__n") == 1).drop("__n", "batch"))


def key_count_updates(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Running count of every non-NULL key per feature (a stateful aggregate)."""
    return (unpivot_keys(typed, spec.sparse)
            .groupBy("feature", "key").agg(F.count(F.lit(1)).alias("frequency")))


def day_click_updates(lines: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Running rows, labelled rows and clicks per day label of landed lines."""
    raw = repack_lines(lines, spec)
    label = parse_count(spec.raw_columns[0])
    return raw.groupBy(spec.day_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count(label).alias("labelled"),
        F.count(F.when(label == 1, 1)).alias("clicks"))
