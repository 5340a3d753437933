"""Helpers for exactly-once streaming writes to tables and for replaying stored tables as file streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from martsmith.session import map_concurrently
from martsmith.sources.files import Folder
from martsmith.sources.formats import FileFormat
from martsmith.sources.scratch import create_scratch_folder
from martsmith.sources.tables import Store, Table

# A backlog is processed in micro-batches of at most this many bytes per source.
MAX_BYTES_PER_TRIGGER = 256 * 1024**3
# By default Spark ignores files over a week older than the newest one, which would skip restored or backfilled files.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, file_format: FileFormat, schema: str
) -> DataFrame:
    """Stream files recursively from a directory with an explicit schema, regardless of file age."""
    reader = file_format.stream_reader(spark, schema).option("maxFileAge", MAX_FILE_AGE)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER
    ).load(path)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_store: Store,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its batch ID.

    The query triggers every ``trigger_interval``. If that is unset, it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_store.path}/progress").start()


def is_increment_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's latest commit has the metadata ``increment=batch_id``.

    On restart, Spark replays the interrupted micro-batch with the same ID and rows. Jobs skip the tables
    that have already committed it, so each table is updated exactly once.
    """
    return table.note("increment") == batch_id


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list[int]:
    """Collect the distinct partition values. The result is bounded because a table has a fixed partition count."""
    return df.agg(collect_set(partition_col)).first()[0]


def replay_feeds(
    spark: SparkSession,
    feeds: Mapping[str, tuple[DataFrame, Column]],
    file_format: FileFormat,
) -> Iterator[str]:
    """Replay stored tables as batches of files, as in a backfill, yielding the inbox path after each batch.

    ``feeds`` maps each table name to its DataFrame and an integer column that assigns rows to batches. Each
    row is delivered once, under ``<inbox>/<name>``. Empty tables are delivered as a single empty batch.
    """
    scratch_dir = Folder(spark, create_scratch_folder(spark, "feed"))

    def stage_batches(name: str) -> set[int]:
        df, batch_col = feeds[name]
        file_format.writer(df.withColumn("part", batch_col)).partitionBy("part").save(
            f"{scratch_dir.path}/waiting/{name}"
        )
        file_format.writer(df.limit(0)).save(f"{scratch_dir.path}/inbox/{name}/empty")
        return {
            int(entry.removeprefix("part="))
            for entry in scratch_dir.names(f"waiting/{name}")
            if "=" in entry
        }

    batches_by_feed = dict(zip(feeds, map_concurrently(spark, stage_batches, feeds)))
    for batch_no in sorted(set().union(*batches_by_feed.values())) or [None]:
        for name in feeds:
            if batch_no in batches_by_feed[name]:
                scratch_dir.move(
                    f"waiting/{name}/part={batch_no}", f"inbox/{name}/part-{batch_no}"
                )
        yield f"{scratch_dir.path}/inbox"
