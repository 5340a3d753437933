"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martsmith.errors import MartsmithError
from martsmith.sources.files import Folder
from martsmith.sources.tables import Store

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MartsmithError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martsmith-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subfolder, deleted when the application or a ``releasing_scratch`` block exits."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    name = checkpoint_dir.create_temporary(f"martsmith-{label}")
    if stack := _cleanup_stack.get():
        stack.callback(checkpoint_dir.remove, name)
    return f"{checkpoint_dir.path}/{name}"


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete scratch folders created in the block or decorated job. Results must not depend on them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create a store for temporary tables that are not needed after the application exits."""
    return Store(spark, create_scratch_folder(spark, label))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    """
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so streams do not accumulate one per micro-batch."""
    checkpoint_dir = Folder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    name = checkpoint_dir.create_temporary("martsmith-rows")
    try:
        yield _round_trip_parquet(rows, f"{checkpoint_dir.path}/{name}")
    finally:
        checkpoint_dir.remove(name)


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/table")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")
