"""Runtime support for the operators: shipping code to executors and checkpointing intermediate tables."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import martsmith
from martsmith.sources.files import Folder
from martsmith.sources.scratch import materialized, create_scratch_folder

Batches = Iterator[pa.RecordBatch]

TARGET_CHUNK_BYTES = 1 << 20

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_contexts_with_package = WeakSet()


class CheckpointWorkspace(ExitStack):
    """Stores intermediate tables in the shared checkpoint directory and deletes them when the ``with`` block exits.

    A checkpointed table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """

    def store(self, df: DataFrame) -> DataFrame:
        with _override_conf(df.sparkSession, _CHECKPOINT_CONF):
            return self.enter_context(materialized(df))


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply a function from this package. The caller must bound group sizes."""
    ship_package(left.sparkSession)
    # Fresh attribute ids avoid ambiguous columns when both sides come from the same table.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda left_table, right_table: function(left_table, right_table), schema
    )


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function in this package that maps Arrow arrays to an array of the same length.

    Each batch is processed in chunks of about a megabyte, and each chunk's result is yielded before the next starts.
    """
    ship_package(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # A single input column is not wrapped in a tuple.
            arrays = batch if isinstance(batch, tuple) else (batch,)
            num_rows = len(arrays[0])
            chunk_rows = 1 + num_rows * TARGET_CHUNK_BYTES // (
                1 + sum(array.nbytes for array in arrays)
            )
            for start in range(0, num_rows, chunk_rows):
                yield function(*(array[start : start + chunk_rows] for array in arrays))

    return arrow_udf(apply, return_type)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it need not be installed on them."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(martsmith.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"martsmith-{uuid.uuid4().hex}.zip"
    folder.create_file(name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
    _contexts_with_package.add(context)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            if (previous := spark.conf.get(name)) != value:
                stack.callback(spark.conf.set, name, previous)
                spark.conf.set(name, value)
        yield
