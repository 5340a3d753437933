"""File formats with the read and write options needed for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable (each is read by a single task), so limit their size.
CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its options. Files are always read with an explicit schema."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.options).schema(schema)

    def stream_reader(
        self, spark: SparkSession, schema: StructType | str
    ) -> DataStreamReader:
        return spark.readStream.format(self.name).options(**self.options).schema(schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.options)


def csv_format(escape: str = '"', strict: bool = True) -> FileFormat:
    """Build a CSV format that has a header and preserves commas, quotes, backslashes, whitespace and line breaks.

    Embedded quotes are doubled unless a different ``escape`` is given. Reads fail if the header does not match
    the declared schema. Malformed records also fail the read unless ``strict`` is false, in which case
    unparseable fields are set to null.
    """
    options = {
        "header": True,
        "escape": escape,
        "quoteAll": True,
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": False,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    }
    return FileFormat("csv", options)


CSV = csv_format()
PARQUET = FileFormat("parquet")
# For tables dominated by hashes and repeated names. Snappy cannot compress hashes, and Parquet falls back to plain
# encoding once a column's dictionary exceeds the default of 1 MB.
COMPACT_PARQUET = FileFormat(
    "parquet", {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}
)
