"""Small helpers for shaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Convert one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword, for ``select`` and ``agg``. Strings are treated as column names."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add any ``fields`` missing from ``df`` as typed null columns."""
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with zeros of the same type, for count and sum columns after an outer join."""
    return df.fillna(0, subset=list(columns))


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator column that explodes each input row into one row per record in a single scan."""
    return inline(array(*(struct(*alias_columns(**record)) for record in records)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job results, using Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
