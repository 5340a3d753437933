"""A metrics layer: metrics and dimensions are declared once and requested by name.

A request compiles to a regular DataFrame: the metric's table is left joined to the requested dimension tables
on declared entities, then filtered and grouped. All joins are many-to-one, so join fan-out cannot inflate
totals.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
    trunc,
    try_divide,
    when,
)

from martsmith.errors import MartsmithError
from martsmith.operators import checks
from martsmith.operators.frames import explode_records, alias_columns, union_all
from martsmith.operators.joins import Salting, lookup
from martsmith.operators.ranking import with_report_position

GRAINS = ("day", "week", "month", "quarter", "year")
PERIOD = "period_start"

# Maps each aggregation to its function and the function that merges partial aggregates, if there is one.
AGGREGATIONS = {
    "sum": (F.sum, F.sum),
    "count": (count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "count_distinct": (count_distinct, None),
}


class InvalidRequest(MartsmithError):
    """Raised when a request is malformed, uses an undeclared name or needs a dimension its metric cannot join to."""


@dataclass(frozen=True)
class Metric:
    """An aggregation of one column, optionally filtered by a SQL condition."""

    aggregation: str
    column: str
    where: str | None = None
    data_type: str | None = None

    def aggregate(self) -> Column:
        value = (
            when(expr(self.where), col(self.column)) if self.where else col(self.column)
        )
        return self._typed(AGGREGATIONS[self.aggregation][0](value))

    @property
    def is_combinable(self) -> bool:
        return AGGREGATIONS[self.aggregation][1] is not None

    def combine(self, partial_column: str) -> Column:
        return self._typed(AGGREGATIONS[self.aggregation][1](partial_column))

    def _typed(self, value: Column) -> Column:
        return value.cast(self.data_type) if self.data_type else value


@dataclass(frozen=True)
class Ratio:
    """A ratio of two metrics, computed at the requested grain to avoid averaging averages."""

    numerator: str
    denominator: str


@dataclass(frozen=True)
class SemanticModel:
    """A table with one row per ``entity``, identified by the primary key ``key``.

    ``references`` maps other entities to their foreign key columns. ``time`` is the date column used as the
    time dimension for the table's metrics. A stored table may be partitioned by ``month``, the first day of
    that date's month, to allow partition pruning for date range requests.
    """

    table: str
    entity: str
    key: str
    references: Mapping[str, str] = field(default_factory=dict)
    dimensions: Sequence[str] = ()
    time: str | None = None
    month: str | None = None
    metrics: Mapping[str, Metric] = field(default_factory=dict)


@dataclass(frozen=True)
class Request:
    """A metrics query specification.

    ``filters`` keeps rows whose dimension has one of the listed values, where ``None`` matches null.
    ``start`` and ``end`` are inclusive bounds on the metric's date. ``having`` is a SQL condition on the
    result. ``order_by`` lists result columns, prefixed with ``-`` for descending; nulls always sort last.
    """

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    grain: str | None = None
    filters: Mapping[str, Sequence[object]] = field(default_factory=dict)
    start: date | None = None
    end: date | None = None
    having: str | None = None
    order_by: Sequence[str] = ()
    limit: int | None = None

    def __post_init__(self) -> None:
        for values in (
            self.metrics,
            self.dimensions,
            self.order_by,
            *self.filters.values(),
        ):
            if not isinstance(values, list | tuple):
                raise InvalidRequest(f"expected a list, not {values!r}")

    @classmethod
    def from_json(cls, text: str) -> Request:
        """Parse a request from a JSON object with matching field names and ISO dates."""
        try:
            fields = json.loads(text)
            bounds = {
                name: date.fromisoformat(fields[name])
                for name in ("start", "end")
                if name in fields
            }
            return cls(**fields | bounds)
        except (TypeError, ValueError) as error:
            raise InvalidRequest(f"cannot read the request: {error}") from error


class MetricsLayer:
    """Runs metric queries against semantic models, loading their tables by name with ``read_table``.

    For tables computed by joins, ``origins`` maps each foreign key column to a source to sample for hot keys.
    """

    def __init__(
        self,
        models: Iterable[SemanticModel],
        read_table: Callable[[str], DataFrame],
        ratios: Mapping[str, Ratio] | None = None,
        origins: Mapping[str, DataFrame] | None = None,
    ):
        self._models = {model.entity: model for model in models}
        self._owners = {
            name: model for model in self._models.values() for name in model.metrics
        }
        self._ratios = dict(ratios or {})
        self._read = read_table
        self._origins = dict(origins or {})

    def metrics(self) -> list[str]:
        """Return the names of all declared metrics."""
        return [*self._owners, *self._ratios]

    def dimensions(self, metric: str) -> list[str]:
        """Return the dimensions that a metric can be grouped or filtered by."""
        first, *others = (
            self._reachable(model) for model, _ in self._by_model([metric])
        )
        return [
            name for name in first if all(name in reachable for reachable in others)
        ]

    def query(self, request: Request) -> DataFrame:
        """Compute the requested metrics, with one row per period and dimension combination that has data."""
        keys = [*([PERIOD] if request.grain else []), *request.dimensions]
        metric_dfs = []
        for model, names in self._by_model(request.metrics):
            df = self._joined(model, [*request.dimensions, *request.filters])
            for dimension, values in request.filters.items():
                df = df.filter(_null_safe_isin(col(dimension), values))
            if request.start:
                df = df.filter(_time_column(model) >= request.start)
            if request.end:
                df = df.filter(_time_column(model) <= request.end)
            if model.month in df.columns and request.start:
                df = df.filter(col(model.month) >= request.start.replace(day=1))
            if model.month in df.columns and request.end:
                df = df.filter(col(model.month) <= request.end)
            if request.grain:
                df = df.withColumn(
                    PERIOD, _truncate_to_grain(_time_column(model), request.grain)
                )
            metric_dfs.append(
                df.groupBy(*keys).agg(
                    *(model.metrics[name].aggregate().alias(name) for name in names)
                )
            )
        result_df = self._assemble(metric_dfs, keys, request.metrics)
        if request.having:
            result_df = result_df.filter(request.having)
        if request.order_by:
            result_df = result_df.orderBy(
                *_parse_sort_order(request.order_by, result_df.columns)
            )
        return result_df if request.limit is None else result_df.limit(request.limit)

    def report(self, request: Request) -> DataFrame:
        """Run an ordered request and add each row's ``position``. A limit is required to bound the result size."""
        if not request.order_by or request.limit is None:
            raise InvalidRequest("a report needs an order and a limit")
        result_df = self.query(request)
        numbered_df = with_report_position(
            result_df, *_parse_sort_order(request.order_by, result_df.columns)
        )
        return numbered_df.select("position", *result_df.columns)

    def query_each(
        self, metrics: Sequence[str], dimensions: Sequence[str], grains: Sequence[str]
    ) -> DataFrame:
        """Compute the metrics for every dimension and grain pair in a single pass over each table.

        Rows are labelled by ``grain`` and ``dimension``, with ``dimension_value`` as a string. Combinable metrics
        are pre-aggregated by day, so only the daily aggregates are exploded by grain rather than the full table.
        """
        keys = ["grain", "dimension", PERIOD, "dimension_value"]
        values = [
            {"dimension": lit(name), "dimension_value": col(name).cast("string")}
            for name in dimensions
        ]
        periods = [
            {"grain": lit(grain), PERIOD: _truncate_to_grain(col("_day"), grain)}
            for grain in grains
        ]
        metric_dfs = []
        for model, names in self._by_model(metrics):
            df = self._joined(model, dimensions).select(
                "*", _time_column(model).alias("_day"), explode_records(values)
            )
            aggregates = [model.metrics[name].aggregate().alias(name) for name in names]
            if all(model.metrics[name].is_combinable for name in names):
                df = df.groupBy("_day", "dimension", "dimension_value").agg(*aggregates)
                aggregates = [
                    model.metrics[name].combine(name).alias(name) for name in names
                ]
            metric_dfs.append(
                df.select("*", explode_records(periods)).groupBy(*keys).agg(*aggregates)
            )
        return self._assemble(metric_dfs, keys, metrics)

    def validate(self) -> DataFrame:
        """Validate the declared keys against the data, returning one row per table, entity and ``role``.

        For a ``primary`` entity, ``failures`` counts duplicate or null keys, either of which would distort
        a join. For a ``foreign`` entity, it counts orphaned rows, which get null dimensions.
        """
        result_dfs = []
        for model in self._models.values():
            df = self._read(model.table)
            failure_counts = {
                (model.entity, "primary"): checks.primary_key(df, model.key).agg(
                    count("*")
                )
            }
            for entity, foreign_key in model.references.items():
                target = self._models[entity]
                orphans_df = checks.relationship(
                    df, foreign_key, self._read(target.table), target.key
                )
                failure_counts[entity, "foreign"] = orphans_df.agg(
                    coalesce(F.sum("row_count"), lit(0))
                )
            for (entity, role), failures_df in failure_counts.items():
                labels = alias_columns(
                    table_name=lit(model.table), entity=lit(entity), role=lit(role)
                )
                result_dfs.append(
                    failures_df.toDF("failures").select(*labels, "failures")
                )
        return union_all(result_dfs)

    def _by_model(
        self, metrics: Sequence[str]
    ) -> list[tuple[SemanticModel, list[str]]]:
        """Resolve ``metrics`` to their base metrics, grouped by the model that declares them."""
        base_metrics: list[str] = []
        for name in metrics:
            ratio = self._ratios.get(name)
            base_metrics += [ratio.numerator, ratio.denominator] if ratio else [name]
        unknown_metrics = [name for name in base_metrics if name not in self._owners]
        if unknown_metrics or not base_metrics:
            raise InvalidRequest(
                f"unknown metrics {unknown_metrics}; choose at least one of {self.metrics()}"
            )
        grouped = [
            (model, [name for name in model.metrics if name in base_metrics])
            for model in self._models.values()
        ]
        return [(model, names) for model, names in grouped if names]

    def _reachable(self, model: SemanticModel) -> dict[str, SemanticModel]:
        """Map each dimension within one join of ``model`` to the model that declares it."""
        source_models = [*(self._models[entity] for entity in model.references), model]
        return {
            dimension: source_model
            for source_model in source_models
            for dimension in source_model.dimensions
        }

    def _joined(self, model: SemanticModel, dimensions: Sequence[str]) -> DataFrame:
        """Join the given dimensions to a model's table, reading only the dimension tables that are needed."""
        reachable = self._reachable(model)
        unreachable = [name for name in dimensions if name not in reachable]
        if unreachable:
            raise InvalidRequest(
                f"metrics of {model.table} cannot reach {unreachable}, only {list(reachable)}"
            )
        df = base_df = self._read(model.table)
        for entity, foreign_key in model.references.items():
            target = self._models[entity]
            dimension_columns = [
                name
                for name in target.dimensions
                if name in dimensions and reachable[name] is target
            ]
            if dimension_columns:
                dimension_df = self._read(target.table).select(
                    col(target.key).alias(foreign_key), *dimension_columns
                )
                salting = Salting(
                    model.key, origin=self._origins.get(foreign_key, base_df)
                )
                df = lookup(
                    df.drop(*dimension_columns),
                    dimension_df,
                    foreign_key,
                    salting=salting,
                )
        return df

    def _assemble(
        self, metric_dfs: list[DataFrame], keys: list[str], metrics: Sequence[str]
    ) -> DataFrame:
        """Merge the per-table aggregates on their grouping keys and compute the ratio metrics."""
        df = union_all(metric_dfs)
        if len(metric_dfs) > 1:
            df = df.groupBy(*keys).agg(
                *(F.max(name).alias(name) for name in df.columns if name not in keys)
            )
        ratio_exprs = {
            name: try_divide(
                col(ratio.numerator).cast("double"), col(ratio.denominator)
            )
            for name, ratio in self._ratios.items()
        }
        return df.select(
            *keys,
            *(
                ratio_exprs[name].alias(name) if name in ratio_exprs else name
                for name in metrics
            ),
        )


def _parse_sort_order(
    order_by: Sequence[str], available_columns: Sequence[str]
) -> list[Column]:
    """Parse names such as ``-revenue`` into sort expressions, with nulls last."""
    unknown_columns = [
        name for name in order_by if name.removeprefix("-") not in available_columns
    ]
    if unknown_columns:
        raise InvalidRequest(
            f"cannot order by {unknown_columns}; the result has {list(available_columns)}"
        )
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def _time_column(model: SemanticModel) -> Column:
    if model.time is None:
        raise InvalidRequest(f"metrics of {model.table} have no time dimension")
    return col(model.time)


def _truncate_to_grain(date_column: Column, grain: str) -> Column:
    """Truncate ``date_column`` to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise InvalidRequest(f"unknown grain {grain!r}; choose one of {GRAINS}")
    return date_column if grain == "day" else trunc(date_column, grain)


def _null_safe_isin(column: Column, values: Sequence[object]) -> Column:
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match
