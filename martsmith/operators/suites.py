"""Define and run data quality checks, store their failing rows and log the results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from martsmith.errors import MartsmithError
from martsmith.operators.frames import Keys, key_list, create_literal_df
from martsmith.session import map_concurrently
from martsmith.sources.tables import Store

PASS = "pass"
WARN = "warn"
FAIL = "fail"
BUILT = "built"
SKIPPED = "skipped"
MODEL, CHECK = "model", "check"


class ChecksFailed(MartsmithError):
    """Raised when a blocking data quality check fails."""


@dataclass(frozen=True)
class Outcome:
    """The result of one model or check. ``row_count`` is the number of rows written (failing rows for a check)."""

    node: str
    kind: str
    status: str
    row_count: int | None
    table_name: str | None = None
    column_name: str | None = None
    check_name: str | None = None


@dataclass(frozen=True)
class Check:
    """A test from ``operators.checks``, or a compatible function, applied to a column of a named table.

    ``where`` filters the input first. ``severity`` is the status to report if any row fails.
    """

    table: str
    column: Keys
    test: Callable[..., DataFrame]
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: Column | str | None = None
    severity: str = FAIL

    @property
    def node(self) -> str:
        return "_".join([self.test.__name__, self.table, *key_list(self.column)])

    def failures(self, df: DataFrame) -> DataFrame:
        return self.test(
            df if self.where is None else df.filter(self.where),
            self.column,
            **self.arguments,
        )


class Audit:
    """A job's audit tables: one table of failing rows per check, and a shared result log."""

    _LOG_SCHEMA = """
        invocation_id string, run_at timestamp, node string, kind string, status string, row_count bigint,
        table_name string, column_name string, check_name string"""

    def __init__(self, output: Store):
        self._spark = output.spark
        self._failures = Store(output.spark, f"{output.path}/audit")
        self._log = output.table("result_log")

    def store_failures(
        self, node: str, failures_df: DataFrame, severity: str = FAIL, **metadata: str
    ) -> Outcome:
        """Overwrite a check's failing rows. They are counted during the write, so the check is evaluated once."""
        failure_count = self._failures.table(node).replace(failures_df).rows_written
        return Outcome(
            node, CHECK, severity if failure_count else PASS, failure_count, **metadata
        )

    def run(
        self, checks: Iterable[Check], read_table: Callable[[str], DataFrame]
    ) -> list[Outcome]:
        """Run checks concurrently, using ``read_table`` to load each table by name."""

        def run_check(check: Check) -> Outcome:
            return self.store_failures(
                check.node,
                check.failures(read_table(check.table)),
                check.severity,
                table_name=check.table,
                column_name=", ".join(key_list(check.column)),
                check_name=check.test.__name__,
            )

        return map_concurrently(self._spark, run_check, checks)

    def log(self, results: Iterable[Outcome], run_at: datetime) -> str:
        """Append one invocation's results to the log and return the invocation id."""
        invocation_id = uuid.uuid4().hex
        rows = [(invocation_id, run_at, *astuple(result)) for result in results]
        log_df = create_literal_df(self._spark, rows, self._LOG_SCHEMA)
        self._log.append(log_df.coalesce(1), invocation_id=invocation_id)
        return invocation_id

    def failing_rows(self, node: str) -> DataFrame:
        """Return the failing rows from a check's latest run."""
        return self._failures.read(node)

    def all_outcomes(self) -> DataFrame:
        """Return the full result log."""
        return self._log.read()

    def latest_invocation(self) -> str | None:
        """Return the latest invocation id, or None if nothing has been logged."""
        return self._log.note("invocation_id")

    def latest_outcomes(self) -> DataFrame:
        """Return the results of the latest invocation."""
        return self._log.read_added()

    def latest_problems(self) -> DataFrame:
        """Return the checks that failed or warned in the latest invocation, by descending failure count."""
        problems_df = self.latest_outcomes().filter(col("status").isin(FAIL, WARN))
        return problems_df.orderBy(desc("row_count"), "node")


def raise_on_failed_checks(results: Iterable[Outcome]) -> None:
    """Raise ``ChecksFailed`` listing every check with status ``fail``. Warnings do not raise."""
    failed = [
        f"{result.node} ({result.row_count})"
        for result in results
        if result.status == FAIL
    ]
    if failed:
        raise ChecksFailed(f"failed checks: {', '.join(failed)}")
