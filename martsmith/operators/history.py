"""Slowly changing dimensions (SCD Type 2), built from successive full extracts.

Each extract is applied with these rules:

* a record with no open version opens one at the later of its ``updated_at`` and its last ``valid_to``;
* if ``updated_at`` is after the open version's ``valid_from``, that version closes and a new one opens at
  ``updated_at``;
* otherwise nothing changes, even if attributes differ;
* a record missing from the extract is treated as deleted: its open version closes at the later of the
  extract time and its ``valid_from``.

Versions therefore never overlap. A record has at most one row per extract, so its row and version counts are
bounded by the number of extracts, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from martsmith.errors import MartsmithError
from martsmith.functions.times import utc_date
from martsmith.operators.differences import changed_columns
from martsmith.operators.frames import alias_columns, with_missing_columns
from martsmith.operators.joins import Salting, lookup
from martsmith.operators.slices import MonthSlices
from martsmith.sources.formats import COMPACT_PARQUET
from martsmith.sources.tables import Table

OPEN_VALID_TO = datetime(9999, 12, 31, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# History tables store latest versions in a separate partition from superseded versions, which are immutable.
_STANDING = "standing"
_LAST = "last"
_SUPERSEDED = "superseded"
_METADATA_COLUMNS = (
    "extracted_at",
    "updated_at",
    "version_no",
    "valid_from",
    "valid_to",
    _STANDING,
)

# A DataFrame of all extracts, or a function that returns the extract for a given ``extracted_at``.
Extracts = DataFrame | Callable[[datetime], DataFrame]


def is_current_version() -> Column:
    """Return a predicate that is true for open (current) versions."""
    return col("valid_to") == lit(OPEN_VALID_TO)


def get_extract_times(
    extracts: DataFrame, only: datetime | None = None
) -> list[datetime]:
    """Return the sorted distinct ``extracted_at`` values, one per job run, or just ``only`` if given.

    Raises ``MartsmithError`` if ``only`` has no rows, because applying an empty extract would close every version.
    """
    micros = extracts.agg(collect_set(unix_micros("extracted_at"))).first()[0]
    extract_times = [_EPOCH + timedelta(microseconds=value) for value in sorted(micros)]
    if only and only not in extract_times:
        raise MartsmithError(f"there is no extract of {only.isoformat()}")
    return [only] if only else extract_times


def extract_of(extracts: DataFrame, extracted_at: datetime) -> DataFrame:
    """Return the rows of the extract taken at ``extracted_at``."""
    return extracts.filter(col("extracted_at") == extracted_at)


def read_history(table: Table) -> DataFrame:
    """Read all versions from a table written by ``History.record``."""
    return table.read().drop(_STANDING)


@dataclass(frozen=True)
class History:
    """Timestamp-based SCD Type 2 versioning, configured by natural ``key`` and ``surrogate_key`` column names."""

    key: str
    surrogate_key: str

    def record(
        self, table: Table, extracts: Extracts, runs: Iterable[datetime]
    ) -> None:
        """Merge the extracts taken at the times in ``runs`` into a history table, oldest first, one commit each.

        An extract no newer than the last one applied is skipped. Only each record's latest version is read
        and rewritten, so the cost of a run does not grow with the length of the history. Schema evolution is
        supported: attributes may be added or dropped between runs and are null in versions that lack them.
        """
        _record_history(table, extracts, runs, self._first_versions, self._advance)

    def rebuild(self, extracts: DataFrame, runs: DataFrame) -> DataFrame:
        """Rebuild the full history in a single shuffle, with the same result as merging each extract in order.

        ``extracts`` contains the records of all extracts. ``runs`` must contain every ``extracted_at`` at least
        once, since an empty extract still closes versions.

        A version always starts at its record's latest update or deletion time so far, so a running maximum
        replaces the sequential state.
        """
        run_times = runs.agg(sort_array(collect_set("extracted_at"))).scalar()
        next_run = get(
            run_times, array_position(run_times, col("extracted_at")).cast("int")
        )
        key_window = Window.partitionBy(self.key).orderBy("extracted_at")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        expected_at = lag("_next_run").over(key_window)
        with_gaps_df = extracts.withColumn("_next_run", next_run).withColumns(
            {
                "_missed_since": when(expected_at < col("extracted_at"), expected_at),
                "_gone_since": last("_next_run").over(full_window),
            }
        )
        event_time = greatest("updated_at", "_missed_since")
        is_unchanged = col("_missed_since").isNull() & (
            col("updated_at") <= col("_latest_before")
        )
        changes_df = (
            with_gaps_df.withColumn(
                "_latest_before", F.max(event_time).over(preceding_window)
            )
            .filter(col("_latest_before").isNull() | ~is_unchanged)
            .withColumn("_start", greatest(event_time, "_latest_before"))
        )
        closed_at = coalesce(
            lead(coalesce("_missed_since", "_start")).over(key_window), "_gone_since"
        )
        valid_to = when(closed_at.isNull(), lit(OPEN_VALID_TO)).otherwise(
            greatest(closed_at, "_start")
        )
        return changes_df.select(
            *self._version(
                extracts, row_number().over(key_window), col("_start"), valid_to
            )
        )

    def timeline(self, versions: DataFrame, key: object) -> DataFrame:
        """Return one record's versions, oldest first."""
        return versions.filter(col(self.key) == key).orderBy("version_no")

    def with_changes(self, versions: DataFrame) -> DataFrame:
        """Add ``changed_columns``, the attributes that differ from the previous version (empty for the first)."""
        attributes = self._attributes(versions)
        previous_values = lag(struct(*attributes)).over(
            Window.partitionBy(self.key).orderBy("version_no")
        )
        with_previous_df = versions.withColumn(
            "_before", coalesce(previous_values, struct(*attributes))
        )
        changed_attributes = changed_columns(
            col("_before"), struct(*attributes), attributes
        )
        return with_previous_df.select(
            *versions.columns, changed_attributes.alias("changed_columns")
        )

    def join_as_of(
        self,
        facts: DataFrame,
        versions: DataFrame,
        date_column: str,
        columns: list[Column | str],
        how: str = "left",
        salting: Salting | None = None,
        slices: MonthSlices | None = None,
        assigned: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``columns`` from the version valid on each fact's ``date_column``, without duplicating facts.

        This point-in-time join compares UTC dates with an exclusive end, so the last version opened on a given
        day applies. Facts that already have the surrogate key are joined on it. With ``slices``, facts are always
        matched by date and are returned partitioned by slice. For facts that are already partitioned, pass their
        slice assignments as ``assigned`` so each slice receives only the versions for its own keys.
        """
        if self.surrogate_key in facts.columns and not slices:
            dimension_df = versions.select(self.surrogate_key, *columns)
            return lookup(facts, dimension_df, self.surrogate_key, how, salting=salting)
        periods_df = versions.select(
            self.key,
            *columns,
            *alias_columns(
                _first_day=utc_date("valid_from"), _end_day=utc_date("valid_to")
            ),
        )
        is_effective = (col("_first_day") <= col(date_column)) & (
            col(date_column) < col("_end_day")
        )
        period_columns = ("_first_day", "_end_day")
        if assigned is not None:
            return slices.fetch(
                facts, periods_df, [self.key], how, assigned, is_effective
            ).drop(*period_columns)
        if slices:
            return slices.lookup(
                facts, periods_df, self.key, period_columns, how, is_effective, salting
            ).drop(*period_columns)
        return lookup(
            facts, periods_df, self.key, how, where=is_effective, salting=salting
        ).drop(*period_columns)

    def join_by_number(
        self,
        facts: DataFrame,
        versions: DataFrame,
        version_column: str,
        columns: list[Column | str],
        how: str,
        slices: MonthSlices,
        assigned: DataFrame,
    ) -> DataFrame:
        """Join ``columns`` to slice-partitioned facts on key and ``version_column``; see ``MonthSlices.fetch``."""
        dimension_df = versions.select(
            self.key, col("version_no").alias(version_column), *columns
        )
        return slices.fetch(
            facts, dimension_df, [self.key, version_column], how, assigned
        )

    def surrogate_of(self, version_column: str) -> Column:
        """Compute the surrogate key for a fact's ``version_column``, or null if the version number is null.

        Hashes do not compress, so facts are shuffled with the version number and the key is computed afterwards.
        """
        return when(
            col(version_column).isNotNull(), self._surrogate(col(version_column))
        ).alias(self.surrogate_key)

    def _first_versions(self, extract: DataFrame) -> DataFrame:
        columns = self._version(extract, lit(1), col("updated_at"), lit(OPEN_VALID_TO))
        return extract.select(*columns, lit(_LAST).alias(_STANDING))

    def _advance(
        self, latest_versions: DataFrame, extract: DataFrame, extracted_at: datetime
    ) -> DataFrame:
        """Merge an extract, returning each record's latest version preceded by the one it superseded, if any."""
        extract = with_missing_columns(
            extract, latest_versions.select(*self._attributes(latest_versions)).schema
        )
        output_columns = self._version(
            extract, col("version_no"), col("valid_from"), col("valid_to")
        )
        # Hashes do not compress, so compute the surrogate keys after the shuffle.
        version_struct = struct(*output_columns).dropFields(self.surrogate_key)
        previous_df = with_missing_columns(latest_versions, extract.schema).select(
            self.key, version_struct.alias("_old")
        )
        joined_df = extract.withColumn("_present", lit(True)).join(
            previous_df, self.key, "full"
        )

        old = col("_old")
        in_extract = col("_present").isNotNull()
        updated_at = col("updated_at")
        was_open = old["valid_to"].eqNullSafe(lit(OPEN_VALID_TO))
        has_new_version = in_extract & (~was_open | (updated_at > old["valid_from"]))
        old_valid_to = (
            when(was_open & has_new_version, updated_at)
            .when(
                was_open & ~in_extract, greatest(lit(extracted_at), old["valid_from"])
            )
            .otherwise(old["valid_to"])
        )
        old_status = when(has_new_version, _SUPERSEDED).otherwise(_LAST)
        valid_from = when(was_open, updated_at).otherwise(
            greatest(updated_at, old["valid_to"])
        )
        new_version = self._version(
            extract,
            coalesce(old["version_no"], lit(0)) + 1,
            valid_from,
            lit(OPEN_VALID_TO),
        )
        version_pair = array(
            old.withField("valid_to", old_valid_to).withField(_STANDING, old_status),
            when(
                has_new_version,
                struct(*new_version, lit(_LAST).alias(_STANDING)).dropFields(
                    self.surrogate_key
                ),
            ),
        )
        return (
            joined_df.select(inline(version_pair))
            .filter(col(_STANDING).isNotNull())
            .select(*output_columns, _STANDING)
        )

    def _version(
        self, df: DataFrame, version_no: Column, valid_from: Column, valid_to: Column
    ) -> list[Column | str]:
        """Build the version columns for a source row. The surrogate key is deterministic across reruns."""
        return [
            self.key,
            version_no.alias("version_no"),
            self._surrogate(version_no).alias(self.surrogate_key),
            *self._attributes(df),
            *alias_columns(valid_from=valid_from, valid_to=valid_to),
        ]

    def _surrogate(self, version_no: Column) -> Column:
        return md5(
            concat_ws("#", col(self.key).cast("string"), version_no.cast("string"))
        )

    def _attributes(self, df: DataFrame) -> list[str]:
        """Return the attribute columns of an extract or history table, excluding keys and metadata."""
        return [
            name
            for name in df.columns
            if name not in (self.key, self.surrogate_key, *_METADATA_COLUMNS)
        ]


@dataclass(frozen=True)
class ValueHistory:
    """SCD Type 2 versioning of the ``tracked`` columns, for records with no update timestamp.

    Changes are detected by comparing values between extracts, and versions open and close at the extract time.
    ``closed_by`` records whether a version was closed by a ``change`` or a ``delete``.
    """

    key: str
    tracked: Sequence[str]

    def record(
        self, table: Table, extracts: Extracts, runs: Iterable[datetime]
    ) -> None:
        """Merge extracts into a history table; see ``History.record``."""
        _record_history(
            table,
            extracts,
            runs,
            lambda extract: extract.select(*self._opened(lit(1))),
            self._advance,
        )

    def _opened(self, version_no: Column) -> list[Column | str]:
        validity_columns = alias_columns(
            valid_from="extracted_at",
            valid_to=lit(OPEN_VALID_TO),
            closed_by=lit(None).cast("string"),
        )
        return [
            self.key,
            version_no.alias("version_no"),
            *self.tracked,
            *validity_columns,
            lit(_LAST).alias(_STANDING),
        ]

    def _advance(
        self, latest_versions: DataFrame, extract: DataFrame, extracted_at: datetime
    ) -> DataFrame:
        joined_df = extract.join(
            latest_versions.select(self.key, struct("*").alias("_old")),
            self.key,
            "full",
        )
        old = col("_old")
        in_extract = col("extracted_at").isNotNull()
        was_open = old["valid_to"].eqNullSafe(lit(OPEN_VALID_TO))
        has_new_version = in_extract & (
            ~was_open
            | (size(changed_columns(old, struct(*self.tracked), self.tracked)) > 0)
        )
        close_reason = when(in_extract, "change").otherwise("delete")
        closed_version = old.withField("valid_to", lit(extracted_at)).withField(
            "closed_by", close_reason
        )
        previous_version = when(
            was_open & (has_new_version | ~in_extract), closed_version
        ).otherwise(old)
        version_pair = array(
            previous_version.withField(
                _STANDING, when(has_new_version, _SUPERSEDED).otherwise(_LAST)
            ),
            when(
                has_new_version,
                struct(*self._opened(zeroifnull(old["version_no"]) + 1)),
            ),
        )
        return joined_df.select(inline(version_pair)).filter(col(_STANDING).isNotNull())


def _record_history(
    table: Table,
    extracts: Extracts,
    runs: Iterable[datetime],
    init_history: Callable[[DataFrame], DataFrame],
    merge_extract: Callable[[DataFrame, DataFrame, datetime], DataFrame],
) -> None:
    # An existing history table keeps its original file format.
    table = Table(
        table.spark, table.path, _STANDING, None if table.head() else COMPACT_PARQUET
    )
    get_extract = extracts if callable(extracts) else partial(extract_of, extracts)
    for extracted_at in sorted(runs):
        last_applied = table.note("extracted_at")
        if last_applied and extracted_at <= datetime.fromisoformat(last_applied):
            continue
        extract = get_extract(extracted_at)
        versions = (
            merge_extract(table.read(partitions=[_LAST]), extract, extracted_at)
            if last_applied
            else init_history(extract)
        )
        table.commit(
            table.stage(versions, replacing=[_LAST]),
            "snapshot",
            extracted_at=extracted_at.isoformat(),
        )
    if table.head() is None:
        table.replace(init_history(get_extract(_EPOCH).limit(0)))
