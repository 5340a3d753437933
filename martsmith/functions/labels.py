"""Expressions that map numbers and conditions to labels, with thresholds passed as plain mappings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when


def first_matching_label(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label whose condition is true. A null condition does not match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in the order given."""
    empty_array = array().cast("array<string>")
    matches = (
        when(condition, array(lit(label))).otherwise(empty_array)
        for label, condition in cases.items()
    )
    return concat(empty_array, *matches)


def bucket_below(value: Column, thresholds: Mapping[Any, Any], default: Any) -> Column:
    """Return the first label for which ``value < threshold``."""
    return first_matching_label(
        {label: value < threshold for label, threshold in thresholds.items()}, default
    )


def bucket_at_most(
    value: Column, thresholds: Mapping[Any, Any], default: Any
) -> Column:
    """Return the first label for which ``value <= threshold``."""
    return first_matching_label(
        {label: value <= threshold for label, threshold in thresholds.items()}, default
    )


def bucket_at_least(
    value: Column, thresholds: Mapping[Any, Any], default: Any
) -> Column:
    """Return the first label for which ``value >= threshold``."""
    return first_matching_label(
        {label: value >= threshold for label, threshold in thresholds.items()}, default
    )
