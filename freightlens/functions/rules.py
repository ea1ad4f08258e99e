"""Column expressions for business rules. Null conditions are treated as false."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small literal mapping by exact match, falling back to ``default``."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def assign_tier(score: Column, tiers: Mapping[float, Any], default: Any) -> Column:
    """Return the tier of the highest threshold that ``score`` exceeds; null for a null score."""
    rules = [
        (score > threshold, tiers[threshold])
        for threshold in sorted(tiers, reverse=True)
    ]
    return first_match([*rules, (score.isNotNull(), default)])


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point summation order cannot affect comparisons."""
    return F.round(value, 9)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))
