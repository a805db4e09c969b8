"""Helpers for building large column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnSteps = list[dict[str, Column]]


def built_once(build: Callable) -> Callable:
    """Cache the expressions that `build` returns, keyed by its arguments and the active SparkContext.

    Every column operation is a call into the JVM, so rebuilding a rule set for each plan or
    micro-batch takes longer than running it on a small input. Only expressions are cached, not data.
    """
    cached_build = lru_cache(maxsize=128)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def with_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    """Apply each step with `withColumns`, so later steps can reuse earlier columns without recomputing them."""
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist in `df`, ignoring duplicate names."""
    existing_columns = set(df.columns)
    return df.select(
        *(name for name in dict.fromkeys(names) if name in existing_columns)
    )


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Null conditions are treated as false."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth for long word lists."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, names))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return F.try_divide(part * 100.0, whole)
