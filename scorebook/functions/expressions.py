"""General-purpose column expression helpers."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its quoted name, so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true if no column is null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(column_named(name).isNotNull() for name in names)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows that match `condition`, returning null if none do."""
    return F.sum(F.when(condition, F.col(name)))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, avoiding the system time zone shift applied by `F.lit`."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_year_month(timestamp_column: str) -> Column:
    """Convert a timestamp column to a yyyyMM integer, such as 201704."""
    return F.year(timestamp_column) * 100 + F.month(timestamp_column)


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive, aliased columns in a select expression that evaluates them only once.

    Spark inlines a plain expression into every filter that references it. It can't inline the
    output of a generator, so the columns are wrapped in one that yields a single row.
    """
    return F.inline(F.array(F.struct(*columns)))
