"""Numeric expressions that treat NaN and infinity as missing and guard against division by zero."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

EPSILON = 1e-9


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(_quote_identifier(name))


def templated_expr(template: str, name: str, **constants: float | None) -> Column:
    """Build a column expression from a SQL template.

    Placeholders are ``{x}`` (the column cast to double), ``{is_finite}`` and the named double ``constants``. On wide
    feature tables, parsing one expression per feature is much faster than chaining Column API calls.
    """
    value = f"double({_quote_identifier(name)})"
    literals = {
        key: "double(NULL)" if number is None else f"double('{float(number)}')"
        for key, number in constants.items()
    }
    return expr(
        template.format(x=value, is_finite=f"abs({value}) < double('inf')", **literals)
    )


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return templated_expr("if({is_finite}, {x}, NULL)", name)


def double_lit(value: float | None) -> Column:
    """Return a literal typed as double, even when it is null."""
    return lit(value).cast("double")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is exactly 0, regardless of the numerator."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is null, zero or negative."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def stable_dispersion(agg_func: Callable[[Column], Column], value: Column) -> Column:
    """Apply a variance or standard deviation aggregate, returning exactly 0 when all values are equal.

    Merging partial aggregates across tasks can otherwise leave floating-point error.
    """
    return agg_func(value) * indicator(F.min(value) < F.max(value))


def snap_to_zero(value: Column) -> Column:
    """Round values within ``EPSILON`` of zero to 0, removing the floating-point error from subtracting equal numbers."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def differ(value: Column, other: Column) -> Column:
    """Return whether two numbers differ by more than ``EPSILON``, or exactly one of them is null."""
    return coalesce(F.abs(value - other) > EPSILON, value.isNull() != other.isNull())
