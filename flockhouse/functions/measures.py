"""Sum and ratio expressions that match the dashboards' rounding and null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Apply `sum_or_zero` to each column, preserving its name, to roll subtotals up to a coarser grain."""
    return [sum_or_zero(name).alias(name) for name in columns]


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to one decimal place, half away from zero. Return null if the denominator is 0 or null."""
    return F.round(try_divide(numerator, denominator), 1)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded as in `rounded_ratio`."""
    # Multiply before dividing: 23 / 80 * 100 is slightly below 28.75 in floating point and would round down.
    return rounded_ratio(_column(part) * 100.0, _column(total))


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
