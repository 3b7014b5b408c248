"""Helpers that build predicates and CASE WHEN expressions from lists of rules."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first rule whose condition is true, or `default` if none match."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first)).otherwise(
        default
    )


def assign_band(value: Column, bands: Sequence[tuple[int | None, str]]) -> Column:
    """Return the label of the first band whose upper limit exceeds `value`. None is unbounded; nulls stay null."""
    return first_match(
        (value.isNotNull() if limit is None else value < limit, label)
        for limit, label in bands
    )
