"""Row-level validation that splits a load into accepted and rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from flockhouse.functions.logic import any_of, first_match

# A condition that rejects a row, and the reason to record for it.
RejectRule = tuple[Column, str]


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def not_null_rules(*columns: str) -> list[RejectRule]:
    return [(col(name).isNull(), f"{name} is missing") for name in columns]


def is_valid(rules: Sequence[RejectRule]) -> Column:
    """Return whether no reject rule matches. Avoids a CASE so that null checks can be pushed down to the scan."""
    return ~any_of(coalesce(condition, lit(False)) for condition, _ in rules)


def validate_rows(df: DataFrame, rules: Sequence[RejectRule]) -> ValidationResult:
    """Split rows into accepted and rejected. The first matching rule sets a rejected row's `reject_reason`."""
    is_accepted = is_valid(rules)
    return ValidationResult(
        df.filter(is_accepted),
        df.filter(~is_accepted).withColumn("reject_reason", first_match(rules)),
    )
