"""Row ranking and deduplication by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number, struct


@dataclass(frozen=True)
class RowOrdering:
    """Sort order for ranking rows. Columns are compared in order, and null is less than any other value."""

    greatest: tuple[str, ...] = ()
    then_smallest: tuple[str, ...] = ()

    def best_first(self) -> list[Column]:
        return [*map(desc, self.greatest), *map(asc, self.then_smallest)]

    def prefers(self, left: Column, right: Column) -> Column:
        """Return whether the row in struct `left` ranks strictly ahead of the row in struct `right`."""

        def comparison_key(row: Column, other: Column) -> Column:
            values = [row[name] for name in self.greatest] + [
                other[name] for name in self.then_smallest
            ]
            return struct(
                *(value.alias(f"_{position}") for position, value in enumerate(values))
            )

        return comparison_key(left, right) > comparison_key(right, left)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], ordering: RowOrdering
) -> DataFrame:
    """Keep the top-ranked row for each key.

    Spark plans this pattern with a partial WindowGroupLimit before the shuffle. Each task therefore emits one row
    per key, so even a hot key with a third of the input causes no skew after the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*ordering.best_first()))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
