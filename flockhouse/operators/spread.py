"""Repartitioning of a large table by id, keeping the rows per task bounded as the table grows."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when

from flockhouse.functions.measures import sum_or_zero
from flockhouse.operators.slices import bucket_id


@dataclass(frozen=True)
class Spread:
    """A partitioning plan: the skewed buckets too large for one task (`crowded`) and the `tasks` the rest need."""

    crowded: list[int]
    tasks: int

    @classmethod
    def of(cls, buckets: DataFrame, count_column: str, rows_per_task: int) -> "Spread":
        """Build a plan from row counts per `slice`. Spark sizes by compressed bytes, a poor proxy for memory use."""
        is_skewed = col(count_column) > rows_per_task
        skewed, other_rows = buckets.agg(
            collect_list(when(is_skewed, col("slice"))),
            sum_or_zero(when(~is_skewed, col(count_column))),
        ).first()
        return cls(
            skewed,
            max(
                ceil(other_rows / rows_per_task),
                buckets.sparkSession.sparkContext.defaultParallelism,
            ),
        )

    def parts(self, df: DataFrame, key: str) -> list[DataFrame]:
        """Split the rows with a non-null `key` into one or two DataFrames with disjoint buckets.

        The first is repartitioned by the key. The second holds any skewed buckets and is not repartitioned, so that
        each task can pre-aggregate its rows before a shuffle, and adaptive query execution can split their joins.
        """
        keyed_rows = df.filter(col(key).isNotNull())
        is_skewed = bucket_id(key).isin(self.crowded)
        non_skewed_rows = keyed_rows.filter(~is_skewed).repartition(self.tasks, key)
        return (
            [non_skewed_rows, keyed_rows.filter(is_skewed)]
            if self.crowded
            else [non_skewed_rows]
        )
