"""Helpers for creating, projecting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from flockhouse.schema.model import Table


class Layer(Protocol):
    """A lookup of tables by name, such as the raw layer, a star schema or a plain dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the name and `row_count` of each table, including empty tables."""
    return union_by_name(
        df.select(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def map_to_table(
    df: DataFrame, table: Table, renames: dict[str, str], derived: dict[str, Column]
) -> DataFrame:
    """Map source rows to a declared table.

    Args:
        renames: Source-to-target names for columns copied unchanged. Columns that keep their name can be omitted.
        derived: The remaining target columns, as expressions over the source columns.
    """
    return df.withColumns(derived).withColumnsRenamed(renames).select(*table.columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many filters reference it.

    Spark inlines a regular column's expression into every predicate on it, but does not inline generator output.
    """
    return df.withColumn(name, explode(array(value)))


def seed_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. They are embedded in the plan, so reads need no Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(literals.cast(ArrayType(row_type)))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(lit(False))


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per `day` from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))
