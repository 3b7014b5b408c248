"""Classes for declaring table schemas. Constraints are enforced by the jobs and audits, not by Parquet."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TextFormat = Literal["date", "integer"]


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    Attributes:
        points_to: The referenced table, if the column is a foreign key.
        text_format: The type that the builds must be able to parse the string value as.
    """

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    points_to: "Table | None" = None
    text_format: TextFormat | None = None


@dataclass(frozen=True)
class Table:
    """A table's name, grain and columns.

    Attributes:
        key: The columns that should uniquely identify a row.
        dated_by: The yyyyMMdd column used to partition a large table by month on write.
        synced_by: The string sync date column used to partition a large raw table by month on ingestion.
        fixed_size: Whether the table is generated, and therefore stays small regardless of source volume.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str | None = None
    synced_by: str | None = None
    fixed_size: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def has_primary_key(self) -> bool:
        """Whether the key is a primary key. A key with nullable columns only describes the intended grain."""
        return set(self.key) <= set(self.required_columns)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, e.g. for reuse in another table definition."""
        return tuple(self.fields[self.columns.index(name)] for name in names)


def identifier(
    name: str, *, required: bool = False, points_to: Table | None = None
) -> Field:
    return Field(name, LongType(), required, points_to=points_to)


def integer(
    name: str, *, required: bool = False, points_to: Table | None = None
) -> Field:
    return Field(name, IntegerType(), required, points_to=points_to)


def text(
    name: str,
    max_length: int,
    *,
    required: bool = False,
    text_format: TextFormat | None = None
) -> Field:
    return Field(name, StringType(), required, max_length, text_format=text_format)
