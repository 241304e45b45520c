"""Building blocks for declaring a table's schema, constraints and keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` counts code points and applies to string columns only."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema, keys and storage layout.

    `id` names the generated primary key column, which precedes `fields`. Loads compare
    `natural_key` to detect rows that already exist. Data files are sorted by `sort_by`, so that
    filters on those columns can skip most pages.
    """

    name: str
    fields: tuple[Field, ...]
    id: str | None = None
    natural_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def schema(self) -> StructType:
        fields = (bigint(self.id), *self.fields) if self.id else self.fields
        return StructType([StructField(field.name, field.type) for field in fields])


def text(name: str, max_length: int | None = None, required: bool = False) -> Field:
    return Field(name, StringType(), max_length, required)


def date(name: str, required: bool = False) -> Field:
    return Field(name, DateType(), required=required)


def bigint(name: str, required: bool = False) -> Field:
    return Field(name, LongType(), required=required)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def money(name: str, precision: int = 10) -> Field:
    return Field(name, DecimalType(precision, 2))


def boolean(name: str) -> Field:
    return Field(name, BooleanType())


def timestamp(name: str) -> Field:
    return Field(name, TimestampNTZType())
