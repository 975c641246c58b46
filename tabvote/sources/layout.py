"""Mappings between table columns and CSV columns."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class CsvColumn:
    """A table column with its CSV header name, data type and whether it is required."""

    name: str
    header: str
    data_type: str
    required: bool = True


@dataclass(frozen=True)
class CsvLayout:
    """The columns of a CSV table, in write order."""

    columns: tuple[CsvColumn, ...]

    def __iter__(self) -> Iterator[CsvColumn]:
        return iter(self.columns)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self)

    def only(self, *names: str) -> "CsvLayout":
        return CsvLayout(tuple(column for column in self if column.name in names))

    def without(self, *names: str) -> "CsvLayout":
        return CsvLayout(tuple(column for column in self if column.name not in names))
