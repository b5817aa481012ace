"""Declarative row and key constraints for tables.

Each row rule has a ``name`` of the form ``column:kind`` and a SQL predicate, ``broken``, that is
true for violating rows. As with SQL CHECK constraints, nulls pass every rule except ``NotNull``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class NotNull:
    """Requires the column to be non-null."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}:null"

    @property
    def broken(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Range:
    """Requires the column to be a number between two bounds. NaN is a violation.

    ``ends`` uses interval notation: a square bracket is inclusive and a parenthesis is exclusive.
    """

    column: str
    low: float
    high: float = math.inf
    ends: str = "[]"

    def __post_init__(self) -> None:
        if self.ends not in ("[]", "[)", "(]", "()"):
            raise ValueError(f"{self.ends!r} is not interval notation")

    @property
    def name(self) -> str:
        return f"{self.column}:range"

    @property
    def too_low(self) -> str:
        return (
            f"{self.column} {'<' if self.ends[0] == '[' else '<='} {_number(self.low)}"
        )

    @property
    def too_high(self) -> str:
        return f"{self._above} AND NOT isnan({self.column})"

    @property
    def broken(self) -> str:
        return f"{self.too_low} OR {self._above}"

    @property
    def _above(self) -> str:
        """Upper bound violation predicate. Also true for NaN, which Spark sorts above infinity."""
        return (
            f"{self.column} {'>' if self.ends[1] == ']' else '>='} {_number(self.high)}"
        )


@dataclass(frozen=True)
class OneOf:
    """Requires the column to exactly match one of the allowed strings."""

    column: str
    values: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.column}:value"

    @property
    def broken(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(sql_text, self.values))})"


@dataclass(frozen=True)
class Check:
    """Requires a SQL condition, which may reference any columns of the row, to hold."""

    name: str
    condition: str

    @property
    def broken(self) -> str:
        return f"NOT ({self.condition})"


@dataclass(frozen=True)
class ForeignKey:
    """Requires the value to exist in the parent table's column of the same name.

    Set ``parent_grows`` if the parent grows with the data, rather than being a fixed-size catalog.
    """

    column: str
    parent: str
    parent_grows: bool = False

    @property
    def name(self) -> str:
        return f"{self.column}:reference"

    @property
    def marker(self) -> str:
        """Name of the indicator column that is non-null when the parent join finds a match."""
        return f"_{self.column}_listed"

    @property
    def broken(self) -> str:
        return f"{self.column} IS NOT NULL AND {self.marker} IS NULL"


type Rule = NotNull | Range | OneOf | Check | ForeignKey


@dataclass(frozen=True)
class TableSpec:
    """The schema, keys and other constraints of a stored table. All columns are required."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Range | OneOf | Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def row_rules(self) -> list[Rule]:
        return [*map(NotNull, self.columns), *self.checks, *self.foreign_keys]

    @property
    def primary_key_rule(self) -> str:
        return f"{'+'.join(self.primary_key)}:primary_key"

    @property
    def key_rules(self) -> dict[str, tuple[str, ...]]:
        """Mapping from each uniqueness rule's name to its key columns."""
        unique_keys = {
            f"{'+'.join(key_cols)}:unique": key_cols for key_cols in self.unique
        }
        return {self.primary_key_rule: self.primary_key, **unique_keys}


def with_not_null_rules(rules: Sequence[Range | OneOf | ForeignKey]) -> list[Rule]:
    """Return the rules plus a ``NotNull`` rule for each rule's column."""
    return [*(NotNull(rule.column) for rule in rules), *rules]


def sql_text(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _number(value: float) -> str:
    return str(value) if isinstance(value, int) else f"double('{value!r}')"
