"""Declarative building blocks of a coded survey.

A survey is described as data: which raw variables are read and what they are
called once curated, which code lists turn codes into labels, which yes/no
conditions are counted, and which aggregate tables ("marts") are built from
those counts.  The layer jobs in :mod:`surveylake.plans` compile these
definitions into Spark column expressions, so adding an indicator or a mart
is a change of definition, not of code.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column


@dataclass(frozen=True)
class Variable:
    """A raw answer column and the INT column it becomes in the curated layer."""

    raw: str
    curated: str


@dataclass(frozen=True)
class CodeList:
    """Code → label dictionary with the label used for any other code or NULL."""

    labels: Mapping[int | str, str]
    default: str


@dataclass(frozen=True)
class Indicator:
    """A named row condition counted by the marts (``qtd_<name>`` by default).

    ``condition`` builds a boolean Column over curated columns; a NULL result
    is never counted.
    """

    name: str
    condition: Callable[[], Column]


@dataclass(frozen=True)
class Rate:
    """``column`` = 100 · numerator / denominator, rounded half up.

    ``when_zero`` is the value used when the denominator is 0 (marts use 0.0).
    """

    column: str
    numerator: str
    denominator: str = "total_pessoas"
    when_zero: float | None = 0.0


@dataclass(frozen=True)
class MartSpec:
    """An aggregate table: one row per (ano_mes, *keys) present in the curated layer.

    ``counts`` maps output column → indicator name, in output order.
    ``sort_keys`` are the keys the table is ordered by after ``ano_mes``; the
    remaining keys follow them in declaration order.
    """

    table: str
    keys: tuple[str, ...]
    counts: tuple[tuple[str, str], ...]
    rates: tuple[Rate, ...]
    sort_keys: tuple[str, ...] = ()
    mean_age: bool = False

    @property
    def count_columns(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.counts)

    @property
    def columns(self) -> tuple[str, ...]:
        cols = ["ano_mes", "mes_desc", *self.keys, "total_pessoas", *self.count_columns]
        if self.mean_age:
            cols.append("idade_media")
        cols += [r.column for r in self.rates]
        return tuple(cols)

    @property
    def order(self) -> tuple[str, ...]:
        rest = [k for k in self.keys if k not in self.sort_keys]
        return ("ano_mes", *self.sort_keys, *rest)


@dataclass(frozen=True)
class Survey:
    """Everything the layer jobs need to know about one survey."""

    raw_columns: tuple[str, ...]
    optional_raw_columns: tuple[str, ...]
    variables: tuple[Variable, ...]
    label_columns: tuple[str, ...]
    labels: Mapping[str, Callable[[], Column]]
    age_column: str
    indicators: Mapping[str, Indicator]
    marts: tuple[MartSpec, ...]
    derived_keys: Mapping[str, tuple[str, Callable[[Column], Column]]] = field(default_factory=dict)

    @property
    def code_columns(self) -> tuple[str, ...]:
        return tuple(v.curated for v in self.variables)

    @property
    def curated_columns(self) -> tuple[str, ...]:
        return (*self.code_columns, "ano_mes", *self.label_columns)

    def mart(self, table: str) -> MartSpec:
        for spec in self.marts:
            if spec.table == table:
                return spec
        raise KeyError(f"unknown mart {table!r}")
