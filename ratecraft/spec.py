"""Table specification: declared schema, column roles, derived columns and bands.

A spec describes one flat table with a binary outcome. Operators take the
pieces they need (column lists, the label, band rules) so that they stay
independent of any one data set; :mod:`ratecraft.plans.loans` holds the loan
configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Simple type names used by column_roles, mapped to Spark types.
SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class BandRule:
    """One rule of a band: a value matching every non-NULL bound gets ``label``."""

    label: str
    lower: float | None = None
    upper: float | None = None
    lower_closed: bool | None = None
    upper_closed: bool | None = None
    is_fallback: bool = False


@dataclass(frozen=True)
class Band:
    """Ordered rules that map the numeric column ``source`` to the text column ``name``."""

    name: str
    source: str
    rules: tuple[BandRule, ...]


@dataclass(frozen=True)
class DayYears:
    """A whole-years column derived from a signed day count (days / -365, truncated)."""

    name: str
    source: str


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[tuple[str, str], ...]
    id_column: str
    label: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    derived: tuple[DayYears, ...] = ()
    bands: tuple[Band, ...] = ()
    report_numeric: tuple[str, ...] = ()
    types: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        self.types.update(dict(self.columns))

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def features(self) -> list[str]:
        """Categorical columns, then numeric columns: the columns that get filled."""
        return list(self.categorical) + list(self.numeric)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, SIMPLE_TYPES[t], True) for c, t in self.columns]
        )

    def band(self, name: str) -> Band:
        for b in self.bands:
            if b.name == name:
                return b
        raise KeyError(name)

    def report_dimensions(self) -> list[str]:
        """Dimensions of the full report: categorical columns, chosen numeric columns, bands."""
        return list(self.categorical) + list(self.report_numeric) + [b.name for b in self.bands]


def spec_from_tables(
    roles: DataFrame,
    band_rules: DataFrame | None = None,
    derived: tuple[DayYears, ...] = (),
    report_numeric: tuple[str, ...] = (),
) -> TableSpec:
    """Build a spec from a column-roles table and an optional band-rules table.

    ``roles`` has position, column_name, data_type (int, double, string) and role
    (id, label, cat, num). ``band_rules`` has band_name, source_column, rule_order,
    lower, upper, lower_closed, upper_closed, label and is_fallback.
    """
    rows = sorted(roles.collect(), key=lambda r: r["position"])
    columns = tuple((r["column_name"], r["data_type"]) for r in rows)
    by_role: dict[str, list[str]] = {}
    for r in rows:
        by_role.setdefault(r["role"], []).append(r["column_name"])
    ids = by_role.get("id", [])
    labels = by_role.get("label", [])
    if len(labels) != 1:
        raise ValueError(f"expected one label column, found {labels}")
    bands: tuple[Band, ...] = ()
    if band_rules is not None:
        rule_rows = band_rules.collect()
        grouped: dict[str, list] = {}
        for r in rule_rows:
            grouped.setdefault(r["band_name"], []).append(r)
        ordered = sorted(grouped.items(), key=lambda kv: min(r["rule_id"] for r in kv[1]))
        built = []
        for name, rs in ordered:
            rs = sorted(rs, key=lambda r: r["rule_order"])
            sources = {r["source_column"] for r in rs}
            if len(sources) != 1:
                raise ValueError(f"band {name} reads more than one column: {sources}")
            built.append(
                Band(
                    name=name,
                    source=sources.pop(),
                    rules=tuple(
                        BandRule(
                            label=r["label"],
                            lower=r["lower"],
                            upper=r["upper"],
                            lower_closed=r["lower_closed"],
                            upper_closed=r["upper_closed"],
                            is_fallback=bool(r["is_fallback"]),
                        )
                        for r in rs
                    ),
                )
            )
        bands = tuple(built)
    return TableSpec(
        columns=columns,
        id_column=ids[0] if ids else None,
        label=labels[0],
        categorical=tuple(by_role.get("cat", [])),
        numeric=tuple(by_role.get("num", [])),
        derived=derived,
        bands=bands,
        report_numeric=report_numeric,
    )
