"""Declarative dataset cleaning specs with JSON serialization."""

import json
from dataclasses import asdict, dataclass, field
from importlib import resources
from typing import Any

from scrubline.functions.dates import ISO_FORMAT

TYPES = {"text": "string", "number": "double", "date": "date"}
METHODS = ("formula", "lookup", "median", "most_frequent")

# Possible cleaning outcomes for a cell.
OUTCOMES = ("kept", "mapped", "imputed", "fallback", "missing")


@dataclass(frozen=True)
class Imputation:
    """A strategy for imputing missing values.

    ``formula`` evaluates ``using`` as a Spark SQL expression over the row. ``lookup`` treats the
    ``using`` column as a key into ``table``. ``median`` and ``most_frequent`` take the median or
    mode, grouped by the ``using`` column.
    """

    method: str
    using: str
    table: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"unknown imputation method {self.method!r}; choose from {METHODS}"
            )


@dataclass(frozen=True)
class ColumnSpec:
    """Cleaning rules for one column, applied in field order.

    The raw text comes from ``source``, which defaults to ``name``. ``extract`` is a regular
    expression whose first capture group is kept. ``mapping`` and the mapping sheet replace labels.
    Rows are quarantined if a ``required`` column is still null after all steps.
    """

    name: str
    source: str | None = None
    placeholders: list[str] = field(default_factory=list)
    extract: str | None = None
    mapping: dict[str, str] = field(default_factory=dict)
    use_mapping_sheet: bool = False
    type: str = "text"
    date_formats: list[str] = field(default_factory=lambda: [ISO_FORMAT])
    impute: list[Imputation] = field(default_factory=list)
    fallback: str | float | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in TYPES:
            raise ValueError(
                f"column {self.name}: unknown type {self.type!r}; choose from {tuple(TYPES)}"
            )


@dataclass(frozen=True)
class DatasetSpec:
    """Cleaning rules for a dataset.

    ``placeholders`` apply to all columns. Columns are imputed in order; unlisted ones pass through.
    """

    name: str
    columns: list[ColumnSpec]
    placeholders: list[str] = field(default_factory=list)
    drop_repeated_rows: bool = False

    @classmethod
    def from_json(cls, text: str) -> "DatasetSpec":
        config = json.loads(text)
        columns = [
            ColumnSpec(
                **{
                    **column,
                    "impute": [Imputation(**step) for step in column.get("impute", [])],
                }
            )
            for column in config.pop("columns")
        ]
        return cls(columns=columns, **config)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)


def bundled_spec(name: str) -> DatasetSpec:
    """Load a spec bundled with the library by name."""
    return DatasetSpec.from_json(
        (resources.files(__package__) / "specs" / f"{name}.json").read_text("utf-8")
    )
