"""Generate cleaning notes for a dataset so that its users don't have to read the spec."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Row

from scrubline.plans.datasets.spec import OUTCOMES, ColumnSpec, DatasetSpec
from scrubline.plans.notes import format_quoted_list

_IMPUTATION_TEMPLATES = {
    "formula": "Gaps are computed as `{}`.",
    "lookup": "Gaps are looked up by `{}`.",
    "median": "Gaps take the median of the rows with the same `{}`.",
    "most_frequent": "Gaps take the most frequent value of the rows with the same `{}`.",
}


def _steps(column: ColumnSpec, spec: DatasetSpec) -> Iterator[str]:
    yield f"The text of `{column.source or column.name}` is trimmed."
    if placeholders := [*spec.placeholders, *column.placeholders]:
        yield f"These count as missing: {format_quoted_list(placeholders)}."
    if column.extract:
        yield f"The first group of `{column.extract}` is kept."
    if column.mapping:
        yield f"These are replaced: {format_quoted_list(column.mapping)}."
    if column.use_mapping_sheet:
        yield "Labels are replaced according to the mapping sheet."
    if column.type != "text":
        expected_format = (
            "a plain decimal"
            if column.type == "number"
            else f"a date like {format_quoted_list(column.date_formats)}"
        )
        yield f"It is read as {expected_format}; anything else counts as missing."
    yield from (
        _IMPUTATION_TEMPLATES[step.method].format(step.using.replace("`", ""))
        for step in column.impute
    )
    if column.fallback is not None:
        yield f"Remaining gaps become {column.fallback}."
    if column.required:
        yield "Rows without a value are quarantined."


def render_cleaning_notes(spec: DatasetSpec, counts: Sequence[Row]) -> str:
    """Render each column's cleaning steps and outcome counts as Markdown. ``counts`` has one row per column."""
    summaries = {
        row.column_name: ", ".join(
            f"{row[f'{outcome}_cells']} {outcome}" for outcome in OUTCOMES
        )
        for row in counts
    }
    lines = [
        f"# {spec.name}",
        "",
        f"Repeated rows are {'dropped' if spec.drop_repeated_rows else 'kept'}.",
    ]
    for column in spec.columns:
        steps = [
            f"{number}. {step}"
            for number, step in enumerate(_steps(column, spec), start=1)
        ]
        lines += [
            "",
            f"## {column.name}",
            "",
            *steps,
            "",
            f"Accepted cells: {summaries.get(column.name, 'none')}.",
        ]
    return "\n".join(lines) + "\n"
