"""Write notes that document a table's cleaning steps for its users."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from scrubline.sources.files import Location

# Spark's readers skip files whose names start with an underscore.
NOTES_FILE = "_NOTES.md"


def format_quoted_list(values: Iterable[str]) -> str:
    """Join the values with commas, quoting each so that whitespace is visible."""
    return ", ".join(f'"{value}"' for value in values)


def format_mapping(mapping: Mapping[str, object]) -> str:
    """Format a small mapping as comma-separated ``key: value`` pairs."""
    return ", ".join(f"{key}: {value}" for key, value in mapping.items())


def write_notes(
    spark: SparkSession,
    folder: str,
    title: str,
    steps: Iterable[str],
    row_counts: Mapping[str, int],
) -> None:
    """Write a notes file with the numbered steps and row counts to a folder before it is published."""
    numbered_steps = [f"{number}. {step}" for number, step in enumerate(steps, start=1)]
    lines = [
        f"# {title}",
        "",
        *numbered_steps,
        "",
        f"Rows {format_mapping(row_counts)}.",
        "",
    ]
    Location(spark, f"{folder}/{NOTES_FILE}").write_text("\n".join(lines))
