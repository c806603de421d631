"""Infer an initial :class:`DatasetSpec` for an unprofiled table of raw strings.

All statistics are computed over the full table. Only per-column aggregates and frequent values,
of which each column has a bounded number, are collected to the driver.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    lower,
    sha2,
    substring,
    trim,
    when,
)

from scrubline.functions.dates import to_date
from scrubline.functions.hashing import is_long
from scrubline.functions.numbers import is_plain_decimal, to_number
from scrubline.functions.text import matches_fully, null_if_placeholder
from scrubline.operators.cells import cells
from scrubline.plans.datasets.relations import find_relations
from scrubline.plans.datasets.spec import ColumnSpec, DatasetSpec, Imputation
from scrubline.session import run_in_parallel
from scrubline.sources.files import Location
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import publishing

COMMON_PLACEHOLDERS = (
    "",
    "-",
    "--",
    "?",
    "error",
    "missing",
    "n/a",
    "nan",
    "none",
    "null",
    "unknown",
)
# These may be valid values. Every column is checked for them, but they only count as placeholders if the data supports it.
NUMERIC_SENTINELS = ("-1", "-99", "-999", "9999")
CANDIDATE_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd.MM.yyyy",
    "yyyy-MM-dd HH:mm:ss",
)

# Minimum fraction of a column's cells for a value to count as frequent.
MIN_FREQUENT_RATIO = 0.005
# Minimum fraction of eligible cells or rows that must match to propose a type or relation.
MIN_MATCH_RATIO = 0.9
# A value that is anomalous in one column and appears in at least this many is a placeholder in all of them.
SHARED_COLUMNS = 3

# Digit strings that don't round-trip through a double: leading zeros or more than 15 digits.
_NUMERIC_CODE_PATTERN = r"0[0-9]++|[+-]?+[0-9]{16,}+"

_REPORT_SCHEMA = (
    "dataset string, column_name string, proposed_type string, readable_share double, "
    "placeholders array<string>, date_formats array<string>, formula string, formula_support double"
)


@dataclass(frozen=True)
class ColumnProposal:
    """An inferred column spec and its supporting statistics."""

    column: ColumnSpec
    readable_share: float | None
    formula_support: float | None = None


def _normalize_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Return each non-null cell as a trimmed, lowercase ``value``, with a ``digest`` for long non-numeric values."""
    values_df = (
        cells(raw, columns)
        .dropna()
        .select("column_name", lower(trim("cell")).alias("value"))
    )
    is_long_text = is_long("value") & ~is_plain_decimal("value")
    return values_df.withColumn("digest", when(is_long_text, sha2("value", 256)))


def _count_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Count ``cells`` per column and ``value``, grouping long values by ``digest`` instead."""
    short_value = when(isnull("digest"), col("value")).alias("value")
    return (
        _normalize_values(raw, columns)
        .groupBy("column_name", short_value, "digest")
        .agg(count("*").alias("cells"))
    )


def _resolve_digests(raw: DataFrame, candidates: list[Row]) -> list[Row]:
    """Fetch the values that were counted by digest."""
    hashed_rows = [row for row in candidates if row.digest]
    if not hashed_rows:
        return candidates
    values_df = _normalize_values(
        raw, sorted({row.column_name for row in hashed_rows})
    ).select("digest", "value")
    value_by_digest = dict(
        values_df.filter(col("digest").isin([row.digest for row in hashed_rows]))
        .distinct()
        .collect()
    )
    return [
        Row(**row.asDict() | {"value": value_by_digest.get(row.digest, row.value)})
        for row in candidates
    ]


def _build_parse_checks() -> dict[str, Column]:
    """Build a predicate for each type and date format that a value may parse as.

    Each sentinel's entry matches non-sentinel numbers with the same sign and at least half its magnitude.
    """
    # Most distinct values are IDs or words, so avoid trying every date format on them.
    date_candidate = when(substring("value", 1, 1).between("0", "9"), col("value"))
    date_checks = {
        fmt: to_date(date_candidate, [fmt]).isNotNull()
        for fmt in CANDIDATE_DATE_FORMATS
    }
    non_sentinel = to_number(null_if_placeholder("value", NUMERIC_SENTINELS))
    sentinel_checks = {
        sentinel: non_sentinel / float(sentinel) >= 0.5
        for sentinel in NUMERIC_SENTINELS
    }
    type_checks = {
        "number": is_plain_decimal("value"),
        "code": matches_fully("value", _NUMERIC_CODE_PATTERN),
        "date": greatest(*date_checks.values()),
    }
    return type_checks | date_checks | sentinel_checks


def _detect_placeholders(
    candidates: list[Row], column_stats: dict[str, Row]
) -> list[Row]:
    """Return the candidates that are common placeholders (including forms like "unknown / secret") or anomalous.

    A frequent value is anomalous if it is text in a numeric or date column, or a numeric sentinel with
    few other numbers near it. Appearing in several columns, like "yes" and "no" in flags, is not enough.
    """

    @cache
    def is_numeric_or_date(name: str) -> bool:
        sentinel_count = sum(
            row.cells
            for row in candidates
            if row.column_name == name and is_outlier_sentinel(row)
        )
        return (
            max(
                column_stats[name]["number"] - sentinel_count,
                column_stats[name]["date"],
            )
            * 2
            > column_stats[name]["cells"] - sentinel_count
        )

    def is_outlier_sentinel(row: Row) -> bool:
        return (
            row.value in NUMERIC_SENTINELS
            and column_stats[row.column_name][row.value]
            < (1 - MIN_MATCH_RATIO) * row.cells
        )

    def is_anomalous(row: Row) -> bool:
        return row.frequent and (
            is_outlier_sentinel(row)
            or not row.readable
            and is_numeric_or_date(row.column_name)
        )

    column_counts = Counter(row.value for row in candidates)
    shared_anomalies = {
        row.value
        for row in candidates
        if is_anomalous(row) and column_counts[row.value] >= SHARED_COLUMNS
    }
    return [
        row
        for row in candidates
        if row.value.partition(" / ")[0] in COMMON_PLACEHOLDERS
        or is_anomalous(row)
        or (
            row.value in shared_anomalies
            and (is_outlier_sentinel(row) or not row.readable)
        )
    ]


def _propose_column(
    name: str, stats: Row | None, placeholders: list[Row]
) -> ColumnProposal:
    column = ColumnSpec(name, placeholders=sorted(row.value for row in placeholders))
    populated_count = (
        stats["cells"] - sum(row.cells for row in placeholders) if stats else 0
    )
    if not populated_count:
        return ColumnProposal(column, None)
    numeric_count = stats["number"] - sum(
        row.cells for row in placeholders if row.readable
    )
    if stats["date"] >= MIN_MATCH_RATIO * populated_count:
        formats = sorted(
            (fmt for fmt in CANDIDATE_DATE_FORMATS if stats[fmt]),
            key=lambda fmt: -stats[fmt],
        )
        # Day-first and month-first formats can match the same values; keep only the one that parses more.
        ambiguous_formats = [
            fmt for fmt in formats if fmt in ("dd/MM/yyyy", "MM/dd/yyyy")
        ]
        formats = [fmt for fmt in formats if fmt not in ambiguous_formats[1:]]
        return ColumnProposal(
            replace(column, type="date", date_formats=formats),
            stats["date"] / populated_count,
        )
    if (
        numeric_count >= MIN_MATCH_RATIO * populated_count
        and stats["code"] < MIN_FREQUENT_RATIO * populated_count
    ):
        return ColumnProposal(
            replace(column, type="number"), numeric_count / populated_count
        )
    return ColumnProposal(column, 1.0)


def _infer_formulas(
    raw: DataFrame, numeric_specs: list[ColumnSpec]
) -> dict[str, tuple[str, float]]:
    """Return the best imputation formula and its support for each column in a sum or product relation."""
    numeric_df = raw.select(
        *[
            to_number(null_if_placeholder(trim(spec.name), spec.placeholders)).alias(
                spec.name
            )
            for spec in numeric_specs
        ]
    )
    formulas = {}
    for support, relation in sorted(find_relations(numeric_df, MIN_MATCH_RATIO)):
        formulas |= {
            name: (formula, support) for name, formula in relation.solved().items()
        }
    return formulas


def inspect_table(raw: DataFrame) -> list[ColumnProposal]:
    """Infer placeholders, a type and an imputation rule for each string column."""
    columns = [name for name, data_type in raw.dtypes if data_type == "string"]
    counts_df, row_count = run_in_parallel(
        raw.sparkSession, lambda: materialize(_count_values(raw, columns)), raw.count
    )
    checks = _build_parse_checks()
    match_counts = [
        F.sum(when(check, col("cells")).otherwise(0)).alias(name)
        for name, check in checks.items()
    ]
    is_frequent = col("cells") >= max(2, MIN_FREQUENT_RATIO * row_count)
    is_candidate = is_frequent | col("value").isin(
        *COMMON_PLACEHOLDERS, *NUMERIC_SENTINELS
    )
    flags = {
        "readable": coalesce(checks["number"] | checks["date"], lit(False)),
        "frequent": is_frequent,
    }
    stats_rows, candidates = run_in_parallel(
        raw.sparkSession,
        counts_df.groupBy("column_name")
        .agg(F.sum("cells").alias("cells"), *match_counts)
        .collect,
        counts_df.filter(is_candidate).withColumns(flags).collect,
    )
    column_stats = {row.column_name: row for row in stats_rows}
    placeholders = _detect_placeholders(_resolve_digests(raw, candidates), column_stats)
    proposals = {
        name: _propose_column(
            name,
            column_stats.get(name),
            [row for row in placeholders if row.column_name == name],
        )
        for name in columns
    }
    numeric_specs = [
        proposal.column
        for proposal in proposals.values()
        if proposal.column.type == "number"
    ]
    for name, (formula, support) in _infer_formulas(raw, numeric_specs).items():
        column = replace(
            proposals[name].column, impute=[Imputation("formula", formula)]
        )
        proposals[name] = replace(
            proposals[name], column=column, formula_support=support
        )
    return list(proposals.values())


def propose_spec(raw: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Write ``<name>/proposal/spec.json``, ready to edit and run, and return the findings behind it."""
    spark = raw.sparkSession
    proposals = inspect_table(raw)
    spec = DatasetSpec(name, [proposal.column for proposal in proposals])
    with publishing(
        spark, f"{output_dir}/{name}/proposal", replace=True
    ) as staging_dir:
        Location(spark, f"{staging_dir}/spec.json").write_text(spec.to_json())

    def to_report_row(proposal: ColumnProposal) -> tuple:
        column = proposal.column
        formats = column.date_formats if column.type == "date" else []
        formula = column.impute[0].using if column.impute else None
        details = (
            proposal.readable_share,
            column.placeholders,
            formats,
            formula,
            proposal.formula_support,
        )
        return (name, column.name, column.type, *details)

    return spark.createDataFrame(map(to_report_row, proposals), _REPORT_SCHEMA)


def dataset_infer_cleaning_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a cleaning spec for the transactions and postings tables from their data alone."""
    output_root = resolve_output_folder(spark, output_dir)
    table_names = ("cafe_transactions", "job_postings")
    jobs = [
        partial(propose_spec, load(spark, data_dir, name), name, output_root)
        for name in table_names
    ]
    return DataFrame.union(*run_in_parallel(spark, *jobs))
