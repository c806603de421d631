"""Clean any table of raw strings according to a :class:`DatasetSpec`."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from scrubline.functions.choices import first_match
from scrubline.functions.dates import to_date
from scrubline.functions.numbers import to_number
from scrubline.functions.text import extract_group, fold, lookup, null_if_placeholder
from scrubline.operators.cells import cells
from scrubline.operators.missing import GroupImputer, most_frequent
from scrubline.operators.quantiles import exact_median
from scrubline.operators.validation import quarantine
from scrubline.operators.vocabulary import map_labels
from scrubline.plans.datasets.notes import render_cleaning_notes
from scrubline.plans.datasets.spec import (
    OUTCOMES,
    TYPES,
    ColumnSpec,
    DatasetSpec,
    Imputation,
    bundled_spec,
)
from scrubline.session import run_in_parallel
from scrubline.sources.files import Location
from scrubline.sources.readers import check_schema, load
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import publishing
from scrubline.tasks import bounded_tasks

_STATISTICS = {"median": exact_median, "most_frequent": most_frequent}


def _extract_text(column: ColumnSpec, spec: DatasetSpec) -> Column:
    text = null_if_placeholder(
        trim(column.source or column.name), [*spec.placeholders, *column.placeholders]
    )
    return extract_group(text, column.extract) if column.extract else text


def _parse_column(column: ColumnSpec) -> Column:
    if column.type == "number":
        return to_number(column.name)
    return (
        to_date(column.name, column.date_formats)
        if column.type == "date"
        else F.col(column.name)
    )


def _outcome_column_name(column: ColumnSpec) -> str:
    return f"_outcome_{column.name}"


def _parse_cells(
    raw: DataFrame, spec: DatasetSpec, sheet: DataFrame | None
) -> DataFrame:
    """Nullify placeholders, apply mappings and parse each column, recording each cell's initial outcome."""
    df = raw.withColumns(
        {f"_text_{column.name}": _extract_text(column, spec) for column in spec.columns}
    )
    texts = {column.name: F.col(f"_text_{column.name}") for column in spec.columns}
    df = df.withColumns(
        {
            col.name: coalesce(lookup(texts[col.name], col.mapping), texts[col.name])
            for col in spec.columns
        }
    )
    if fields := [column.name for column in spec.columns if column.use_mapping_sheet]:
        if sheet is None:
            raise ValueError(
                f"{spec.name}: a mapping sheet is needed for {', '.join(fields)}"
            )
        df = map_labels(df, sheet, fields)

    parsed_columns = {}
    for column in spec.columns:
        parsed_columns[column.name] = parsed = _parse_column(column)
        outcomes = {
            "missing": parsed.isNull(),
            "mapped": F.col(column.name) != texts[column.name],
        }
        parsed_columns[_outcome_column_name(column)] = first_match(
            outcomes.items(), "kept"
        )
    return df.withColumns(parsed_columns).select(
        *dict.fromkeys([*raw.columns, *parsed_columns])
    )


def _apply_imputation(df: DataFrame, name: str, step: Imputation) -> DataFrame:
    if step.method in _STATISTICS:
        grouped = df.withColumn("_group", fold(F.col(step.using).cast("string")))
        return (
            GroupImputer(grouped, name, "_group", _STATISTICS[step.method])
            .fill(grouped)
            .drop("_group")
        )
    value = (
        expr(step.using) if step.method == "formula" else lookup(step.using, step.table)
    )
    return df.withColumn(name, coalesce(name, value.cast(df.schema[name].dataType)))


def _record_fill_outcome(df: DataFrame, column: ColumnSpec, outcome: str) -> DataFrame:
    newly_filled = (F.col(_outcome_column_name(column)) == "missing") & isnotnull(
        column.name
    )
    return df.withColumn(
        _outcome_column_name(column),
        when(newly_filled, outcome).otherwise(F.col(_outcome_column_name(column))),
    )


def apply_spec(
    raw: DataFrame, spec: DatasetSpec, sheet: DataFrame | None = None
) -> DataFrame:
    """Return the cleaned rows with a ``provenance`` struct holding the outcome for each declared column."""
    source_fields = [
        StructField(column.source or column.name, StringType())
        for column in spec.columns
    ]
    check_schema(raw.schema, StructType(source_fields), spec.name)
    df = _parse_cells(raw.distinct() if spec.drop_repeated_rows else raw, spec, sheet)
    needs_statistics = any(
        step.method in _STATISTICS for column in spec.columns for step in column.impute
    )
    if needs_statistics and spec.drop_repeated_rows:
        # Each statistic reads only its own columns, but would rerun the deduplication unless it is materialized.
        df = materialize(df)
    for column in spec.columns:
        for step in column.impute:
            df = _record_fill_outcome(
                _apply_imputation(df, column.name, step), column, "imputed"
            )
        if column.fallback is not None:
            fallback = coalesce(
                column.name, lit(column.fallback).cast(TYPES[column.type])
            )
            df = _record_fill_outcome(
                df.withColumn(column.name, fallback), column, "fallback"
            )
    provenance = struct(
        *[
            F.col(_outcome_column_name(column)).alias(column.name)
            for column in spec.columns
        ]
    )
    return df.withColumn("provenance", provenance).drop(
        *map(_outcome_column_name, spec.columns)
    )


def _count_outcomes(cleaned: DataFrame) -> DataFrame:
    """Count the cells of each declared column by outcome."""
    provenance = cleaned.select("provenance.*")
    patterns = provenance.groupBy(*provenance.columns).agg(count("*").alias("_rows"))
    counts = [
        F.sum(when(F.col("cell") == outcome, F.col("_rows")).otherwise(0)).alias(
            f"{outcome}_cells"
        )
        for outcome in OUTCOMES
    ]
    return (
        cells(patterns, provenance.columns, ["_rows"])
        .groupBy("column_name")
        .agg(*counts)
    )


def clean_dataset(
    raw: DataFrame,
    spec: DatasetSpec,
    output_dir: str,
    sheet: DataFrame | None = None,
    replace: bool = False,
) -> DataFrame:
    """Clean the table, write it to ``<name>/cleaned`` and return the outcome counts per column.

    That folder holds the ``accepted`` and ``quarantined`` rows. The applied specification and
    human-readable notes on every step are written to ``<name>/docs``.
    """
    spark = raw.sparkSession
    folder = f"{output_dir}/{spec.name}"
    failure_conditions = {
        f"no_{column.name}": isnull(column.name)
        for column in spec.columns
        if column.required
    }
    with bounded_tasks(spark, raw.count()):
        cleaned = apply_spec(raw, spec, sheet)
        quarantine(
            cleaned, cleaned.columns, failure_conditions, f"{folder}/cleaned", replace
        )
        counts = materialize(
            _count_outcomes(
                spark.read.schema(cleaned.schema).parquet(f"{folder}/cleaned/accepted")
            )
        )
    with publishing(spark, f"{folder}/docs", replace=True) as staging_dir:
        Location(spark, f"{staging_dir}/spec.json").write_text(spec.to_json())
        Location(spark, f"{staging_dir}/notes.md").write_text(
            render_cleaning_notes(spec, counts.collect())
        )
    return counts.select(lit(spec.name).alias("dataset"), "*")


def dataset_clean_by_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Clean the transactions and postings using their bundled specifications, and report outcomes per column.

    A new dataset only needs its own specification and a call to :func:`clean_dataset`.
    """
    root = resolve_output_folder(spark, output_dir)
    sheet = load(spark, data_dir, "label_mappings")
    jobs = [
        partial(
            clean_dataset,
            load(spark, data_dir, name),
            bundled_spec(name),
            root,
            sheet,
            replace,
        )
        for name in ("cafe_transactions", "job_postings")
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, *jobs))
