"""Raw-tier ingestion: load CSV files, validate rows and merge duplicate transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, when

from scrubline.functions.csv_lines import (
    line_content,
    classify_line,
    split_fields,
    unquote,
)
from scrubline.functions.dates import to_date
from scrubline.functions.text import is_missing
from scrubline.operators.consensus import find_duplicate_keys, vote_by_column
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.operators.missing import nullify_placeholders
from scrubline.operators.validation import quarantine
from scrubline.plans.cafe.cleaning import with_recorded_amounts
from scrubline.plans.cafe.rules import PLACEHOLDERS
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load
from scrubline.sources.schemas import TRANSACTION_COLUMNS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.store import TableStore
from scrubline.sources.writers import write_table
from scrubline.tasks import bounded_tasks

RECORDS_TABLE = "raw/cafe_transactions"
MALFORMED_LINES_TABLE = "quarantine/malformed_lines"
SKIPPED_LINES_TABLE = "log/skipped_lines"
LOADED_FILES_TABLE = "log/loaded_files"


def with_line_status(lines_df: DataFrame) -> DataFrame:
    """Add each CSV line's ``content`` and its parse ``status`` against the cafe transaction columns."""
    content_df = lines_df.withColumn("content", line_content("line"))
    return content_df.withColumn(
        "status", classify_line("content", TRANSACTION_COLUMNS)
    )


def ingest_lines(lines_df: DataFrame, store: TableStore) -> None:
    """Ingest the files that haven't been loaded yet, committing their lines and names in one transaction."""
    if LOADED_FILES_TABLE in store:
        lines_df = lookup_join(
            lines_df,
            store.read(LOADED_FILES_TABLE).select("file_name"),
            ["file_name"],
            "left_anti",
        )
        if lines_df.isEmpty():
            return
    status = col("status")
    metadata_columns = ["line_id", "file_name", "line_no", "status"]
    classified_df = with_line_status(lines_df).withColumn(
        "fields", when(status == "ok", split_fields("content"))
    )
    data_columns = [
        unquote(col("fields")[index]).alias(name)
        for index, name in enumerate(TRANSACTION_COLUMNS)
    ]
    parsed_df = classified_df.select(
        *metadata_columns,
        *data_columns,
        when(status == "malformed", col("line")).alias("line"),
    )
    destination = (
        when(status == "ok", RECORDS_TABLE)
        .when(status == "malformed", MALFORMED_LINES_TABLE)
        .otherwise(SKIPPED_LINES_TABLE)
    )
    columns_by_table = {
        RECORDS_TABLE: metadata_columns + TRANSACTION_COLUMNS,
        MALFORMED_LINES_TABLE: [*metadata_columns, "line"],
        SKIPPED_LINES_TABLE: metadata_columns,
    }
    files_df = lines_df.groupBy("file_name").agg(count("*").alias("lines"))
    with store.transaction():
        run_in_parallel(
            store.spark,
            lambda: store.append_split(parsed_df, destination, columns_by_table),
            lambda: store.append(LOADED_FILES_TABLE, files_df),
        )


def cafe_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file into the raw tier exactly once, and return the status of every line.

    Malformed lines are quarantined with their file and line number instead of failing the load.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, output_dir)}/cafe_intake")
    ingest_lines(load(spark, data_dir, "cafe_csv_lines"), store)
    return (
        store.read(RECORDS_TABLE)
        .unionByName(store.read(MALFORMED_LINES_TABLE), allowMissingColumns=True)
        .unionByName(store.read(SKIPPED_LINES_TABLE), allowMissingColumns=True)
        .select("line_id", "status", *TRANSACTION_COLUMNS)
    )


def _is_missing_id() -> Column:
    return is_missing("transaction_id", (*PLACEHOLDERS, ""))


def cafe_validate_and_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Accept the rows that cleaning can repair; quarantine and return the rest with all failure reasons.

    Missing values are repairable. Unparseable values, negative amounts and missing or conflicting ids are not.
    """
    raw_df = load(spark, data_dir, "cafe_transactions")
    duplicate_keys_df = find_duplicate_keys(
        raw_df.filter(~_is_missing_id()), "transaction_id"
    )

    def is_unparseable(name: str, parsed_value: Column) -> Column:
        return parsed_value.isNull() & ~is_missing(name, PLACEHOLDERS)

    failure_conditions = {
        "no_id": _is_missing_id(),
        "conflicting_id": col("differ"),
        "bad_quantity": is_unparseable("quantity", col("recorded_quantity")),
        "bad_price": is_unparseable("price_per_unit", col("recorded_price")),
        "bad_total": is_unparseable("total_spent", col("recorded_total")),
        "negative_amount": least(
            "recorded_quantity", "recorded_price", "recorded_total"
        )
        < 0,
        "bad_date": is_unparseable("transaction_date", to_date("transaction_date")),
    }
    folder = f"{resolve_output_folder(spark, output_dir)}/validated/cafe_transactions"
    with bounded_tasks(spark, raw_df.count()):
        df = with_recorded_amounts(
            Lookup(
                duplicate_keys_df.filter("differ"), ["transaction_id"], uses="copies"
            ).join(raw_df)
        )
        return quarantine(df, TRANSACTION_COLUMNS, failure_conditions, folder, replace)


def merge_duplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate to one record per id. Only the few duplicated ids go through per-column voting."""
    key, *columns = TRANSACTION_COLUMNS
    duplicate_lookup = Lookup(
        find_duplicate_keys(df, key).select(key, "copies"), [key], uses="copies"
    )
    normalized_df = nullify_placeholders(df, dict.fromkeys(columns, PLACEHOLDERS))
    unique_df = duplicate_lookup.join(normalized_df, how="left_anti").withColumns(
        {"copies": lit(1), "conflicts": lit(0)}
    )
    merged_df = vote_by_column(
        duplicate_lookup.join(normalized_df, how="left_semi"), key, columns
    ).join(duplicate_lookup.table, key)
    return unique_df.unionByName(merged_df.withColumnRenamed("disputed", "conflicts"))


def cafe_merge_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Merge duplicate transactions, filling values missing in one copy from the others.

    Rows without a usable id can't be matched and are written to a quarantine table.
    """
    raw_df = load(spark, data_dir, "cafe_transactions")
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantine/cafe_transactions_without_id"
    merged_df, _ = run_in_parallel(
        spark,
        lambda: merge_duplicate_records(raw_df.filter(~_is_missing_id())),
        lambda: write_table(raw_df.filter(_is_missing_id()), quarantine_path, replace),
    )
    return merged_df
