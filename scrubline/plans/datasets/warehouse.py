"""Run both built-in cleaning pipelines, reading from and writing to the session catalog."""

from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    unix_date,
)

from scrubline.functions.numbers import money_sum
from scrubline.plans.cafe.publishing import (
    get_quarantined_rows,
    build_numbered_orders,
    standard_reports,
)
from scrubline.plans.cafe.rules import DEFAULT_RULES as DEFAULT_CAFE_RULES
from scrubline.plans.cafe.rules import CafeRules
from scrubline.plans.postings.cleaning import clean_postings
from scrubline.plans.postings.rules import DEFAULT_RULES as DEFAULT_POSTING_RULES
from scrubline.plans.postings.rules import PostingRules
from scrubline.session import run_in_parallel
from scrubline.sources.files import Location
from scrubline.sources.readers import (
    get_catalog_table_name,
    read_table,
    row_salt,
    repartition_small_scan,
    get_table_path,
)
from scrubline.sources.schemas import SCHEMAS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import write_table


class TableNames(NamedTuple):
    """Qualified names of the two raw input tables and the three output tables."""

    raw_transactions: str
    raw_postings: str
    orders: str
    quarantined: str
    postings: str


def clean_in_catalog(
    spark: SparkSession,
    names: TableNames,
    output_dir: str,
    replace: bool = False,
    cafe_rules: CafeRules = DEFAULT_CAFE_RULES,
    posting_rules: PostingRules = DEFAULT_POSTING_RULES,
) -> dict[str, DataFrame]:
    """Clean the raw catalog tables into external tables under ``output_dir`` and return the cafe reports.

    Tables are registered only after all files are written. With ``replace``, an existing table is
    renamed to ``<name>_superseded_<suffix>``; without it, ``FileExistsError`` is raised before any write.
    """
    transactions_df = read_table(
        spark, names.raw_transactions, SCHEMAS["cafe_transactions"], "catalog"
    )
    postings_df = repartition_small_scan(
        read_table(spark, names.raw_postings, SCHEMAS["job_postings"], "catalog"),
        "posting_id",
    )
    builders = {
        names.orders: lambda: build_numbered_orders(
            transactions_df, cafe_rules, row_salt(transactions_df)
        ),
        names.quarantined: lambda: get_quarantined_rows(transactions_df, cafe_rules),
        names.postings: lambda: clean_postings(postings_df, posting_rules),
    }
    existing_tables = list(filter(spark.catalog.tableExists, builders))
    if existing_tables and not replace:
        raise FileExistsError(
            f"{', '.join(existing_tables)} already exists; pass replace=True to supersede it"
        )

    run_id = uuid4().hex
    paths = {
        name: Location(spark, f"{output_dir}/{name}-{run_id}").qualified
        for name in builders
    }
    run_in_parallel(
        spark,
        *[
            lambda name=name: builders[name]().write.parquet(paths[name])
            for name in builders
        ],
    )
    for name, path in paths.items():
        if name in existing_tables:
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
                [name, f"{name}_superseded_{run_id}"],
            )
        spark.catalog.createTable(name, path, "parquet")
    return {
        name: build_report(spark.table(names.orders))
        for name, build_report in standard_reports(cafe_rules).items()
    }


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count and ``control_total``.

    The control total sums numeric values, days since the Unix epoch or string lengths, depending on the type.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        measure = {"string": length, "date": unix_date}.get(data_type, col)(name)
        total = (
            money_sum(measure)
            if data_type == "double"
            else F.sum(measure.cast("decimal(20)")).cast("double")
        )
        return struct(
            lit(name.lower()).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count_if(isnull(name)).alias("null_cells"),
            coalesce(total, lit(0.0)).alias("control_total"),
        )

    return df.agg(
        array(*[build_column_stats(*column) for column in df.dtypes]).alias("all")
    ).select(inline("all"))


def dataset_clean_in_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Clean both raw tables through the catalog and return per-column control totals for the cleaned tables.

    Input files are registered in place, in a schema specific to their data directory. The cleaned schema is
    likewise specific to the output directory. Use :func:`clean_in_catalog` for custom table names.
    """

    def ensure_schema(layer: str, path: str) -> str:
        name = f"{layer}_{sha256(path.encode()).hexdigest()[:12]}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION ?",
            [Location(spark, f"{catalog_dir}/{layer}").qualified],
        )
        return name

    def register_raw_table(table: str) -> str:
        name = f"{ensure_schema('raw', data_dir + catalog_dir)}.{table}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name,
                Location(spark, get_table_path(data_dir, table)).qualified,
                "parquet",
            )
        spark.catalog.refreshTable(name)
        return name

    catalog_dir = f"{resolve_output_folder(spark, output_dir)}/catalog"
    cleaned_schema = ensure_schema("cleaned", catalog_dir)
    input_tables = [
        get_catalog_table_name(data_dir, table) or register_raw_table(table)
        for table in ("cafe_transactions", "job_postings")
    ]
    names = TableNames(
        *input_tables,
        *[
            f"{cleaned_schema}.{table}"
            for table in ("orders", "quarantined", "postings")
        ],
    )
    for report_name, report_df in clean_in_catalog(
        spark, names, f"{catalog_dir}/cleaned", replace
    ).items():
        write_table(report_df, f"{catalog_dir}/reports/{report_name}", replace=True)
    order_totals_df, posting_totals_df = (
        compute_control_totals(spark.table(f"{cleaned_schema}.{table}")).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("orders", "postings")
    )
    return order_totals_df.union(posting_totals_df)
