"""Lossless CSV export and import of postings."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.operators.validation import require_same_rows
from scrubline.sources.csv import read_csv
from scrubline.sources.readers import load
from scrubline.sources.schemas import POSTING_TEXT_COLUMNS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import export_csv, publishing


def postings_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Export the postings as CSV and load the files into the raw tier; return the loaded table.

    Descriptions contain line breaks, quotes and backslashes, which default CSV options corrupt. The
    table is published only if every record parses and the loaded rows match the exported rows.
    """
    raw_dir = f"{resolve_output_folder(spark, output_dir)}/raw"
    csv_path = f"{raw_dir}/job_postings_csv"
    table_path = f"{raw_dir}/job_postings"
    postings_df = load(spark, data_dir, "job_postings").select(
        "posting_id", *POSTING_TEXT_COLUMNS
    )
    with publishing(spark, table_path, replace) as staging_path:
        export_csv(postings_df, csv_path, replace=True)
        read_csv(spark, csv_path, postings_df.schema).write.parquet(staging_path)
        require_same_rows(
            postings_df,
            spark.read.schema(postings_df.schema).parquet(staging_path),
            "the loaded table",
        )
    return spark.read.schema(postings_df.schema).parquet(table_path)
