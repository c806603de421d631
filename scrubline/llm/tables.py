"""Schemas and loaders for the corpus jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrubline.operators.validation import checksum
from scrubline.sources.readers import (
    list_input_files,
    repartition_small_scan,
    get_table_path,
)

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<double>",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` and conform it to the declared schema. Numeric columns may be stored in any width."""
    raw_df = spark.read.parquet(get_table_path(data_dir, table))
    return raw_df.to(StructType.fromDDL(CORPUS_TABLES[table]))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning it if there are too few files to use all cores."""
    return repartition_small_scan(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def table_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a version string that changes whenever one of the table's files is added, removed or rewritten."""
    return f"{table} {checksum(list_input_files(spark.read.parquet(get_table_path(data_dir, table))))}"
