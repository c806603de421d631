"""Batch and streaming table readers with schema validation."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.types import DataType, StructType

from scrubline.functions.hashing import row_hash
from scrubline.sources.csv import read_csv, read_external_csv
from scrubline.sources.files import Location
from scrubline.sources.schemas import SCHEMAS

_CATALOG_PREFIX = "catalog:"
_ROWS_PER_BLOCK = 1024


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _type_name(data_type: DataType) -> str:
    # A session setting determines whether a file's timestamps are inferred with a time zone.
    return data_type.simpleString().removesuffix("_ntz")


def check_schema(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Raise a SchemaError listing all missing or mistyped columns. Name case and extra columns are ignored."""
    actual_types = {
        field.name.lower(): _type_name(field.dataType) for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name.lower())
        expected = _type_name(field.dataType)
        if actual is None:
            errors.append(f"column {field.name} is absent")
        elif actual != expected:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate ``df`` against the schema and select only the declared columns, in order."""
    check_schema(df.schema, schema, table)
    return df.select(*schema.names)


def read_table(
    spark: SparkSession, location: str, schema: StructType, source: str = "parquet"
) -> DataFrame:
    """Read ``parquet``, ``orc`` or ``csv`` files, or a ``catalog`` table, and validate the schema."""
    if source == "csv":
        return read_csv(spark, location, schema)
    if source == "catalog":
        return conform_to_schema(spark.table(location), schema, location)
    check_schema(spark.read.load(location, source).schema, schema, location)
    return spark.read.load(location, source, schema)


def read_without_schema(
    spark: SparkSession, location: str, source: str = "parquet"
) -> DataFrame:
    """Read a table with no declared schema, normalizing names such as ``Price Per Unit`` to ``price_per_unit``."""
    if source == "csv":
        df = read_external_csv(spark, location)
    else:
        df = (
            spark.table(location)
            if source == "catalog"
            else spark.read.load(location, source)
        )
    return df.toDF(
        *[re.sub(r"\W+", "_", name).strip("_").lower() for name in df.columns]
    )


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def get_catalog_table_name(data_dir: str, table: str) -> str | None:
    """Return the qualified table name if ``data_dir`` has the form ``catalog:<database>``, otherwise None."""
    return (
        f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{table}"
        if str(data_dir).startswith(_CATALOG_PREFIX)
        else None
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a known input table from the ``<table>.parquet`` file or folder, or from a catalog table or view."""
    if qualified_name := get_catalog_table_name(data_dir, table):
        return read_table(spark, qualified_name, SCHEMAS[table], "catalog")
    path = get_table_path(data_dir, table)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"the input table {path} doesn't exist")
    return read_table(spark, path, SCHEMAS[table])


def load_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table like :func:`load`, but without enforcing its declared schema."""
    qualified_name = get_catalog_table_name(data_dir, table)
    return (
        spark.table(qualified_name)
        if qualified_name
        else spark.read.parquet(get_table_path(data_dir, table))
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few partitions to use half the cores; otherwise return it unchanged.

    Even a few megabytes of compressed text can take seconds to search. ``key`` should be unique.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Call :func:`load` and repartition small scans, for jobs whose per-row work far outweighs the shuffle cost."""
    return repartition_small_scan(load(spark, data_dir, table), SCHEMAS[table].names[0])


def read_stream(
    spark: SparkSession, location: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    source_path = Location(spark, location)
    if any(not name.startswith(("_", ".")) for name in source_path.children()):
        check_schema(spark.read.parquet(location).schema, schema, location)
    # The file source requires a folder or a glob, so pass a single file as a glob.
    pattern = (
        f"{source_path.parent}/{{{source_path.name}}}"
        if source_path.is_file()
        else location
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def row_salt(df: DataFrame) -> Column:
    """Return a row salt that is deterministic across reads and retries.

    For Parquet, this hashes the file name and row index block, which spreads out even identical
    rows. Views and other formats have no row index metadata, so they fall back to a row hash.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return row_hash(*df.columns)
    return xxhash64(
        "_metadata.file_name", floor(col("_metadata.row_index") / _ROWS_PER_BLOCK)
    )


def list_input_files(df: DataFrame) -> DataFrame | None:
    """Return the name, size and modification time of each input file, or None for a view."""
    try:
        return df.select(
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).distinct()
    except AnalysisException:
        return None
