"""CSV readers and writers for lossless round trips.

Quotes are escaped by doubling, and whitespace and line breaks are preserved. Null is written as
an empty field and an empty string as ``""``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default would drop NUL characters from any value that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers to a new folder."""
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(folder)


def read_csv(
    spark: SparkSession, location: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or malformed record."""
    # Spark reads fields equal to nullValue as null. With a sentinel that never occurs in the data,
    # only unquoted empty fields become null and "" remains an empty string.
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**{**_DIALECT, **strict_options, "lineSep": line_sep})
        .csv(location)
    )


def read_external_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV exported by another tool as string columns named by the header, detecting LF or CRLF endings."""
    first_line = spark.read.text(location, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    return read_csv(
        spark,
        location,
        spark.read.options(header=True, escape='"').csv(location).schema,
        line_sep,
    )
