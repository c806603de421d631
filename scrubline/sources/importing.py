"""Import tables from CSV, other file formats or a catalog into the input data folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, localtimestamp, monotonically_increasing_id

from scrubline.sources.readers import conform_to_schema, get_table_path
from scrubline.sources.schemas import SCHEMAS
from scrubline.sources.writers import write_table


def import_table(
    df: DataFrame, data_dir: str, table: str, replace: bool = False
) -> DataFrame:
    """Cast ``df`` to a known input table's schema, write it and return the written table.

    For job postings, a missing ``posting_id`` column is generated in file order and a missing
    ``scraped_at`` column defaults to the current timestamp.
    """
    schema = SCHEMAS[table]
    if table == "job_postings":
        ingestion_columns = {
            "posting_id": monotonically_increasing_id() + 1,
            "scraped_at": localtimestamp(),
        }
        df = df.withColumns(
            {
                name: expr
                for name, expr in ingestion_columns.items()
                if name not in df.columns
            }
        )
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if field.name in df.columns
    }
    return write_table(
        conform_to_schema(df.withColumns(casts), schema, table),
        get_table_path(data_dir, table),
        replace,
    )
