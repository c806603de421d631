"""Table writers that publish output folders atomically and never delete data."""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from scrubline.sources.csv import write_csv
from scrubline.sources.files import Location
from scrubline.tasks import open_writers

_ORIGIN_FILE = "_ORIGIN"

_log = logging.getLogger(__name__)


def _get_backup_location(target: Location) -> Location:
    """Return the backup location that holds the previous version while the new one is renamed into place."""
    return target.parent / f"_drafts/{target.name}-outgoing"


def recover_published_folder(spark: SparkSession, folder: str) -> Location:
    """Return the published folder, restoring its backup if a replacement was interrupted between renames."""
    target = Location(spark, folder)
    if (backup := _get_backup_location(target)).exists():
        backup.rename(
            target.parent / f"_superseded/{target.name}-{uuid4().hex}"
            if target.exists()
            else target
        )
    return target


@contextmanager
def publishing(
    spark: SparkSession, folder: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging folder and rename it to ``folder`` if the block succeeds.

    An existing folder raises FileExistsError unless ``replace`` is set, in which case it is archived in
    the sibling ``_superseded`` folder. Spark's readers ignore that folder and ``_drafts`` from interrupted runs.
    """
    target = recover_published_folder(spark, folder)
    if target.exists() and not replace:
        raise FileExistsError(
            f"{folder} already exists; pass replace=True to supersede it"
        )
    staging_dir = target.parent / f"_drafts/{target.name}-{uuid4().hex}"
    yield str(staging_dir)
    if replace and target.exists():
        target.rename(_get_backup_location(target))
    staging_dir.rename(target)
    recover_published_folder(spark, folder)
    _log.info("published %s", folder)


def publish_if_stale(
    spark: SparkSession, folder: str, fingerprint: str, write_fn: Callable[[str], None]
) -> None:
    """Stage and publish the output of ``write_fn``, unless the folder was built with the same input ``fingerprint``."""
    origin_file = recover_published_folder(spark, folder) / _ORIGIN_FILE
    if origin_file.exists() and origin_file.read_text() == fingerprint:
        _log.info("%s is up to date and is not built again", folder)
        return
    with publishing(spark, folder, replace=True) as staging_dir:
        write_fn(staging_dir)
        Location(spark, f"{staging_dir}/{_ORIGIN_FILE}").write_text(fingerprint)


def write_table(
    df: DataFrame, folder: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a new Parquet table and return the written table."""
    spark = df.sparkSession
    with publishing(spark, folder, replace) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(folder)


def write_split(
    df: DataFrame, staging_dir: str, destination: Column, table_names: Collection[str]
) -> None:
    """Write each row to its ``destination`` table under ``staging_dir`` in one pass.

    Tasks stream rows directly to their files without buffering them. Tables with no rows are written empty.
    """
    with open_writers(df.sparkSession, len(table_names)):
        df.withColumn("_table", destination).write.partitionBy("_table").parquet(
            staging_dir
        )
    folder = Location(df.sparkSession, staging_dir)
    for name in table_names:
        partition_dir = folder / f"_table={name}"
        if partition_dir.exists():
            partition_dir.rename(folder / name)
        else:
            df.limit(0).write.parquet(f"{staging_dir}/{name}")


def export_csv(
    df: DataFrame, folder: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Publish ``df`` as CSV files with headers."""
    with publishing(df.sparkSession, folder, replace) as staging_dir:
        write_csv(df, staging_dir, partition_by)


def create_catalog_table(df: DataFrame, table_name: str) -> DataFrame:
    """Save ``df`` as a new catalog table, such as ``silver.job_postings``, and return it. Fail if it exists."""
    df.write.saveAsTable(table_name, mode="errorifexists")
    return df.sparkSession.table(table_name)
