"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scrubline.sources.files import Location

_scratch_root_lock = threading.Lock()
_steps_to_discard: ContextVar[list[Location] | None] = ContextVar(
    "steps_to_discard", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    with _scratch_root_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="scrubline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/scrubline-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back to avoid recomputation.

    The copy survives executor loss, truncates the lineage, allows downstream column pruning, and
    gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "step")
    df.write.parquet(folder, mode="errorifexists")
    if (cleanup_paths := _steps_to_discard.get()) is not None:
        cleanup_paths.append(Location(spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete only the folders that :func:`materialize` created inside the block.

    DataFrames built inside the block must be consumed before it exits.
    """
    cleanup_paths: list[Location] = []
    token = _steps_to_discard.set(cleanup_paths)
    try:
        yield
    finally:
        _steps_to_discard.reset(token)
        for path in cleanup_paths:
            path.delete()
