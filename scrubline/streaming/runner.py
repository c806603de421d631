"""Write a stream to a :class:`TableStore` with exactly-once semantics.

These jobs never drop late rows, so they cannot use watermarks. Small state, such as counts per file or
week, is kept in Spark's state store. State that grows with the stream is kept in the store's tables,
which lets a batch be reduced before the shuffle. Spark's streaming deduplication cannot do that.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from scrubline.sources.readers import (
    get_catalog_table_name,
    conform_to_schema,
    read_stream,
    get_table_path,
)
from scrubline.sources.schemas import SCHEMAS
from scrubline.sources.scratch import discarding_steps
from scrubline.sources.store import TableStore

_SOURCE = "stream"


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and cleanup settings for a stream.

    Without an ``interval``, a job processes all available files and returns, which suits scheduled
    runs. With one, such as ``"1 minute"``, it polls for new files until its query is stopped.
    ``remove_superseded`` deletes, after each batch, the directories that this run wrote and has since merged.
    """

    files_per_batch: int = 10_000
    interval: str | None = None
    remove_superseded: bool = False


AVAILABLE_NOW = StreamSettings()


def load_stream(
    spark: SparkSession, data_dir: str, table: str, settings: StreamSettings
) -> DataFrame:
    """Load a known input table as a streaming DataFrame."""
    if catalog_table := get_catalog_table_name(data_dir, table):
        stream_df = spark.readStream.option(
            "maxFilesPerTrigger", settings.files_per_batch
        ).table(catalog_table)
        return conform_to_schema(stream_df, SCHEMAS[table], catalog_table)
    return read_stream(
        spark, get_table_path(data_dir, table), SCHEMAS[table], settings.files_per_batch
    )


def run_query(
    writer: DataStreamWriter, checkpoint_dir: str, settings: StreamSettings
) -> None:
    """Start or resume the query from its checkpoint and wait for it to terminate."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def apply_batches(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch inside a transaction that also records the batch ID."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(_SOURCE, batch_id):
            # A replayed batch must still be fully consumed so that Spark can commit its own state.
            batch_df.write.format("noop").mode("append").save()
            return
        with discarding_steps(), store.transaction(_SOURCE, batch_id):
            process_batch(batch_df)
        if settings.remove_superseded:
            store.remove_superseded()

    run_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once),
        f"{store.root}/_checkpoint",
        settings,
    )
    if store.version == 0:
        # No files have arrived yet. Process an empty batch so the tables exist for readers.
        with store.transaction():
            process_batch(store.spark.createDataFrame([], stream_df.schema))


def upsert_aggregates(
    aggregates_df: DataFrame,
    store: TableStore,
    table: str,
    key_columns: Sequence[str],
    settings: StreamSettings,
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into a table, and return that table."""
    apply_batches(
        aggregates_df,
        store,
        lambda updates_df: store.upsert(table, updates_df, key_columns),
        settings,
        "update",
    )
    return store.read(table)
