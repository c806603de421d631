"""Temporary Spark config overrides that keep per-task memory bounded as tables grow.

Spark sizes tasks by compressed bytes, and short repetitive strings expand to 20 times that size when
sorted or grouped. Overrides apply to actions on any thread while the context is active, and the
original session config is restored on exit. Stricter session values take precedence.
"""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from scrubline.session import get_shuffle_partitions

TASK_BYTES = 16 * 2**20
ROWS_PER_PARTITION = 250_000

_settings_lock = threading.Lock()
# Maps (session, config key) to the original value and the values requested by active contexts.
_requests: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}


def _parse_numeric_setting(setting: str) -> int:
    """Parse a count, or convert a size such as ``64MB`` to bytes."""
    digits, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(digits) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _apply_strictest_setting(
    spark: SparkSession, key: str, strictest: Callable[[list[int]], int], value: int
) -> Iterator[None]:
    """Temporarily set ``key`` to the strictest of its original and requested values.

    Contexts on different threads may overlap and exit in any order.
    """

    def update_conf() -> None:
        if requested_values:
            spark.conf.set(
                key,
                strictest(
                    requested_values
                    if original_value is None
                    else [*requested_values, _parse_numeric_setting(original_value)]
                ),
            )
            return
        del _requests[spark, key]
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)

    with _settings_lock:
        original_value, requested_values = _requests.setdefault(
            (spark, key), (spark.conf.get(key, None), [])
        )
        requested_values.append(value)
        update_conf()
    try:
        yield
    finally:
        with _settings_lock:
            requested_values.remove(value)
            update_conf()


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit task size and scale the partition count with ``rows``, the estimated number of shuffled rows."""
    num_partitions = max(get_shuffle_partitions(spark), rows // ROWS_PER_PARTITION)
    with (
        _apply_strictest_setting(
            spark, "spark.sql.files.maxPartitionBytes", min, TASK_BYTES
        ),
        _apply_strictest_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", min, TASK_BYTES
        ),
        _apply_strictest_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            min,
            TASK_BYTES // 16,
        ),
        _apply_strictest_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            max,
            num_partitions,
        ),
    ):
        yield


@contextmanager
def open_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to ``folders`` partition directories concurrently, avoiding a sort by partition."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    with _apply_strictest_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", max, folders + 1
    ):
        yield
