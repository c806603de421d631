"""Task count must scale with input size while task size stays bounded."""

import pytest

from scrubline import tasks
from scrubline.catalog import JOBS
from scrubline.sources.writers import write_split
from tests.support import (
    order,
    make_posting,
    make_sale,
    collect_stage_metrics,
    write_rows,
)

SALES_ROW_COUNT = 8000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.mark.parametrize(
    ("own", "inside"), [("1g", tasks.TASK_BYTES), ("2MB", 2 * 2**20)]
)
def test_bounded_tasks_uses_stricter_limit_and_restores_config_on_failure(
    spark, own, inside
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(OSError, match="stopped"), tasks.bounded_tasks(session, 0):
        assert int(session.conf.get(MAX_PARTITION_BYTES_KEY)) == inside
        raise OSError("stopped for the test")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_overlapping_contexts_can_exit_in_any_order(spark):
    first, second = (
        tasks.bounded_tasks(spark, partitions * tasks.ROWS_PER_PARTITION)
        for partitions in (90, 20)
    )
    first.__enter__()
    with second:
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "90"
        first.__exit__(None, None, None)
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "20"
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


@pytest.fixture
def run_in_small_tasks(spark, data_dir, monkeypatch):
    """Return a job runner that asserts all sorts and aggregations are split across tasks.

    The sales input is small enough that Spark would otherwise process it in a single task.
    """
    for start in range(0, SALES_ROW_COUNT, 1000):
        write_rows(
            data_dir,
            "cafe_transactions",
            [make_sale(f"T{i:05}") for i in range(start, start + 1000)],
        )
    write_rows(
        data_dir,
        "cafe_transactions",
        [make_sale("T00000", item="Bun"), make_sale("T00001")],
    )
    write_rows(
        data_dir,
        "cafe_redelivery",
        [make_sale("t00000 ", record_id=1), make_sale("new", record_id=2)],
    )
    write_rows(data_dir, "cafe_ledger", [order(7)])
    write_rows(data_dir, "job_postings", [make_posting(1)])
    write_rows(data_dir, "label_mappings", [])
    monkeypatch.setattr(tasks, "TASK_BYTES", 2**13)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)

    def run_job(name):
        rows = []
        stages = collect_stage_metrics(
            session, lambda: rows.extend(JOBS[name](session, data_dir).collect())
        )
        buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
        assert (
            max(
                (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
                for stage in buffering_stages
            )
            < SALES_ROW_COUNT / 4
        )
        return rows

    return run_job


def test_compare_deliveries_uses_bounded_tasks(run_in_small_tasks):
    (id_stats,) = [
        row
        for row in run_in_small_tasks("dataset_compare_deliveries")
        if row.column_name == "transaction_id"
    ]
    assert (id_stats.old_distinct, id_stats.new_distinct, id_stats.unseen_share) == (
        SALES_ROW_COUNT,
        2,
        0.5,
    )


def test_append_delivery_uses_bounded_tasks(run_in_small_tasks):
    appended_ids = sorted(
        row[:2] for row in run_in_small_tasks("ledger_append_delivery")
    )
    assert appended_ids == [(8 + i, f"T{i:05}") for i in range(SALES_ROW_COUNT)]


def test_clean_by_spec_uses_bounded_tasks(run_in_small_tasks):
    (id_stats,) = [
        row
        for row in run_in_small_tasks("dataset_clean_by_spec")
        if row.column_name == "transaction_id"
    ]
    assert id_stats.kept_cells == SALES_ROW_COUNT + 1


def test_write_split_does_not_buffer_rows(spark, output_dir):
    df = spark.range(1000)
    table_names = ["0", "1", "2"]
    stages = collect_stage_metrics(
        spark, lambda: write_split(df, output_dir, df["id"] % 3, table_names)
    )
    assert not any(stage.peakExecutionMemory() for stage in stages)
    assert [
        spark.read.parquet(f"{output_dir}/{name}").count() for name in table_names
    ] == [334, 333, 333]


def test_validate_and_quarantine_uses_bounded_tasks(run_in_small_tasks):
    quarantined_rows = run_in_small_tasks("cafe_validate_and_quarantine")
    assert [(row.transaction_id, row.reasons) for row in quarantined_rows] == [
        ("T00000", "conflicting_id")
    ] * 2
