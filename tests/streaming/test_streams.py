"""Streaming jobs must produce the same tables regardless of batching, input order or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from scrubline import streaming
from scrubline.sources.store import TableStore
from scrubline.streaming.cafe import MONTHLY_REVENUE, QUARANTINED
from scrubline.streaming.runner import StreamSettings
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_order_change,
    make_posting,
    collect_sorted_rows,
    make_sale,
    stopped_before,
    write_rows,
)

SOURCES = {
    "stream_cafe_clean": "cafe_transactions",
    "stream_cafe_monthly_revenue": "cafe_transactions",
    "stream_csv_file_audit": "cafe_csv_lines",
    "stream_order_changes": "cafe_corrections",
    "stream_postings_clean": "job_postings",
    "stream_postings_dedupe": "job_postings",
    "stream_postings_quality": "job_postings",
    "stream_vacancy_episodes": "job_postings",
}

# Deduplication keeps the first copy of each posting, so posting_id depends on arrival order.
NONDETERMINISTIC_COLUMNS = {"stream_postings_dedupe": ["posting_id"]}


def remove_last_checkpoint_commit(output_dir):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    latest_commit = max(Path(output_dir).rglob("commits/[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", streaming.__all__)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, data_dir, output_dir, name
):
    job = getattr(streaming, name)
    tables = make_edge_case_tables()
    rows = random.Random(1).sample(tables[SOURCES[name]], len(tables[SOURCES[name]]))
    write_rows(data_dir, "cafe_ledger", tables["cafe_ledger"])
    write_rows(data_dir, SOURCES[name], rows[0::3])
    write_rows(data_dir, SOURCES[name], rows[1::3])
    job(spark, data_dir, output_dir, StreamSettings(files_per_batch=1))
    remove_last_checkpoint_commit(output_dir)
    write_rows(data_dir, SOURCES[name], rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir),
        data_dir,
        name,
        NONDETERMINISTIC_COLUMNS.get(name, ()),
    )


@pytest.mark.parametrize("name", streaming.__all__)
def test_result_is_empty_without_input_files(spark, data_dir, name):
    write_rows(data_dir, "cafe_ledger", [])
    Path(data_dir, f"{SOURCES[name]}.parquet").mkdir()
    assert getattr(streaming, name)(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "name", ["stream_cafe_monthly_revenue", "stream_postings_quality"]
)
def test_stream_starts_without_files_and_replays_uncommitted_batch(
    spark, data_dir, output_dir, name
):
    job = getattr(streaming, name)
    Path(data_dir, f"{SOURCES[name]}.parquet").mkdir(parents=True)
    assert job(spark, data_dir, output_dir).isEmpty()
    write_rows(data_dir, SOURCES[name], make_edge_case_tables()[SOURCES[name]])
    with stopped_before("_commits"):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, name)


def test_late_repost_updates_title_and_splits_deduplicated_rows(
    spark, data_dir, output_dir
):
    def run_batch(*raw_postings):
        write_rows(data_dir, "job_postings", raw_postings)
        return collect_sorted_rows(
            streaming.stream_postings_clean(spark, data_dir, output_dir).select(
                "job_title", "max_salary"
            )
        )

    # The two locations identify different vacancies, but both normalize to the city "Velm".
    near_duplicates = [
        make_posting(key, location=f"Velm{separator} QX", salary_estimate="$1K-$2K")
        for key, separator in [(5, ","), (6, ";")]
    ]
    late_repost = make_posting(
        1, location="Velm, QX", salary_estimate="$1K-$9K", job_title="ANALYST"
    )
    assert run_batch(*near_duplicates) == [("Analyst", 2)]
    assert run_batch(late_repost, late_repost, *near_duplicates) == [
        ("ANALYST", 9),
        ("Analyst", 2),
    ]


def test_late_posting_merges_two_episodes(spark, data_dir, output_dir):
    def run_batch(scraped_at_by_id):
        write_rows(
            data_dir,
            "job_postings",
            [
                make_posting(key, scraped_at=timestamp)
                for key, timestamp in scraped_at_by_id.items()
            ],
        )
        return collect_sorted_rows(
            streaming.stream_vacancy_episodes(spark, data_dir, output_dir).select(
                "postings", "last_seen"
            )
        )

    assert run_batch({1: datetime(2024, 4, 1), 2: datetime(2024, 5, 31)}) == [
        (1, date(2024, 4, 1)),
        (1, date(2024, 5, 31)),
    ]
    assert run_batch({3: datetime(2024, 5, 1)}) == [(3, date(2024, 5, 31))]


def test_stale_change_does_not_restore_deleted_order(spark, data_dir, output_dir):
    write_rows(data_dir, "cafe_ledger", [])
    for change in (
        make_order_change(1, 7, 9, "delete"),
        make_order_change(2, 7, hour=8),
    ):
        write_rows(
            data_dir, "cafe_corrections", [change, make_order_change(3, 7, 10, "void")]
        )
        states_df = streaming.stream_order_changes(spark, data_dir, output_dir)
    assert collect_sorted_rows(states_df) == [(7, 2, 1, "deleted", None, None)]
    assert (
        TableStore(spark, f"{output_dir}/live_order_states").read(QUARANTINED).count()
        == 1
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, data_dir, output_dir
):
    def wait_for_orders(expected_count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            store = TableStore(spark, f"{output_dir}/live_monthly_revenue")
            if (
                MONTHLY_REVENUE in store
                and store.read(MONTHLY_REVENUE).first().orders == expected_count
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the stream never counted {expected_count} orders")

    write_rows(data_dir, "cafe_transactions", [make_sale("T1")])
    with ThreadPoolExecutor() as pool:
        settings = StreamSettings(interval="200 milliseconds")
        future = pool.submit(
            streaming.stream_cafe_monthly_revenue, spark, data_dir, output_dir, settings
        )
        try:
            wait_for_orders(1)
            write_rows(
                data_dir, "cafe_transactions", [make_sale("T1"), make_sale("T2")]
            )
            wait_for_orders(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result()) == [("2024-03", 2, 0, 6)]


def test_stream_can_remove_superseded_folders_after_compaction(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("scrubline.sources.store.FOLDERS_PER_MERGE", 2)
    for key in range(2):
        write_rows(
            data_dir, "job_postings", [make_posting(key, job_title=f"Analyst {key}")]
        )
    deduplicated_df = streaming.stream_postings_dedupe(
        spark, data_dir, output_dir, StreamSettings(1, remove_superseded=True)
    )
    assert (
        deduplicated_df.count() == 2
        and len(list(Path(output_dir, "live_adverts/adverts").iterdir())) == 1
    )
