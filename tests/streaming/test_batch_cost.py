"""The number of records an incremental job reads for a small batch must not grow with its stored history."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from scrubline.catalog import JOBS
from scrubline.sources.keyed import filter_by_batch_keys
from scrubline.sources.scratch import materialize
from scrubline.sources.store import TableStore
from tests.sources.test_keyed import add_digest_column
from tests.support import (
    make_order_change,
    order,
    make_posting,
    count_input_and_shuffle_records,
    make_sale,
    write_rows,
)

HISTORY_ROW_COUNT = 20_000


def scrape(key):
    return make_posting(key, job_title=f"Analyst {key}")


SOURCES = {
    "stream_cafe_monthly_revenue": (
        "cafe_transactions",
        lambda key: make_sale(f"T{key}"),
    ),
    "ledger_append_delivery": (
        "cafe_transactions",
        lambda key: make_sale(f"T{key}" if key % 2 else None, item=str(key)),
    ),
    "stream_order_changes": (
        "cafe_corrections",
        lambda key: make_order_change(key, key % HISTORY_ROW_COUNT, hour=9),
    ),
    "ledger_merge_corrections": (
        "cafe_corrections",
        lambda key: make_order_change(key, key % HISTORY_ROW_COUNT, hour=9),
    ),
    "stream_postings_clean": ("job_postings", scrape),
    "stream_postings_dedupe": ("job_postings", scrape),
    "stream_vacancy_episodes": ("job_postings", scrape),
    "postings_upsert_vacancies": ("job_postings", scrape),
}


@pytest.fixture(scope="module")
def deliver(spark, tmp_path_factory):
    """Load each job's history and return a function that runs a job on a new batch."""
    base_dir = tmp_path_factory.mktemp("incremental")
    batch_ids = count()

    def run_batch(job_name, keys):
        (table, make_row), data_dir = SOURCES[job_name], base_dir / (
            job_name if "stream" in job_name else str(next(batch_ids))
        )
        write_rows(
            data_dir,
            "cafe_ledger",
            [order(key) for key in keys if len(keys) == HISTORY_ROW_COUNT],
        )
        write_rows(data_dir, table, [make_row(key) for key in keys])
        JOBS[job_name](spark, str(data_dir), f"{base_dir}/output")

    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda job_name: run_batch(job_name, range(HISTORY_ROW_COUNT)), SOURCES
            )
        )
    return run_batch


@pytest.mark.parametrize("name", SOURCES)
def test_small_batch_of_new_and_existing_keys_avoids_full_history_scan_and_shuffle(
    spark, deliver, name
):
    input_records, shuffle_records = count_input_and_shuffle_records(
        spark, lambda: deliver(name, [7, HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 1])
    )
    assert 0 < input_records < HISTORY_ROW_COUNT / 8 and shuffle_records < 200


def test_lookup_cost_is_unchanged_after_twenty_appends(spark, output_dir):
    store = TableStore(spark, output_dir)
    batch_df = materialize(add_digest_column(spark.range(-2, 1)))
    metrics = []
    for load_index in range(20):
        with store.transaction():
            store.append(
                "seen",
                add_digest_column(
                    spark.range(2048 * load_index, 2048 * (load_index + 1), 1, 1)
                ),
                order="digest",
            )
        if load_index in (0, 19):
            metrics.append(
                count_input_and_shuffle_records(
                    spark,
                    filter_by_batch_keys(
                        store.read("seen"), batch_df, "digest"
                    ).collect,
                )
            )
    one_page_per_key = (3 * 512, 0)
    assert metrics == [one_page_per_key] * 2
