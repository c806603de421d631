import pytest
from pyspark.sql.functions import col, sha2, unhex

from scrubline.sources.keyed import filter_by_batch_keys, write_by_key
from scrubline.sources.scratch import materialize
from tests.support import count_input_and_shuffle_records

ROWS, FILES = 200_000, 2


def add_digest_column(df):
    return df.withColumn("digest", unhex(sha2(col("id").cast("string"), 256)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("keyed")
    for key in ("id", "digest"):
        write_by_key(
            add_digest_column(spark.range(0, ROWS, 1, FILES)), f"{base_dir}/{key}", key
        )
    return {key: spark.read.parquet(f"{base_dir}/{key}") for key in ("id", "digest")}


def assert_lookup_and_get_metrics(spark, df, key, ids):
    """Assert the lookup result and return the final scan's input and shuffle record counts."""
    matched_df = filter_by_batch_keys(
        df,
        materialize(add_digest_column(spark.range(ids.start, ids.stop, ids.step))),
        key,
    )
    matched_ids = []
    metrics = count_input_and_shuffle_records(
        spark, lambda: matched_ids.extend(row.id for row in matched_df.collect())
    )
    assert sorted(matched_ids) == [row_id for row_id in ids if row_id < ROWS]
    return metrics


@pytest.mark.parametrize(
    ("key", "numbers", "most_read"),
    [
        ("digest", range(0), 0),
        ("digest", range(0, ROWS, 10_000), 20 * FILES * 512),
        ("digest", range(ROWS, ROWS + 500), 0),
        ("id", range(ROWS - 100, ROWS + 5000), 6000),
    ],
)
def test_lookup_skips_pages_that_cannot_contain_batch_keys(
    spark, tables, key, numbers, most_read
):
    input_records, shuffle_records = assert_lookup_and_get_metrics(
        spark, tables[key], key, numbers
    )
    assert input_records <= most_read and shuffle_records == 0


def test_non_broadcast_lookup_shuffles_only_keys_and_matching_rows(
    spark, tables, as_if_large
):
    _, shuffle_records = assert_lookup_and_get_metrics(
        spark, tables["digest"], "digest", range(0, ROWS, 40)
    )
    # Each key is shuffled once for the filter and once for the join; its matching row is shuffled once.
    assert shuffle_records < 3.1 * 5000
