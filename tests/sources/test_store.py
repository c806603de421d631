import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from scrubline.sources.store import TableStore
from tests.support import create_dataframe, collect_sorted_rows, stopped_before


def test_multi_table_transaction_is_atomic(spark, output_dir):
    store = TableStore(spark, output_dir)
    with store.transaction("first"):
        store.append("orders", spark.range(2))
    with stopped_before("_commits"), store.transaction("second"):
        store.append("orders", spark.range(3))
        store.append("log", spark.range(1))
    for reader in (store, TableStore(spark, output_dir)):
        assert reader.read("orders").count() == 2
        assert "log" not in reader
        assert reader.has_applied("first") and not reader.has_applied("second")


def test_second_writer_fails_on_commit_conflict(spark, output_dir):
    first_writer = TableStore(spark, output_dir)
    second_writer = TableStore(spark, output_dir)
    with first_writer.transaction():
        first_writer.append("orders", spark.range(2))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.append("orders", spark.range(3))
    assert TableStore(spark, output_dir).read("orders").count() == 2


def test_upserts_keep_latest_value_per_key_across_compactions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("scrubline.sources.store.FOLDERS_PER_MERGE", 2)
    store = TableStore(spark, output_dir)
    rng = random.Random(1)
    expected = {}
    for batch_id in range(6):
        changes = dict.fromkeys(rng.sample([None, *"abcde"], 3), batch_id)
        expected |= changes
        with store.transaction():
            store.upsert(
                "states",
                create_dataframe(spark, changes.items(), "key string, batch long"),
                ["key"],
            )
        assert Counter(collect_sorted_rows(store.read("states"))) == Counter(
            expected.items()
        )
        assert len(store.folders("states")) <= 3
    keys_df = create_dataframe(spark, [("a",), ("a",), ("b",), ("z",)], "key string")
    assert collect_sorted_rows(store.read_matching("states", keys_df, "key")) == [
        ("a", expected["a"]),
        ("b", expected["b"]),
    ]


def test_appended_folders_are_compacted_by_generation(spark, output_dir, monkeypatch):
    monkeypatch.setattr("scrubline.sources.store.FOLDERS_PER_MERGE", 2)
    folder_counts = []
    for batch_id in range(5):
        store = TableStore(spark, output_dir)
        with store.transaction():
            assert collect_sorted_rows(
                store.append("log", spark.range(batch_id, batch_id + 1, 1, 1))
            ) == [(batch_id,)]
        folder_counts.append(len(store.folders("log")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert collect_sorted_rows(store.read("log")) == [
        (batch_id,) for batch_id in range(5)
    ]


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, output_dir):
    store = TableStore(spark, output_dir)
    schema = "month string, id long"
    with store.transaction():
        store.replace_parts(
            "orders",
            create_dataframe(spark, [("jan", 1), ("feb", 2), ("mar", 3)], schema),
            col("month"),
        )
    january_files = store.read("orders", ["jan"]).inputFiles()
    with store.transaction():
        store.replace_parts(
            "orders",
            create_dataframe(spark, [("feb", 4)], schema),
            col("month"),
            ["feb", "mar"],
        )
    assert collect_sorted_rows(store.read("orders")) == [("feb", 4), ("jan", 1)]
    assert store.read("orders", ["jan"]).inputFiles() == january_files


def test_store_removes_only_superseded_folders_it_wrote(spark, output_dir):
    previous_store = TableStore(spark, output_dir)
    with previous_store.transaction():
        previous_store.replace("orders", spark.range(1))
    store = TableStore(spark, output_dir)
    for size in (2, 3):
        with store.transaction():
            store.replace("orders", spark.range(size))
            store.replace_parts("parts", spark.range(size, 4), col("id"), [str(size)])
    assert len(store.superseded_folders()) == 2
    store.remove_superseded()
    assert store.superseded_folders() == previous_store.folders("orders")
    assert store.read("orders").count() == 3 and collect_sorted_rows(
        store.read("parts")
    ) == [(2,), (3,)]
